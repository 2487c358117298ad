-- Every sales line, labelled 1 if its customer buys again 1 to 90 days later.
-- Runs of 1,024 keys are dealt into 256 parts, so that the join spreads a busy customer's day over
-- many tasks, while an ordinary day stays one row.
WITH day_parts AS (
    SELECT DISTINCT ClienteKey, DateKey, VendasKey div 1024 % 256 AS part FROM FatoVendas
),
dated AS (
    SELECT day_parts.*, coalesce(Data, raise_error('The calendar has no day ' || DateKey)) AS Data
    FROM day_parts
    LEFT JOIN DimTempo USING (DateKey)
),
labelled AS (
    SELECT ClienteKey, DateKey, part, Data, count(*) OVER through_horizon > count(*) OVER through_day AS buys_again
    FROM dated
    WINDOW
        through_day AS (PARTITION BY ClienteKey ORDER BY Data RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
        through_horizon AS (PARTITION BY ClienteKey ORDER BY Data RANGE BETWEEN UNBOUNDED PRECEDING AND 90 FOLLOWING)
)
SELECT ClienteKey, DateKey, Data AS DataVenda, ValorVendaReal AS Valor, int(buys_again) AS Recompra90Dias
FROM (SELECT *, VendasKey div 1024 % 256 AS part FROM FatoVendas)
JOIN labelled USING (ClienteKey, DateKey, part)
