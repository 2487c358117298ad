-- Each purchase day that another follows within 30 days, with its spend and that of those days.
WITH daily_spend AS (
    SELECT ClienteKey, DateKey, sum(ValorVendaReal) AS ValorDia FROM FatoVendas GROUP BY ALL
),
dated AS (
    SELECT ClienteKey, ValorDia, coalesce(Data, raise_error('The calendar has no day ' || DateKey)) AS Data
    FROM daily_spend
    LEFT JOIN DimTempo USING (DateKey)
)
SELECT *
FROM (
    SELECT ClienteKey, Data AS Dia, ValorDia, sum(ValorDia) OVER next_30_days AS ValorProximos30Dias
    FROM dated
    WINDOW next_30_days AS (PARTITION BY ClienteKey ORDER BY Data RANGE BETWEEN 1 FOLLOWING AND 30 FOLLOWING)
)
WHERE ValorProximos30Dias IS NOT NULL
