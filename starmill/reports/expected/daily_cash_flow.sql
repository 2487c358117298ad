WITH movements (Dia, money_in, money_out) AS (
    SELECT DataRecebimento, ValorAtual, NULL FROM receivables
    UNION ALL
    SELECT DataPagamento, NULL, ValorAtual FROM payables
)
SELECT Dia, coalesce(sum(money_in), 0) AS received, coalesce(sum(money_out), 0) AS paid, received - paid AS net,
    sum(net) OVER (ORDER BY Dia) AS balance
FROM (
    SELECT unnest(generate_series(min(movements.Dia), max(movements.Dia), INTERVAL 1 DAY))::DATE AS Dia
    FROM movements
)
LEFT JOIN movements USING (Dia)
GROUP BY Dia
