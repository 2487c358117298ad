-- The three slice views side by side, for each customer and year that is in any of them.
WITH slice_rows AS (
    SELECT 'sale' AS kind, ClienteKey, DataVenda AS day, Recompra90Dias AS label, NULL AS amount FROM vw_Recompra90Dias
    UNION ALL
    SELECT 'title', ClienteKey, DataVencimento, Atraso30Dias, ValorOriginal FROM vw_Atraso30Dias
    UNION ALL
    SELECT 'value', ClienteKey, Dia, NULL, ValorProximos30Dias FROM vw_ValorProximos30Dias
),
years AS (
    SELECT ClienteKey, year(day) AS Ano,
        count_if(kind = 'sale') AS sale_lines,
        count_if(kind = 'sale' AND label = 1) AS repurchase_lines,
        count_if(kind = 'title') AS titles,
        CAST(sum(if(kind = 'title' AND label = 1, amount, 0)) AS DECIMAL(38, 2)) AS late_amount,
        count_if(kind = 'value') AS value_days,
        max(amount) FILTER (WHERE kind = 'value') AS max_forward_value
    FROM slice_rows
    GROUP BY ALL
)
SELECT ClienteID, Ano, Nome, Tipo_Pessoa,
    sale_lines, repurchase_lines, titles, late_amount, value_days, max_forward_value
FROM years
JOIN DimCliente USING (ClienteKey)
