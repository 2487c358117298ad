SELECT ClienteID, ano AS Ano, Nome, Tipo_Pessoa,
    count(*) FILTER (slice_name = 'recompra') AS sale_lines,
    count(*) FILTER (slice_name = 'recompra' AND target = 1) AS repurchase_lines,
    count(*) FILTER (slice_name = 'atrasos') AS titles,
    coalesce(sum(amount) FILTER (slice_name = 'atrasos' AND target = 1), 0) AS late_amount,
    count(*) FILTER (slice_name = 'valor_30dias') AS value_days,
    max(target) FILTER (slice_name = 'valor_30dias') AS max_forward_value
FROM slice_rows
JOIN DimCliente USING (ClienteKey)
GROUP BY ALL
