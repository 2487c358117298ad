SELECT slice_name, year(dated)::INT AS ano, month(dated)::INT AS mes,
    count(*) FILTER (flag = 1) AS positives,
    count(*) FILTER (flag = 0 AND is_running) AS undecided,
    count(*) FILTER (flag = 0 AND NOT is_running AND is_unpaid) AS overdue_unpaid,
    count(*) FILTER (flag = 0 AND NOT is_running AND NOT is_unpaid) AS negatives
FROM (
    SELECT 'recompra', DataVenda, Recompra90Dias, DataVenda + 90 > DATE '2025-12-31', false FROM recompra
    UNION ALL
    SELECT 'atrasos', DataVencimento, Atraso30Dias,
        DataRecebimento IS NULL AND DataVencimento + 30 >= DATE '2025-12-31', DataRecebimento IS NULL
    FROM atrasos
) AS labelled (slice_name, dated, flag, is_running, is_unpaid)
GROUP BY ALL
