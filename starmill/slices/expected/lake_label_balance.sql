SELECT slice_name, ano, mes, count(*) AS row_count, count(DISTINCT ClienteKey) AS customers,
    avg(target) AS mean_target, max(own_rows) / count(*) AS top_customer_share
FROM (SELECT *, count(*) OVER (PARTITION BY slice_name, ano, mes, ClienteKey) AS own_rows FROM slice_rows)
WHERE ano IN (2024, 2025)
GROUP BY ALL
