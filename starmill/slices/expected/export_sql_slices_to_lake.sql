SELECT slice_name, ano, mes, count(*) AS rows_returned, count(*) FILTER (ano >= 2023) AS rows_published,
    coalesce(sum(amount) FILTER (ano >= 2023), 0) AS amount,
    coalesce(sum(target) FILTER (ano >= 2023), 0) AS target
FROM slice_rows
GROUP BY ALL
