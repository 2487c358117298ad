SELECT slice_name, ano, mes, printf('ano=%d/mes=%02d', ano, mes) AS folder, count(*) AS row_count,
    sum(amount) AS amount, sum(target) AS target, min(slice_date) AS first_date, max(slice_date) AS last_date
FROM slice_rows
WHERE ano >= 2023
GROUP BY ALL
