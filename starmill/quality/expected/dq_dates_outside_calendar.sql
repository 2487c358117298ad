SELECT table_name, column_name, id, strftime(dated, '%Y%m%d')::INT AS DateKey,
    if(year(dated) < 2021, 'before', 'after') AS side
FROM source_dates
WHERE year(dated) NOT BETWEEN 2021 AND 2026 AND dated <> DATE '1900-01-01'
