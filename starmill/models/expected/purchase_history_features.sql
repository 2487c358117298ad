SELECT today.ClienteID, today.Dia, today.ValorDia, today.products,
    min(today.Dia - past.Dia)::INT AS days_since_previous,
    coalesce(max(today.Dia - past.Dia), 0)::INT AS days_since_first,
    (count(*) FILTER (today.Dia - past.Dia <= 90))::INT AS days_90,
    coalesce(sum(past.ValorDia) FILTER (today.Dia - past.Dia <= 90), 0) AS spend_90,
    (count(*) FILTER (today.Dia - past.Dia <= 365))::INT AS days_365,
    coalesce(sum(past.ValorDia) FILTER (today.Dia - past.Dia <= 365), 0) AS spend_365
FROM purchase_days AS today
LEFT JOIN purchase_days AS past ON past.ClienteID = today.ClienteID AND past.Dia < today.Dia
GROUP BY ALL
