SELECT today.ClienteID, today.Dia, horizon, count(later.Dia)::INT AS purchase_days,
    (count(later.Dia) > 0)::INT AS repurchase, sum(later.ValorDia) AS forward_value
FROM (SELECT ClienteID, Dia, unnest([7, 30, 90, 365]) AS horizon FROM purchase_days) AS today
LEFT JOIN purchase_days AS later
    ON later.ClienteID = today.ClienteID AND later.Dia > today.Dia AND later.Dia <= today.Dia + horizon
GROUP BY ALL
