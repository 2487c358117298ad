WITH monthly AS (
    SELECT VendedorID, Ano, Mes, Nome, sum(ValorVendaReal) AS revenue, count(DISTINCT ClienteID) AS customers
    FROM sales
    JOIN DimVendedor USING (VendedorID)
    GROUP BY ALL
)
SELECT *, (rank() OVER (PARTITION BY Ano, Mes ORDER BY revenue DESC))::INT AS seller_rank,
    coalesce((
        SELECT revenue FROM monthly AS other
        WHERE other.VendedorID = own.VendedorID AND other.Ano * 12 + other.Mes + 1 = own.Ano * 12 + own.Mes
    ), 0) AS previous_revenue,
    sum(revenue) OVER (PARTITION BY VendedorID, Ano ORDER BY Mes) AS year_to_date
FROM monthly AS own
