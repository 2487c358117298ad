WITH revenues AS (
    SELECT id AS ProdutoID, coalesce(sum(ValorVendaReal), 0) AS revenue
    FROM produto
    LEFT JOIN sales ON sales.ProdutoID = id
    GROUP BY id
)
SELECT *, row_number() OVER best_first AS product_rank, sum(revenue) OVER best_first AS running_revenue,
    CASE WHEN (running_revenue - revenue) * 5 < sum(revenue) OVER () * 4 THEN 'A'
         WHEN (running_revenue - revenue) * 20 < sum(revenue) OVER () * 19 THEN 'B'
         ELSE 'C'
    END AS abc_class
FROM revenues
WHERE revenue > 0
WINDOW best_first AS (ORDER BY revenue DESC, ProdutoID)
UNION ALL
SELECT *, NULL, NULL, 'C' FROM revenues WHERE revenue <= 0
