SELECT ['category', 'month', 'year', 'total'][1 + grouping(Ano) + grouping(Mes) + grouping(CategoriaID)] AS grain,
    Ano, Mes, CategoriaID, count(*) AS line_count, count(DISTINCT NotaFiscalID) AS invoices,
    sum(ValorVendaReal) AS revenue, coalesce(sum(ValorCustoTotal), 0) AS total_cost,
    coalesce(sum(MargemBruta), 0) AS margin
FROM sales
GROUP BY ROLLUP (Ano, Mes, CategoriaID)
HAVING count(*) > 0
