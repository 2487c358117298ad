SELECT Ano, CategoriaID,
    (row_number() OVER (PARTITION BY Ano, CategoriaID ORDER BY sum(ValorVendaReal) DESC, ProdutoID))::INT
        AS product_rank,
    ProdutoID, nome AS Nome, razao_social AS supplier_name, sum(ValorVendaReal) AS revenue, count(*) AS line_count
FROM sales
JOIN produto ON produto.id = ProdutoID
LEFT JOIN pessoa_juridica ON pessoa_juridica.id = id_fornecedor
GROUP BY Ano, CategoriaID, ProdutoID, nome, razao_social
QUALIFY product_rank <= 10
