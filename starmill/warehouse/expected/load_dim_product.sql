SELECT * FROM DimProduto
