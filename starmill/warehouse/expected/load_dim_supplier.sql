SELECT * FROM DimFornecedor
