SELECT * FROM DimCliente
