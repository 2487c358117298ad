SELECT * FROM DimVendedor
