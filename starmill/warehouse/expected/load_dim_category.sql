SELECT * FROM DimCategoria
