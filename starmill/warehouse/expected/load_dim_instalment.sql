SELECT * FROM DimParcela
