SELECT * FROM DimNotaFiscal
