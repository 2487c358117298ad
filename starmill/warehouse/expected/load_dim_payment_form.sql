SELECT * FROM DimFormaPagamento
