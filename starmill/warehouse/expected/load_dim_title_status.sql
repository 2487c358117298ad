SELECT * FROM DimSituacaoTitulo
