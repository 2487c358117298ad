SELECT table_name, row_count, coalesce(amount, 0)::DECIMAL(38, 2) AS amount
FROM (
    SELECT 'DimCategoria', count(*), NULL FROM DimCategoria
    UNION ALL SELECT 'DimFormaPagamento', count(*), NULL FROM DimFormaPagamento
    UNION ALL SELECT 'DimSituacaoTitulo', count(*), NULL FROM DimSituacaoTitulo
    UNION ALL SELECT 'DimCliente', count(*), NULL FROM DimCliente
    UNION ALL SELECT 'DimVendedor', count(*), NULL FROM DimVendedor
    UNION ALL SELECT 'DimFornecedor', count(*), NULL FROM DimFornecedor
    UNION ALL SELECT 'DimProduto', count(*), NULL FROM DimProduto
    UNION ALL SELECT 'DimTempo', count(*), NULL FROM DimTempo
    UNION ALL SELECT 'DimNotaFiscal', count(*), sum(ValorTotal) FROM DimNotaFiscal
    UNION ALL SELECT 'DimParcela', count(*), sum(ValorParcela) FROM DimParcela
    UNION ALL SELECT 'FatoVendas', count(*), sum(ValorVendaReal) FROM sales
    UNION ALL SELECT 'FatoRecebimentos', count(*), sum(ValorOriginal) FROM receivables
    UNION ALL SELECT 'FatoPagamentos', count(*), sum(ValorOriginal) FROM payables
    UNION ALL SELECT 'recompra', count(*), sum(Valor) FROM recompra WHERE year(DataVenda) >= 2023
    UNION ALL SELECT 'atrasos', count(*), sum(ValorOriginal) FROM atrasos WHERE year(DataVencimento) >= 2023
    UNION ALL SELECT 'valor_30dias', count(*), sum(ValorDia) FROM valor_30dias WHERE year(Dia) >= 2023
) AS measured (table_name, row_count, amount)
