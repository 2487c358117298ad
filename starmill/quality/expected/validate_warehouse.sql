WITH stored (table_name, lacks_value, content, allowed_size) AS (
    SELECT 'DimCategoria', Descricao IS NULL, Descricao, 100 FROM DimCategoria
    UNION ALL SELECT 'DimFormaPagamento', Descricao IS NULL, Descricao, 100 FROM DimFormaPagamento
    UNION ALL SELECT 'DimSituacaoTitulo', Descricao IS NULL, Descricao, 100 FROM DimSituacaoTitulo
    UNION ALL SELECT 'DimCliente', Nome IS NULL, Nome, 200 FROM DimCliente
    UNION ALL SELECT 'DimVendedor', Nome IS NULL, Nome, 200 FROM DimVendedor
    UNION ALL SELECT 'DimFornecedor', Nome IS NULL, Nome, 200 FROM DimFornecedor
    UNION ALL SELECT 'DimProduto', Nome IS NULL, Nome, 200 FROM DimProduto
    UNION ALL SELECT 'DimNotaFiscal', NumeroNF IS NULL, NumeroNF, 50 FROM DimNotaFiscal
    UNION ALL SELECT 'DimParcela',
        NotaFiscalID IS NULL OR NumeroParcela IS NULL OR ValorParcela IS NULL OR Vencimento IS NULL, NULL, NULL
        FROM DimParcela
    UNION ALL SELECT 'DimTempo', false, NULL, NULL FROM DimTempo
    UNION ALL SELECT 'FatoVendas', false, NumeroNF, 50 FROM sales
    UNION ALL SELECT 'FatoRecebimentos', false, NULL, NULL FROM receivables
    UNION ALL SELECT 'FatoPagamentos', false, Documento, 100 FROM payables
)
SELECT table_name, count(lacks_value) AS row_count, 0::BIGINT AS repeated_rows, 0::BIGINT AS orphan_rows,
    count(*) FILTER (lacks_value) AS null_rows,
    count(*) FILTER (length(regexp_replace(content, '[\x{10000}-\x{10FFFF}]', '..', 'g')) > allowed_size) AS long_rows
FROM unnest([
    'DimCategoria', 'DimFormaPagamento', 'DimSituacaoTitulo', 'DimCliente', 'DimVendedor', 'DimFornecedor',
    'DimProduto', 'DimNotaFiscal', 'DimParcela', 'DimTempo', 'FatoVendas', 'FatoRecebimentos', 'FatoPagamentos'
]) AS listed (table_name)
LEFT JOIN stored USING (table_name)
GROUP BY table_name
