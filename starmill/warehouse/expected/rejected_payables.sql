SELECT id AS PagamentoID,
    array_to_string(list_where(
        ['emissao', 'vencimento', 'valor_original', 'valor_atual'],
        [emissao IS NULL, vencimento IS NULL, valor_original IS NULL, valor_atual IS NULL]
    ), ',') AS null_columns,
    valor_original AS ValorOriginal
FROM conta_pagar
WHERE id NOT IN (SELECT PagamentoID FROM payables)
