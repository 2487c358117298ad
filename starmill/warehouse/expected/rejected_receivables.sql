SELECT title.id AS RecebimentoID,
    CASE WHEN parcela.id IS NULL THEN 'instalment'
         WHEN invoice.id IS NULL THEN 'invoice'
         WHEN eligible.id IS NULL THEN 'customer'
         ELSE 'null_value'
    END AS reason,
    CASE reason WHEN 'instalment' THEN id_parcela WHEN 'invoice' THEN id_nota_fiscal WHEN 'customer' THEN id_cliente
    END AS missing_id,
    valor_original AS ValorOriginal
FROM conta_receber AS title
LEFT JOIN parcela ON parcela.id = id_parcela
LEFT JOIN nota_fiscal AS invoice ON invoice.id = id_nota_fiscal
LEFT JOIN eligible ON eligible.id = id_cliente
WHERE title.id NOT IN (SELECT RecebimentoID FROM receivables)
