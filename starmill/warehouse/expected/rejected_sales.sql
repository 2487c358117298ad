SELECT line.id AS ItemID,
    CASE WHEN produto.id IS NULL THEN 'product'
         WHEN invoice.id IS NULL THEN 'invoice'
         WHEN eligible.id IS NULL THEN 'customer'
         WHEN pessoa_fisica.id IS NULL THEN 'seller'
         WHEN FormaPagamentoID IS NULL THEN 'payment_form'
         ELSE 'null_value'
    END AS reason,
    CASE reason WHEN 'product' THEN id_produto WHEN 'invoice' THEN id_nota_fiscal WHEN 'customer' THEN id_cliente
         WHEN 'seller' THEN id_vendedor WHEN 'payment_form' THEN id_forma_pagto
    END AS missing_id,
    valor_venda_real AS ValorVendaReal
FROM item_nota_fiscal AS line
LEFT JOIN produto ON produto.id = id_produto
LEFT JOIN nota_fiscal AS invoice ON invoice.id = id_nota_fiscal
LEFT JOIN eligible ON eligible.id = id_cliente
LEFT JOIN pessoa_fisica ON pessoa_fisica.id = id_vendedor
LEFT JOIN DimFormaPagamento ON FormaPagamentoID = id_forma_pagto
WHERE line.id NOT IN (SELECT ItemID FROM sales)
