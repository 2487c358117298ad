SELECT id AS ItemID, min(id) OVER alike AS original_id, (row_number() OVER alike - 1)::INT AS copy_number,
    id_nota_fiscal AS NotaFiscalID, valor_venda_real AS ValorVendaReal
FROM item_nota_fiscal
WHERE id_nota_fiscal IS NOT NULL
WINDOW alike AS (PARTITION BY id_nota_fiscal, id_produto, quantidade, valor_unitario, valor_venda_real ORDER BY id)
QUALIFY copy_number > 0
