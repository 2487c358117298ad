SELECT table_name, coalesce(strftime(dated, '%Y%m')::INT, 0) AS month_key,
    count(*) AS source_rows, coalesce(sum(amount), 0) AS source_amount,
    count(*) FILTER (is_loaded) AS loaded_rows, coalesce(sum(amount) FILTER (is_loaded), 0) AS loaded_amount,
    count(*) FILTER (NOT is_loaded) AS rejected_rows, coalesce(sum(amount) FILTER (NOT is_loaded), 0) AS rejected_amount
FROM (
    SELECT 'FatoVendas', data_venda, valor_venda_real, line.id IN (SELECT ItemID FROM sales)
    FROM item_nota_fiscal AS line
    LEFT JOIN nota_fiscal ON nota_fiscal.id = id_nota_fiscal
    UNION ALL
    SELECT 'FatoRecebimentos', vencimento, valor_original, id IN (SELECT RecebimentoID FROM receivables)
        FROM conta_receber
    UNION ALL
    SELECT 'FatoPagamentos', vencimento, valor_original, id IN (SELECT PagamentoID FROM payables) FROM conta_pagar
) AS offered (table_name, dated, amount, is_loaded)
GROUP BY ALL
