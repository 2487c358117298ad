SELECT *
FROM (
    SELECT 'clientes', id_cliente::TEXT, count(*), count(DISTINCT (nome, email, data_cadastro, pais, estado, telefone))
    FROM clientes GROUP BY 2
    UNION ALL
    SELECT 'transacoes', id_transacao::TEXT, count(*),
        count(DISTINCT (valor, data_transacao, id_cliente, categoria_transacao, meio_pagamento))
    FROM transacoes GROUP BY 2
    UNION ALL
    SELECT 'nota_fiscal', numero_nf, count(*),
        count(DISTINCT (valor, data_venda, id_cliente, id_vendedor, id_forma_pagto))
    FROM nota_fiscal GROUP BY 2
    UNION ALL
    SELECT 'parcela', id_nota_fiscal || '/' || numero, count(*), count(DISTINCT (valor, vencimento))
    FROM parcela GROUP BY 2
    UNION ALL
    SELECT 'conta_receber', id_parcela::TEXT, count(*),
        count(DISTINCT (valor_original, valor_atual, data_recebimento, vencimento, id_forma_pagamento, id_situacao))
    FROM conta_receber GROUP BY 2
    UNION ALL
    SELECT 'conta_pagar', documento, count(*),
        count(DISTINCT (emissao, vencimento, data_pagamento, valor_original, valor_atual, id_forma_pagamento,
                        id_situacao, descricao))
    FROM conta_pagar GROUP BY 2
) AS counted (table_name, key_value, row_count, variants)
WHERE key_value IS NOT NULL AND row_count > 1
