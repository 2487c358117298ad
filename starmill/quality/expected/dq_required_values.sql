WITH required AS (
    SELECT table_name, row_count, unnest(names) AS column_name
    FROM (
        SELECT 'dominio', count(*), ['descricao'] FROM dominio
        UNION ALL SELECT 'pessoa_fisica', count(*), ['nome'] FROM pessoa_fisica
        UNION ALL SELECT 'pessoa_juridica', count(*), ['razao_social'] FROM pessoa_juridica
        UNION ALL SELECT 'produto', count(*), ['nome'] FROM produto
        UNION ALL SELECT 'nota_fiscal', count(*),
            ['numero_nf', 'data_venda', 'id_cliente', 'id_vendedor', 'id_forma_pagto'] FROM nota_fiscal
        UNION ALL SELECT 'item_nota_fiscal', count(*),
            ['id_nota_fiscal', 'id_produto', 'quantidade', 'valor_unitario', 'valor_venda_real'] FROM item_nota_fiscal
        UNION ALL SELECT 'parcela', count(*), ['id_nota_fiscal', 'numero', 'valor', 'vencimento'] FROM parcela
        UNION ALL SELECT 'conta_receber', count(*),
            ['id_parcela', 'valor_original', 'valor_atual', 'vencimento'] FROM conta_receber
        UNION ALL SELECT 'conta_pagar', count(*),
            ['emissao', 'vencimento', 'valor_original', 'valor_atual'] FROM conta_pagar
    ) AS listed (table_name, row_count, names)
),
cells AS (
    UNPIVOT (
        SELECT 'dominio' AS table_name, id, COLUMNS(* EXCLUDE (id)) IS NULL FROM dominio
        UNION ALL BY NAME
        SELECT 'pessoa_fisica' AS table_name, id, COLUMNS(* EXCLUDE (id)) IS NULL FROM pessoa_fisica
        UNION ALL BY NAME
        SELECT 'pessoa_juridica' AS table_name, id, COLUMNS(* EXCLUDE (id)) IS NULL FROM pessoa_juridica
        UNION ALL BY NAME
        SELECT 'produto' AS table_name, id, COLUMNS(* EXCLUDE (id)) IS NULL FROM produto
        UNION ALL BY NAME
        SELECT 'nota_fiscal' AS table_name, id, COLUMNS(* EXCLUDE (id)) IS NULL FROM nota_fiscal
        UNION ALL BY NAME
        SELECT 'item_nota_fiscal' AS table_name, id, COLUMNS(* EXCLUDE (id)) IS NULL FROM item_nota_fiscal
        UNION ALL BY NAME
        SELECT 'parcela' AS table_name, id, COLUMNS(* EXCLUDE (id)) IS NULL FROM parcela
        UNION ALL BY NAME
        SELECT 'conta_receber' AS table_name, id, COLUMNS(* EXCLUDE (id)) IS NULL FROM conta_receber
        UNION ALL BY NAME
        SELECT 'conta_pagar' AS table_name, id, COLUMNS(* EXCLUDE (id)) IS NULL FROM conta_pagar
    )
    ON COLUMNS(* EXCLUDE (table_name, id)) INTO NAME column_name VALUE is_null
)
SELECT table_name, column_name, row_count, count(*) FILTER (is_null) AS null_rows, min(id) FILTER (is_null) AS first_id
FROM required
LEFT JOIN cells USING (table_name, column_name)
GROUP BY ALL
