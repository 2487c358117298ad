SELECT *
FROM (
    SELECT table_name, column_name, id,
        length(regexp_replace(content, '[\x{10000}-\x{10FFFF}]', '..', 'g'))::INT AS actual_size, allowed_size
    FROM (
        SELECT lista, 'descricao', id, descricao, 100 FROM dominio
        UNION ALL SELECT 'conta_pagar', 'documento', id, documento, 100 FROM conta_pagar
        UNION ALL SELECT 'pessoa_fisica', 'nome', id, nome, 200 FROM pessoa_fisica
        UNION ALL SELECT 'pessoa_juridica', 'razao_social', id, razao_social, 200 FROM pessoa_juridica
        UNION ALL SELECT 'produto', 'nome', id, nome, 200 FROM produto
        UNION ALL SELECT 'nota_fiscal', 'numero_nf', id, numero_nf, 50 FROM nota_fiscal
    ) AS texts (table_name, column_name, id, content, allowed_size)
    UNION ALL
    SELECT 'item_nota_fiscal', 'ValorCustoTotal', line.id,
        length(split_part(abs(round(valor_custo::DECIMAL(19, 2) * quantidade, 2))::TEXT, '.', 1))::INT, 16
    FROM item_nota_fiscal AS line
    JOIN produto ON produto.id = id_produto
)
WHERE actual_size > allowed_size
