SELECT table_name, column_name, missing_id, count(*) AS row_count, min(id) AS first_id
FROM (
    SELECT 'pessoa_fisica', 'id', id, id, 'pessoa' FROM pessoa_fisica
    UNION ALL SELECT 'pessoa_juridica', 'id', id, id, 'pessoa' FROM pessoa_juridica
    UNION ALL SELECT 'nota_fiscal', 'id_cliente', id, id_cliente, 'pessoa' FROM nota_fiscal
    UNION ALL SELECT 'nota_fiscal', 'id_vendedor', id, id_vendedor, 'pessoa_fisica' FROM nota_fiscal
    UNION ALL SELECT 'nota_fiscal', 'id_forma_pagto', id, id_forma_pagto, 'list forma_pagamento' FROM nota_fiscal
    UNION ALL SELECT 'produto', 'id_fornecedor', id, id_fornecedor, 'pessoa_juridica' FROM produto
    UNION ALL SELECT 'produto', 'id_categoria', id, id_categoria, 'list categoria' FROM produto
    UNION ALL SELECT 'item_nota_fiscal', 'id_produto', id, id_produto, 'produto' FROM item_nota_fiscal
    UNION ALL SELECT 'item_nota_fiscal', 'id_nota_fiscal', id, id_nota_fiscal, 'nota_fiscal' FROM item_nota_fiscal
    UNION ALL SELECT 'parcela', 'id_nota_fiscal', id, id_nota_fiscal, 'nota_fiscal' FROM parcela
    UNION ALL SELECT 'conta_receber', 'id_parcela', id, id_parcela, 'parcela' FROM conta_receber
    UNION ALL SELECT 'conta_receber', 'id_forma_pagamento', id, id_forma_pagamento, 'list forma_pagamento'
        FROM conta_receber
    UNION ALL SELECT 'conta_receber', 'id_situacao', id, id_situacao, 'list situacao_titulo' FROM conta_receber
    UNION ALL SELECT 'conta_pagar', 'id_forma_pagamento', id, id_forma_pagamento, 'list forma_pagamento'
        FROM conta_pagar
    UNION ALL SELECT 'conta_pagar', 'id_situacao', id, id_situacao, 'list situacao_titulo' FROM conta_pagar
) AS used (table_name, column_name, id, missing_id, target)
ANTI JOIN (
    SELECT 'list ' || lista, id FROM dominio
    UNION ALL SELECT 'pessoa', id FROM pessoa
    UNION ALL SELECT 'pessoa_fisica', id FROM pessoa_fisica
    UNION ALL SELECT 'pessoa_juridica', id FROM pessoa_juridica
    UNION ALL SELECT 'produto', id FROM produto
    UNION ALL SELECT 'nota_fiscal', id FROM nota_fiscal
    UNION ALL SELECT 'parcela', id FROM parcela
) AS known (target, missing_id) USING (target, missing_id)
WHERE missing_id IS NOT NULL
GROUP BY ALL
