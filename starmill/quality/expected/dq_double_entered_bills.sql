SELECT id AS PagamentoID, min(id) OVER alike AS original_id, (row_number() OVER alike - 1)::INT AS copy_number,
    documento AS Documento, valor_original AS ValorOriginal
FROM conta_pagar
WHERE documento IS NOT NULL
WINDOW alike AS (PARTITION BY documento, emissao, vencimento, valor_original ORDER BY id)
QUALIFY copy_number > 0
