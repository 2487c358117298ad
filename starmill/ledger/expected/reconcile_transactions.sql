SELECT transacoes.*, clientes.* EXCLUDE (id_cliente), false AS is_placeholder
FROM transacoes
JOIN clientes ON clientes.id_cliente = transacoes.id_cliente
UNION ALL
SELECT *, 'Sem Info', 'sem.info@email.com', DATE '2025-12-31', 'Sem Info', 'Sem Info', NULL, true
FROM transacoes
WHERE id_cliente IS NOT NULL AND id_cliente NOT IN (SELECT id_cliente FROM clientes)
