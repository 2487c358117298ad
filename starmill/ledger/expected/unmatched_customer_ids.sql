SELECT id_cliente, row_number() OVER (ORDER BY id_cliente) AS list_position, count(*) AS transaction_rows,
    coalesce(sum(valor), 0) AS amount, min(data_transacao) AS first_seen, max(data_transacao) AS last_seen
FROM transacoes
ANTI JOIN clientes USING (id_cliente)
WHERE id_cliente IS NOT NULL
GROUP BY id_cliente
