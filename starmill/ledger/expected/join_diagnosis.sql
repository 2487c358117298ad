SELECT count(*) AS transaction_rows,
    (SELECT count(*) FROM clientes) AS customer_rows,
    count(DISTINCT id_cliente) AS ids_in_transactions,
    (SELECT count(DISTINCT id_cliente) FROM clientes) AS ids_in_customers,
    count(DISTINCT id_cliente) FILTER (NOT is_known) AS unmatched_ids,
    (SELECT count(DISTINCT id_cliente) FROM clientes ANTI JOIN transacoes USING (id_cliente)) AS idle_ids,
    count(*) - count(id_cliente) AS null_id_rows,
    count(id_cliente) FILTER (NOT is_known) AS unmatched_rows,
    (SELECT count(*) FROM transacoes JOIN clientes USING (id_cliente)) AS joined_rows,
    (SELECT count(*) FROM transacoes JOIN clientes USING (id_cliente)) - count(*) FILTER (is_known) AS surplus_rows
FROM (SELECT id_cliente, id_cliente IN (SELECT id_cliente FROM clientes) AS is_known FROM transacoes)
