SELECT id_transacao, id_cliente, valor, if(id_cliente IS NULL, 'null_id', 'unknown_id') AS reason
FROM transacoes
ANTI JOIN clientes USING (id_cliente)
