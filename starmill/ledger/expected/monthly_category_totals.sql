SELECT year(data_transacao)::INT AS Ano, month(data_transacao)::INT AS Mes,
    categoria_transacao AS Categoria_Transacao, coalesce(sum(valor), 0) AS Valor
FROM transacoes
LEFT JOIN clientes USING (id_cliente)
WHERE id_cliente IS NOT NULL AND data_transacao IS NOT NULL AND categoria_transacao IS NOT NULL
GROUP BY ALL
