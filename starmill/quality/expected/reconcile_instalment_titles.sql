SELECT parcela.id AS ParcelaID,
    CASE WHEN count(title.id) = 0 THEN 'no_title'
         WHEN count(title.id) > 1 THEN 'several_titles'
         WHEN bool_or(valor_original IS DISTINCT FROM valor) THEN 'amount_differs'
         WHEN bool_or(title.vencimento IS DISTINCT FROM parcela.vencimento) THEN 'due_date_differs'
    END AS problem,
    valor AS ValorParcela, count(title.id) AS titles, coalesce(sum(valor_original), 0) AS billed
FROM parcela
LEFT JOIN conta_receber AS title ON id_parcela = parcela.id
GROUP BY parcela.id, valor
HAVING problem IS NOT NULL
