SELECT person.id,
    CASE WHEN pessoa_fisica.id = pessoa_juridica.id THEN 'both_kinds'
         WHEN coalesce(pessoa_fisica.id, pessoa_juridica.id) IS NULL THEN 'no_kind'
         ELSE 'not_in_pessoa'
    END AS problem,
    nome, razao_social, count(id_cliente) AS invoices, coalesce(sum(valor), 0) AS amount
FROM (SELECT id FROM pessoa UNION SELECT id FROM pessoa_fisica UNION SELECT id FROM pessoa_juridica) AS person
LEFT JOIN pessoa_fisica ON pessoa_fisica.id = person.id
LEFT JOIN pessoa_juridica ON pessoa_juridica.id = person.id
LEFT JOIN nota_fiscal ON id_cliente = person.id
WHERE person.id NOT IN (SELECT id FROM eligible)
GROUP BY ALL
