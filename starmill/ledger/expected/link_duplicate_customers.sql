WITH RECURSIVE contacts AS (
    SELECT id_cliente,
        translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS contact
    FROM clientes
    WHERE contains(email, '@')
    UNION
    SELECT id_cliente, regexp_replace(telefone, '[^0-9]', '', 'g') AS digits FROM clientes WHERE length(digits) >= 8
),
links AS (
    SELECT DISTINCT one.id_cliente AS here, other.id_cliente AS there
    FROM contacts AS one
    JOIN contacts AS other USING (contact)
),
reached (id_cliente, origin) AS (
    SELECT DISTINCT id_cliente, id_cliente FROM clientes
    UNION
    SELECT there, origin FROM reached JOIN links ON here = id_cliente WHERE origin < there
)
SELECT id_cliente, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY id_cliente
