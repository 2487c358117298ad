SELECT id AS NotaFiscalID,
    CASE WHEN nota_fiscal.id IS NULL THEN 'no_header'
         WHEN valor IS NULL THEN 'no_total'
         WHEN lines.n IS NULL THEN 'no_lines'
         WHEN lines.amount <> valor THEN 'lines_differ'
         WHEN instalments.amount <> valor THEN 'instalments_differ'
    END AS problem,
    valor AS ValorTotal, coalesce(lines.n, 0) AS line_count, coalesce(lines.amount, 0) AS line_total,
    coalesce(instalments.n, 0) AS instalment_count, coalesce(instalments.amount, 0) AS instalment_total
FROM nota_fiscal
FULL JOIN (
    SELECT id_nota_fiscal, count(*), coalesce(sum(valor_venda_real), 0) FROM item_nota_fiscal GROUP BY 1
) AS lines (id, n, amount) USING (id)
FULL JOIN (
    SELECT id_nota_fiscal, count(*), coalesce(sum(valor), 0) FROM parcela GROUP BY 1
) AS instalments (id, n, amount) USING (id)
WHERE id IS NOT NULL AND problem IS NOT NULL
