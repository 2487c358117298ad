SELECT ClienteID, Tipo_Pessoa, buying.*, paying.*
FROM DimCliente AS buyer,
LATERAL (
    SELECT count(DISTINCT NotaFiscalID) AS invoices, coalesce(sum(ValorVendaReal), 0) AS revenue,
        min(DataVenda) AS first_sale, max(DataVenda) AS last_sale
    FROM sales
    WHERE sales.ClienteID = buyer.ClienteID
) AS buying,
LATERAL (
    SELECT count(*) AS titles, coalesce(sum(ValorRecebido), 0) AS received,
        coalesce(sum(ValorAtual) FILTER (DataRecebimento IS NULL), 0) AS open_amount,
        count(*) FILTER (DiasEmAtraso > 30) AS late_titles, max(DiasEmAtraso) AS worst_delay
    FROM receivables
    WHERE receivables.ClienteID = buyer.ClienteID
) AS paying
