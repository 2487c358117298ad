SELECT FormaPagamentoID, SituacaoTituloID, count(*) AS titles, max(overdue)::INT AS max_age,
    coalesce(sum(ValorAtual) FILTER (overdue <= 0), 0) AS not_due,
    coalesce(sum(ValorAtual) FILTER (overdue > 0 AND overdue <= 30), 0) AS days_1_30,
    coalesce(sum(ValorAtual) FILTER (overdue > 30 AND overdue <= 60), 0) AS days_31_60,
    coalesce(sum(ValorAtual) FILTER (overdue > 60 AND overdue <= 90), 0) AS days_61_90,
    coalesce(sum(ValorAtual) FILTER (overdue > 90), 0) AS days_over_90
FROM (SELECT *, DATE '2025-12-31' - DataVencimento AS overdue FROM payables)
LEFT JOIN DimFormaPagamento ON FormaPagamentoID = id_forma_pagamento
LEFT JOIN DimSituacaoTitulo ON SituacaoTituloID = id_situacao
WHERE DataEmissaoKey <= 20251231 AND (DataPagamento IS NULL OR DataPagamento > DATE '2025-12-31')
GROUP BY ALL
