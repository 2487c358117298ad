SELECT year(DataVencimento)::INT AS Ano, FormaPagamentoID, Tipo_Pessoa, count(*) AS titles,
    count(DataRecebimento) AS paid_titles, count(*) FILTER (DiasEmAtraso > 30) AS late_titles,
    late_titles / titles AS late_rate, median(DiasEmAtraso) AS median_days_late
FROM receivables
LEFT JOIN DimFormaPagamento ON FormaPagamentoID = id_forma_pagamento
GROUP BY 1, 2, 3
