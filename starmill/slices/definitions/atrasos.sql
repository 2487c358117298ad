-- Every receivable, labelled 1 if it was paid more than 30 days late. Unpaid titles get 0.
SELECT
    * EXCEPT (RecebimentoKey),
    try_to_date(lpad(DataVencimentoKey, 8, '0'), 'yyyyMMdd') AS DataVencimento,
    try_to_date(lpad(DataRecebimentoKey, 8, '0'), 'yyyyMMdd') AS DataRecebimento,
    if(DiasEmAtraso > 30, 1, 0) AS Atraso30Dias
FROM FatoRecebimentos
