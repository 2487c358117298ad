SELECT RecebimentoID, ClienteID, DataVencimento, count(*) FILTER (was_paid) AS paid_before,
    count(*) FILTER (was_paid AND DiasEmAtraso > 30) AS late_before,
    avg(DiasEmAtraso) FILTER (was_paid) AS mean_days_late,
    count(*) FILTER (was_overdue) AS overdue_titles,
    coalesce(sum(ValorOriginal) FILTER (was_overdue), 0) AS overdue_amount
FROM (
    SELECT own.RecebimentoID, ClienteID, own.DataVencimento, other.DiasEmAtraso, other.ValorOriginal,
        other.RecebimentoID <> own.RecebimentoID AND other.DataRecebimento < own.DataVencimento AS was_paid,
        other.DataVencimento < own.DataVencimento
            AND (other.DataRecebimento IS NULL OR other.DataRecebimento >= own.DataVencimento) AS was_overdue
    FROM receivables AS own
    JOIN receivables AS other USING (ClienteID)
)
GROUP BY ALL
