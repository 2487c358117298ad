SELECT month_end, count(RecebimentoID) AS titles, count(DISTINCT ClienteID) AS debtors,
    coalesce(sum(ValorOriginal), 0) AS open_amount,
    coalesce(sum(ValorOriginal) FILTER (DataVencimento < month_end), 0) AS overdue_amount,
    coalesce(sum(ValorOriginal) FILTER (month_end - DataVencimento > 30), 0) AS overdue_30_amount
FROM (
    SELECT last_day(unnest(generate_series(DATE '2021-01-01', DATE '2025-12-01', INTERVAL 1 MONTH))) AS month_end
)
LEFT JOIN receivables ON DataVenda <= month_end AND coalesce(DataRecebimento, DATE '9999-12-31') > month_end
GROUP BY month_end
