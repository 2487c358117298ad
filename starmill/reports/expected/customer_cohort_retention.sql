WITH cohorts AS (
    SELECT ClienteID, date_trunc('month', min(DataVenda))::DATE AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM sales
    GROUP BY ClienteID
)
SELECT cohort_month, date_diff('month', cohort_month, DataVenda)::INT AS months_since,
    count(DISTINCT ClienteID) AS customers, sum(ValorVendaReal) AS revenue, cohort_size,
    customers / cohort_size AS retention_rate
FROM sales
JOIN cohorts USING (ClienteID)
GROUP BY cohort_month, months_since, cohort_size
