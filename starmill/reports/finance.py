"""Reports on outstanding balances, late payments and cash flow."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.functions.dates import month_number, month_start
from starmill.functions.money import TOTAL_TYPE, coalesce_amount, sum_amount
from starmill.operators.joins import union_all
from starmill.slices.labels import LATE_DAYS
from starmill.warehouse.marts import Mart

# Maps each aging report column to its condition on days past due.
AGING_BUCKETS = {
    "not_due": "age <= 0",
    "days_1_30": "age BETWEEN 1 AND 30",
    "days_31_60": "age BETWEEN 31 AND 60",
    "days_61_90": "age BETWEEN 61 AND 90",
    "days_over_90": "age > 90",
}

DELAY_PERCENTILES = (50, 90, 99)


def compute_receivables_aging(mart: Mart, as_of: date) -> DataFrame:
    """Aggregate receivables open at the end of `as_of` by customer and aging bucket."""
    return _aggregate_aging_buckets(
        mart.receivables("ClienteID"), "DataRecebimento", as_of, "ClienteID"
    )


def compute_payables_aging(mart: Mart, as_of: date) -> DataFrame:
    """Aggregate payables issued and still open at the end of `as_of` by payment method, status and aging bucket."""
    group_columns = ("FormaPagamentoID", "SituacaoTituloID")
    issued_df = mart.payables(*group_columns, "DataEmissao").where(
        F.col("DataEmissao") <= as_of
    )
    return _aggregate_aging_buckets(issued_df, "DataPagamento", as_of, *group_columns)


def _aggregate_aging_buckets(
    df: DataFrame, payment_date_column: str, as_of: date, *group_columns: str
) -> DataFrame:
    return (
        df.where(F.isnull(payment_date_column) | (F.col(payment_date_column) > as_of))
        .withColumn("age", F.datediff(F.lit(as_of), "DataVencimento"))
        .groupBy(*group_columns)
        .agg(
            F.count("*").alias("titles"),
            F.max("age").alias("max_age"),
            *(
                sum_amount(F.expr(f"if({cond}, ValorAtual, NULL)")).alias(name)
                for name, cond in AGING_BUCKETS.items()
            ),
        )
    )


def compute_month_end_balances(
    mart: Mart, start_date: date, end_date: date
) -> DataFrame:
    """Compute month-end open titles, debtors and balances for the months of `start_date` through `end_date`.

    To avoid exploding a title into one row per open month, each title emits a delta when it opens or
    becomes overdue and an offsetting delta when it is paid. Balances are running totals of these deltas.
    """
    start_month, end_month = (
        day.year * 12 + day.month - 1 for day in (start_date, end_date)
    )
    receivables_df = mart.receivables("ClienteID", "DataVenda")
    open_month = F.greatest(month_number("DataVenda"), F.lit(start_month))
    close_month = F.least(month_number("DataRecebimento"), F.lit(end_month + 1))

    def get_overdue_month(grace_days: int) -> Column:
        return F.greatest(
            open_month, month_number(F.date_add("DataVencimento", grace_days + 1))
        )

    periods_df = receivables_df.where(
        F.isnotnull("DataVenda") & (open_month < close_month)
    ).withColumns(
        {
            "opened": open_month,
            "overdue": get_overdue_month(0),
            "long_overdue": get_overdue_month(LATE_DAYS),
            "closed": close_month,
        }
    )
    # Cap overdue months at the closing month so that the deltas cancel out for titles paid before then.
    deltas_df = periods_df.selectExpr(
        "ClienteID",
        """stack(4,
            opened,                       1,  ValorOriginal,           NULL,           NULL,
            least(overdue, closed),       0,           NULL,  ValorOriginal,           NULL,
            least(long_overdue, closed),  0,           NULL,           NULL,  ValorOriginal,
            closed,                      -1, -ValorOriginal, -ValorOriginal, -ValorOriginal
        ) AS (month, titles, open_amount, overdue_amount, overdue_30_amount)""",
    )
    amount_columns = ("open_amount", "overdue_amount", "overdue_30_amount")
    sum_exprs = [F.sum(name).alias(name) for name in ("titles", *amount_columns)]
    # The debtor delta is +1 when a customer's open title count rises from zero and -1 when it returns to zero.
    customer_deltas_df = (
        deltas_df.groupBy("ClienteID", "month")
        .agg(*sum_exprs)
        .selectExpr(
            "*", "sum(titles) OVER (PARTITION BY ClienteID ORDER BY month) AS held"
        )
        .selectExpr("*", "int(held > 0) - int(held - titles > 0) AS debtors")
    )
    month_spine_df = receivables_df.sparkSession.range(
        start_month, end_month + 1, numPartitions=1
    ).toDF("month")
    # An unpartitioned window is safe here because its input has only one row per report month.
    cumulative_window = Window.orderBy("month")
    return (
        union_all([customer_deltas_df, month_spine_df])
        .where(F.col("month") <= end_month)
        .groupBy("month")
        .agg(F.sum("debtors").alias("debtors"), *sum_exprs)
        .select(
            F.last_day(month_start(F.col("month"))).alias("month_end"),
            *(
                F.coalesce(F.sum(name).over(cumulative_window), F.lit(0)).alias(name)
                for name in ("titles", "debtors")
            ),
            *(
                coalesce_amount(F.sum(name).over(cumulative_window)).alias(name)
                for name in amount_columns
            ),
        )
    )


def compute_late_payment_rates(mart: Mart) -> DataFrame:
    """Compute late payment rates by due year, listed payment method and customer type.

    The exact median comes from a histogram of days late, which avoids collecting each segment's rows.
    """
    return (
        mart.receivables("FormaPagamentoID", "Tipo_Pessoa")
        .groupBy(
            F.year("DataVencimento").alias("Ano"),
            "FormaPagamentoID",
            "Tipo_Pessoa",
            "DiasEmAtraso",
        )
        .count()
        .groupBy("Ano", "FormaPagamentoID", "Tipo_Pessoa")
        .agg(
            F.expr("sum(count) AS titles"),
            F.expr("sum(if(DiasEmAtraso IS NULL, 0, count)) AS paid_titles"),
            F.expr(f"sum(if(DiasEmAtraso > {LATE_DAYS}, count, 0)) AS late_titles"),
            F.expr("percentile(DiasEmAtraso, 0.5, count) AS median"),
        )
        .selectExpr(
            "* EXCEPT (median)",
            "late_titles / titles AS late_rate",
            "median AS median_days_late",
        )
    )


def compute_delay_percentiles(mart: Mart) -> DataFrame:
    """Compute nearest-rank percentiles of days late for paid receivables and payables, by due year.

    Delays are whole days, so a histogram is both exact and smaller than a quantile sketch.
    """
    titles_df = union_all(
        df.selectExpr(
            f"'{kind}' AS kind", "year(DataVencimento) AS Ano", "DiasEmAtraso"
        )
        for kind, df in (
            ("receivable", mart.receivables()),
            ("payable", mart.payables()),
        )
    )
    return (
        titles_df.where("DiasEmAtraso IS NOT NULL")
        .groupBy("kind", "Ano", "DiasEmAtraso")
        .count()
        .selectExpr(
            "*",
            "sum(count) OVER (PARTITION BY kind, Ano ORDER BY DiasEmAtraso) AS at_or_below",
            "sum(count) OVER (PARTITION BY kind, Ano) AS paid_titles",
        )
        .groupBy("kind", "Ano", "paid_titles")
        .agg(
            *(
                F.expr(
                    f"min(DiasEmAtraso) FILTER (WHERE at_or_below * 100 >= paid_titles * {percent}) AS p{percent}"
                )
                for percent in DELAY_PERCENTILES
            )
        )
    )


def compute_cash_flow(mart: Mart) -> DataFrame:
    """Compute inflow, outflow and running balance for every day from the first transaction to the last."""
    transactions_df = union_all(
        [
            mart.receivables().selectExpr(
                "DataRecebimento AS day", "ValorRecebido AS received"
            ),
            mart.payables().selectExpr("DataPagamento AS day", "ValorPago AS paid"),
        ]
    )
    # This unpartitioned window has at most one row per day, so the date range bounds its size.
    date_window = Window.orderBy("day")
    gap_end_date = F.coalesce(F.date_sub(F.lead("day").over(date_window), 1), "day")
    daily_df = (
        transactions_df.where("day IS NOT NULL")
        .groupBy("day")
        .agg(sum_amount("received").alias("received"), sum_amount("paid").alias("paid"))
        .withColumn("net", F.expr("received - paid").cast(TOTAL_TYPE))
        .withColumns(
            {"balance": F.sum("net").over(date_window), "quiet_through": gap_end_date}
        )
    )
    return daily_df.selectExpr(
        "*", "explode(sequence(day, quiet_through)) AS Dia"
    ).selectExpr(
        "Dia",
        *(
            f"if(Dia = day, {name}, 0) AS {name}"
            for name in ("received", "paid", "net")
        ),
        "balance",
    )
