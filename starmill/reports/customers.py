"""Reports on customer purchases, retention and payments."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmill.functions.dates import month_number, month_start
from starmill.functions.money import coalesce_amount, sum_amount
from starmill.slices.labels import is_late
from starmill.warehouse.marts import Mart

# An HLL sketch with 2**14 registers takes 16 KB and has a relative error of about 0.8%.
_HLL_LG_CONFIG_K = 14


def compute_cohort_retention(mart: Mart) -> DataFrame:
    """Compute monthly active customers, revenue and retention for each first-purchase cohort."""
    # Both windows have one row per month in each partition, so the date range bounds the partition size.
    first_month = F.min("month").over(Window.partitionBy("ClienteID"))
    cohort_size = F.first("customers").over(
        Window.partitionBy("cohort_month").orderBy("months_since")
    )
    return (
        mart.sales("ClienteID")
        .groupBy("ClienteID", month_number("DataVenda").alias("month"))
        .agg(F.sum("ValorVendaReal").alias("revenue"))
        .withColumn("cohort", first_month)
        .groupBy(
            month_start(F.col("cohort")).alias("cohort_month"),
            F.expr("month - cohort AS months_since"),
        )
        .agg(F.count("*").alias("customers"), sum_amount("revenue").alias("revenue"))
        .withColumn("cohort_size", cohort_size)
        .selectExpr("*", "customers / cohort_size AS retention_rate")
    )


def summarize_customers(mart: Mart) -> DataFrame:
    """Return sales and payment metrics per customer, aggregating each fact table before the join."""
    sales_metrics_df = (
        mart.sales("ClienteID")
        .groupBy("ClienteID")
        .agg(
            F.count_distinct("invoice").alias("invoices"),
            F.sum("ValorVendaReal").alias("revenue"),
            F.min("DataVenda").alias("first_sale"),
            F.max("DataVenda").alias("last_sale"),
        )
    )
    payment_metrics_df = (
        mart.receivables("ClienteID")
        .groupBy("ClienteID")
        .agg(
            F.count("*").alias("titles"),
            F.sum("ValorRecebido").alias("received"),
            F.expr("sum(if(DataRecebimento IS NULL, ValorAtual, NULL)) AS open_amount"),
            F.sum(is_late()).alias("late_titles"),
            F.max("DiasEmAtraso").alias("worst_delay"),
        )
    )
    return (
        mart.customers()
        .drop("Nome")
        .join(sales_metrics_df, "ClienteID", "left")
        .join(payment_metrics_df, "ClienteID", "left")
        .fillna(0, ["invoices", "titles", "late_titles"])
        .withColumns(
            {
                column: coalesce_amount(column)
                for column in ("revenue", "received", "open_amount")
            }
        )
    )


def estimate_active_customers(mart: Mart, window_months: int = 12) -> DataFrame:
    """Estimate distinct customers per category for each month and the trailing `window_months`.

    One HLL sketch is built per category and month, then merged into every rolling window that
    includes it, so customer ids are never shuffled.
    """
    is_report_month = F.col("month") == F.col("period")
    return (
        mart.sales("CategoriaID", "ClienteID")
        .groupBy("CategoriaID", month_number("DataVenda").alias("month"))
        .agg(
            F.count("*").alias("lines"),
            F.hll_sketch_agg("ClienteID", _HLL_LG_CONFIG_K).alias("sketch"),
        )
        .selectExpr(
            "*", f"explode(sequence(month, month + {window_months - 1})) AS period"
        )
        .groupBy(
            "CategoriaID",
            F.expr("int(period div 12) AS Ano"),
            F.expr("period % 12 + 1 AS Mes"),
        )
        .agg(
            F.max(F.when(is_report_month, F.col("lines"))).alias("line_count"),
            F.max(F.when(is_report_month, F.hll_sketch_estimate("sketch"))).alias(
                "customers"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(
                f"customers_{window_months}m"
            ),
        )
        .where("line_count IS NOT NULL")
    )
