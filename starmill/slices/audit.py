"""Data quality checks on label balance, maturity and freshness, to run before training."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.functions.dates import date_literal
from starmill.operators.horizons import Timeline
from starmill.operators.joins import union_all
from starmill.slices.catalog import LATE_PAYMENT, REPURCHASE, SLICES, Lake, Slice
from starmill.slices.labels import LATE_DAYS, REPURCHASE_DAYS, is_late, purchase_days
from starmill.warehouse.marts import Mart
from starmill.warehouse.store import Warehouse

LABEL_STATES = ("positives", "undecided", "overdue_unpaid", "negatives")


def compute_monthly_label_balance(lake: Lake, years: Iterable[int]) -> DataFrame:
    """Compute row and customer counts, mean target and top customer row share per slice and month in `years`."""
    group_keys = ["slice_name", "ano", "mes"]
    return (
        lake.read_all(years)
        .groupBy(*group_keys, "ClienteKey")
        .agg(F.count("*").alias("own_rows"), F.sum("target").alias("target"))
        .groupBy(*group_keys)
        .agg(
            F.sum("own_rows").alias("row_count"),
            F.count("ClienteKey").alias("customers"),
            F.expr("double(sum(target)) / sum(own_rows) AS mean_target"),
            F.expr("max(own_rows) / sum(own_rows) AS top_customer_share"),
        )
    )


def compute_monthly_label_maturity(mart: Mart, as_of: date) -> DataFrame:
    """Count rows in each label state on the `as_of` date, per binary-labelled slice and month.

    A 0 label is undecided, rather than a true negative, while its horizon is still open. Unpaid
    receivables past the late threshold are also labelled 0 and are counted separately.
    """
    repurchase_state = (
        F.when(
            Timeline("ClienteID", "Dia").returns_within(REPURCHASE_DAYS), "positives"
        )
        .when(F.date_add("Dia", REPURCHASE_DAYS) > as_of, "undecided")
        .otherwise("negatives")
    )
    late_payment_state = (
        F.when(is_late() == 1, "positives")
        .when(F.isnotnull("DataRecebimento"), "negatives")
        .when(F.date_add("DataVencimento", LATE_DAYS) >= as_of, "undecided")
        .otherwise("overdue_unpaid")
    )
    purchase_days_df = purchase_days(mart.sales("ClienteID")).select(
        F.lit(REPURCHASE.name), "Dia", repurchase_state, "line_count"
    )
    receivables_df = mart.receivables().select(
        F.lit(LATE_PAYMENT.name), "DataVencimento", late_payment_state, F.lit(1)
    )
    return (
        purchase_days_df.union(receivables_df)
        .toDF("slice_name", "day", "state", "row_count")
        .groupBy("slice_name", F.year("day").alias("ano"), F.month("day").alias("mes"))
        .agg(
            *(
                F.expr(f"sum(if(state = '{state}', row_count, 0)) AS {state}")
                for state in LABEL_STATES
            )
        )
    )


def reconcile_lake(warehouse: Warehouse, lake: Lake, start_date: date) -> DataFrame:
    """Count total and unmatched rows in the lake and the warehouse, per slice and month from `start_date`.

    The comparison is read-only, null-safe and covers all columns. Duplicate rows are matched one to one.
    """

    def reconcile_slice(slice_def: Slice) -> DataFrame:
        lake_df = (
            lake[slice_def]
            .read()
            .where(
                (F.col("ano") >= start_date.year)
                & (F.col(slice_def.day) >= date_literal(start_date))
            )
        )
        warehouse_df = slice_def.derive(warehouse, start_date)
        month_cols = F.year(slice_def.day).alias("ano"), F.month(slice_def.day).alias(
            "mes"
        )
        tagged_dfs = lake_df.selectExpr("*", "1 AS in_lake"), warehouse_df.selectExpr(
            "*", "1 AS in_star"
        )
        return (
            union_all(tagged_dfs)
            .groupBy(*slice_def.schema)
            .agg(
                F.count("in_lake").alias("in_lake"), F.count("in_star").alias("in_star")
            )
            .groupBy(F.lit(slice_def.name).alias("slice_name"), *month_cols)
            .agg(
                F.expr("sum(in_lake) AS lake_rows"),
                F.expr("sum(in_star) AS warehouse_rows"),
                F.expr("sum(greatest(in_lake - in_star, 0)) AS only_in_lake"),
                F.expr("sum(greatest(in_star - in_lake, 0)) AS only_in_warehouse"),
            )
        )

    status_expr = "if(lake_rows = 0, 'missing', if(only_in_lake + only_in_warehouse > 0, 'stale', 'current'))"
    return union_all(map(reconcile_slice, SLICES)).withColumn(
        "status", F.expr(status_expr)
    )
