"""Label definitions for repurchase, late payment and forward value.

A horizon runs from the day after a purchase through its last day, inclusive. Same-day sales are
excluded; returns and zero amounts are included.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.dates import key_to_date
from starmill.functions.money import TOTAL_TYPE, sum_amount
from starmill.operators.horizons import Timeline
from starmill.operators.joins import join_back, lookup_join
from starmill.operators.skew import hot_groups

REPURCHASE_DAYS = 90
LATE_DAYS = 30
VALUE_DAYS = 30


def is_late(days: int = LATE_DAYS) -> Column:
    """Return 1 for a receivable paid more than `days` days late, else 0. Unpaid ones get 0, even if overdue."""
    return F.when(F.col("DiasEmAtraso") > days, 1).otherwise(0)


def aggregate_daily_sales(sales: DataFrame) -> DataFrame:
    """Aggregate the sales fact table to one row per ClienteKey and DateKey, with ValorDia and line_count."""
    return sales.groupBy("ClienteKey", "DateKey").agg(
        sum_amount("ValorVendaReal").alias("ValorDia"), F.count("*").alias("line_count")
    )


def repurchase_slice(
    sales: DataFrame,
    calendar: DataFrame,
    days: int = REPURCHASE_DAYS,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Label each sales fact row with whether the customer buys again within `days` days.

    Pass a cached `aggregate_daily_sales` result as `totals` to avoid two scans.
    """
    label_col = f"Recompra{days}Dias"
    join_keys = ["ClienteKey", "DateKey"]
    if totals is None:
        purchase_days_df = sales.select(*join_keys).distinct()
        hot_keys = None
    else:
        purchase_days_df = totals.select(*join_keys)
        hot_keys = partial(hot_groups, totals, "line_count")
    daily_labels_df = _with_calendar_date(
        purchase_days_df, calendar, "DataVenda"
    ).withColumn(
        label_col, Timeline("ClienteKey", "DataVenda").returns_within(days).cast("int")
    )
    labelled_df = join_back(
        sales, daily_labels_df, join_keys, sample_from=sales, hot_keys=hot_keys
    )
    return labelled_df.selectExpr(
        *join_keys, "DataVenda", "ValorVendaReal AS Valor", label_col
    )


def build_late_payment_slice(
    receivables_df: DataFrame, days: int = LATE_DAYS
) -> DataFrame:
    """Label each receivables fact row using `is_late`, and add date columns derived from its date keys."""
    return receivables_df.select(
        "RecebimentoID",
        "ParcelaKey",
        "ClienteKey",
        "FormaPagamentoKey",
        "SituacaoTituloKey",
        "NotaFiscalKey",
        "DataVencimentoKey",
        "DataRecebimentoKey",
        key_to_date(F.col("DataVencimentoKey")).alias("DataVencimento"),
        key_to_date(F.col("DataRecebimentoKey")).alias("DataRecebimento"),
        "ValorOriginal",
        "ValorAtual",
        "ValorRecebido",
        "DiasEmAtraso",
        is_late(days).alias(f"Atraso{days}Dias"),
    )


def forward_value_slice(
    sales: DataFrame,
    calendar: DataFrame,
    days: int = VALUE_DAYS,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Compute each customer's spend per purchase day and over the next `days` days from the sales fact table.

    Pass a cached `aggregate_daily_sales` result as `totals` to avoid a scan.
    """
    daily_df = aggregate_daily_sales(sales) if totals is None else totals
    return compute_forward_values(
        _with_calendar_date(daily_df, calendar, "Dia"), "ClienteKey", days
    )


def compute_forward_values(
    daily_df: DataFrame, customer_col: str, days: int = VALUE_DAYS
) -> DataFrame:
    """Sum ValorDia over the next `days` days, dropping rows with no sale in that window.

    `daily_df` must be unique on `customer_col` and Dia.
    """
    timeline = Timeline(customer_col, "Dia")
    target_col = f"ValorProximos{days}Dias"
    forward_cols = {
        target_col: timeline.sum_between("ValorDia", 1, days).cast(TOTAL_TYPE),
        "returns": timeline.returns_within(days),
    }
    return (
        daily_df.withColumns(forward_cols)
        .where("returns")
        .select(customer_col, "Dia", "ValorDia", target_col)
    )


def purchase_days(sales: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate mart sales to one row per ClienteID and Dia, with ValorDia, line_count and any extra `measures`."""
    return sales.groupBy("ClienteID", F.col("DataVenda").alias("Dia")).agg(
        sum_amount("ValorVendaReal").alias("ValorDia"),
        F.count("*").alias("line_count"),
        *measures,
    )


def compute_targets_by_horizon(sales: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """Compute repurchase and forward value targets per purchase day and horizon, using a single sort."""
    timeline = Timeline("ClienteID", "Dia")
    horizon_structs = [
        F.struct(
            F.lit(days).alias("horizon"),
            timeline.sum_between(F.lit(1), 1, days).cast("int").alias("purchase_days"),
            timeline.sum_between("ValorDia", 1, days).cast(TOTAL_TYPE).alias("spend"),
        )
        for days in horizons
    ]
    return (
        purchase_days(sales)
        .withColumn("periods", F.array(*horizon_structs))
        .selectExpr("ClienteID", "Dia", "inline(periods)")
        .selectExpr(
            "* EXCEPT (spend)",
            "int(purchase_days > 0) AS repurchase",
            "if(purchase_days > 0, spend, NULL) AS forward_value",
        )
    )


def _with_calendar_date(df: DataFrame, calendar: DataFrame, date_col: str) -> DataFrame:
    """Add the calendar date for each DateKey. Unmatched keys fail the job, since dropping rows would change labels."""
    joined_df = lookup_join(
        df, "DateKey", calendar.selectExpr("DateKey", f"Data AS {date_col}"), "DateKey"
    )
    return joined_df.withColumn(
        date_col,
        F.expr(
            f"coalesce({date_col}, raise_error('The calendar has no day ' || DateKey))"
        ),
    )
