"""Point-in-time customer features. No feature uses data from after its observation date."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.functions.money import TOTAL_TYPE
from starmill.operators.horizons import Timeline
from starmill.operators.joins import join_back
from starmill.slices.labels import is_late, purchase_days
from starmill.warehouse.marts import Mart
from starmill.workspace import materialize

LOOKBACK_DAYS = (90, 365)
PAYMENT_HISTORY_COLUMNS = (
    "paid_before",
    "late_before",
    "mean_days_late",
    "overdue_titles",
    "overdue_amount",
)

# Number of salt buckets per (customer, day) in the payment history join, to avoid hot keys.
_PARTS_PER_DAY = 256


def build_purchase_history(mart: Mart) -> DataFrame:
    """Return spend, product count, recency, tenure and trailing totals per customer and purchase day."""
    timeline = Timeline("ClienteID", "Dia")
    features = {
        "days_since_previous": timeline.days_since_previous(),
        "days_since_first": timeline.days_since_first(),
    }
    for days in LOOKBACK_DAYS:
        features[f"days_{days}"] = timeline.sum_between(F.lit(1), -days, -1).cast("int")
        features[f"spend_{days}"] = timeline.sum_between("ValorDia", -days, -1).cast(
            TOTAL_TYPE
        )
    daily_df = purchase_days(
        mart.sales("ClienteID", "ProdutoID"),
        F.count_distinct("ProdutoID").alias("products"),
    )
    return daily_df.drop("line_count").withColumns(features)


def build_payment_history(
    mart: Mart, *attributes: str, known_through: date | None = None
) -> DataFrame:
    """Return each receivable with `attributes` and the customer's history on other receivables before its due date.

    For receivables due after `known_through`, features are computed as of the end of that day instead.

    To avoid a pairwise self-join, each receivable emits deltas on the day after it falls due and
    the day after it is paid. The deltas are accumulated into daily running totals per customer,
    which are then joined back to the receivables.
    """
    helper_columns = {
        "day": F.least(
            "DataVencimento", F.date_add(F.lit(known_through).cast("date"), 1)
        ),
        "part": F.pmod(F.hash("RecebimentoID"), _PARTS_PER_DAY),
        "was_late": is_late(),
        "was_overdue": F.expr("int(coalesce(DiasEmAtraso > 0, true))"),
    }
    receivables = materialize(
        mart.receivables("ClienteID", *attributes).drop("ValorAtual", "ValorRecebido")
    )
    salted_df = receivables.withColumns(helper_columns)
    deltas = salted_df.selectExpr(
        "ClienteID",
        """stack(3,
            day,                 part, 0, 0,        0,            0,
            DataVencimento + 1,  NULL, 0, 0,        0,            was_overdue,
            DataRecebimento + 1, NULL, 1, was_late, DiasEmAtraso, -was_overdue
        ) AS (day, part, paid, late, days_late, overdue)""",
        "ValorOriginal",
    ).selectExpr("*", "overdue * ValorOriginal AS owed")
    measures = ("paid", "late", "days_late", "overdue", "owed")
    timeline = Timeline("ClienteID", "day")
    running_totals = (
        deltas.where(
            "day IS NOT NULL AND (part IS NOT NULL OR paid = 1 OR overdue = 1)"
        )
        .groupBy("ClienteID", "day", "part")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .withColumns({name: timeline.sum_through(name) for name in measures})
        .where("part IS NOT NULL")
    )
    # A receivable paid early is included in the running totals on its own due date, so subtract it.
    own_payment_sql = "int(coalesce(DataRecebimento < day, false))"
    return join_back(
        salted_df, running_totals, ["ClienteID", "day", "part"]
    ).selectExpr(
        *receivables.columns,
        f"paid - {own_payment_sql} AS paid_before",
        "late AS late_before",
        f"try_divide(days_late - {own_payment_sql} * coalesce(DiasEmAtraso, 0), paid - {own_payment_sql}) AS mean_days_late",
        "overdue AS overdue_titles",
        f"CAST(owed AS {TOTAL_TYPE}) AS overdue_amount",
    )
