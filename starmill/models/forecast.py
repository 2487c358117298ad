"""Forecast purchases and revenue for all customers known on a date, whether or not they bought that day.

The models train on earlier quarterly snapshots of the whole customer base, so churned and returning
customers have equal weight. Logistic regressions estimate purchase probabilities. Expected revenue is the
probability times the spend given a purchase, from a Poisson regression that keeps the total close to the actual.
"""

import json
import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.functions.dates import date_literal
from starmill.functions.money import sum_amount
from starmill.models.linear import LinearModel
from starmill.models.targets import log1p_sql
from starmill.models.training import compute_ranking_metrics
from starmill.slices.labels import REPURCHASE_DAYS, VALUE_DAYS, purchase_days
from starmill.sources.filesystem import StoragePath
from starmill.threads import run_concurrently
from starmill.workspace import materialize

log = logging.getLogger(__name__)

# Days before the forecast date. The latest snapshot's label horizon ends exactly on that date.
SNAPSHOT_AGES_DAYS = (REPURCHASE_DAYS, 182, 273, 365, 456, 547, 638, 730)
FEATURES = {
    "silence": "log1p(silence)",
    "long_silence": "sqrt(least(silence, 730))",
    # Expected number of purchases since the last one, at the customer's historical purchase rate.
    "missed_purchases": "log1p(silence * days_ever / (tenure - silence + 60))",
    "purchase_days_90": "log1p(days_90)",
    "purchase_days_365": "log1p(days_365)",
    "purchase_days_ever": "ln(days_ever)",
    "observed_period": "ln(30 + least(tenure, 365))",
    "tenure": "ln(30 + tenure)",
    "usual_spend": log1p_sql("double(spend_ever) / days_ever"),
    "is_same_season": "age % 365 = 0",
}
# Model name -> (training filter, label expression, GLM family).
_MODEL_SPECS = {
    "score": ("true", "bought_90", "binomial"),
    "spends": ("true", "int(revenue_30 > 0)", "binomial"),
    "spend": ("revenue_30 > 0", "revenue_30", "poisson"),
}


def build_customer_snapshots(sales: DataFrame, as_of: date) -> DataFrame:
    """Snapshot each customer known `age` days before `as_of`, with history through that day and later outcomes."""
    exploded_df = purchase_days(sales).withColumn(
        "age", F.explode(F.lit([0, *SNAPSHOT_AGES_DAYS]))
    )
    return (
        exploded_df.withColumn(
            "ago", F.datediff(date_literal(as_of), "Dia") - F.col("age")
        )
        .groupBy("ClienteID", "age")
        .agg(
            F.expr("min(ago) FILTER (WHERE ago >= 0) AS silence"),
            F.expr("max(ago) AS tenure"),
            F.expr("-min(ago) AS seen_for"),
            *(
                F.expr(f"count_if(ago BETWEEN 0 AND {days - 1}) AS days_{days}")
                for days in (90, 365)
            ),
            F.expr("count_if(ago >= 0) AS days_ever"),
            sum_amount(F.expr("if(ago >= 0, ValorDia, NULL)")).alias("spend_ever"),
            F.expr(f"int(any(-ago BETWEEN 1 AND {REPURCHASE_DAYS})) AS bought_90"),
            sum_amount(
                F.expr(f"if(-ago BETWEEN 1 AND {VALUE_DAYS}, ValorDia, NULL)")
            ).alias("revenue_30"),
        )
        .where("days_ever > 0")
    )


def forecast(
    sales: DataFrame, as_of: date, models_path: str, output_path: str
) -> DataFrame:
    """Fit the models, save them to `models_path` and write forecasts to `output_path`. Both paths must be new.

    If the sales data covers the forecast horizon, evaluation metrics are saved to `<models_path>/quality.json`.
    """
    spark = sales.sparkSession
    snapshots = materialize(build_customer_snapshots(sales, as_of))

    def fit_and_save(name: str) -> LinearModel:
        train_filter, label, family = _MODEL_SPECS[name]
        LinearModel.fit(
            snapshots.where(f"age > 0 AND {train_filter}"), FEATURES, label, family
        ).save(f"{models_path}/{name}")
        return LinearModel.load(f"{models_path}/{name}")

    scored_df = current_df = snapshots.where("age = 0")
    for name, model in run_concurrently(
        spark, {name: partial(fit_and_save, name) for name in _MODEL_SPECS}
    ).items():
        scored_df = model.predict(scored_df).withColumnRenamed("prediction", name)
    forecasts = scored_df.selectExpr(
        "ClienteID",
        "bought_90",
        "revenue_30",
        "score",
        "spends * least(spend, 1E36D) AS expected_revenue",
    )
    forecasts.write.parquet(output_path)
    forecasts = spark.read.schema(forecasts.schema).parquet(output_path)

    if not current_df.where(F.col("seen_for") >= REPURCHASE_DAYS).isEmpty():
        revenue_totals = forecasts.selectExpr(
            "double(sum(revenue_30)) AS revenue", "sum(expected_revenue) AS expected"
        )
        metrics = (
            compute_ranking_metrics(forecasts, "bought_90")
            | revenue_totals.first().asDict()
        )
        StoragePath(spark, f"{models_path}/quality.json").create_text(
            json.dumps(metrics)
        )
        log.info("Quality of the customer forecast: %s", metrics)
    return forecasts
