"""Entry points for features and models. The `source` directory holds a loaded warehouse or the source tables.

Models are saved to the new directory `models`, which defaults to a path in the shared working directory.
"""

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmill.defaults import AS_OF, FORECAST_AS_OF
from starmill.models import features, forecast, targets, training
from starmill.models.linear import LinearModel
from starmill.models.segments import build_rfm_segments
from starmill.operators.joins import union_all
from starmill.threads import run_concurrently
from starmill.warehouse.marts import open_mart
from starmill.workspace import new_temp_path


def purchase_history_features(spark: SparkSession, source: str) -> DataFrame:
    """Return point-in-time purchase history features per customer and purchase day."""
    return features.build_purchase_history(open_mart(spark, source))


def payment_history_features(spark: SparkSession, source: str) -> DataFrame:
    """Return each receivable with the customer's payment history before its due date."""
    history_df = features.build_payment_history(open_mart(spark, source))
    return history_df.select(
        "RecebimentoID",
        "ClienteID",
        "DataVencimento",
        *features.PAYMENT_HISTORY_COLUMNS,
    )


def _train_and_predict_holdout(
    target: targets.Target,
    spark: SparkSession,
    source: str,
    models: str | None,
    as_of: date,
) -> DataFrame:
    model_path = f"{models or new_temp_path(spark, 'models')}/{target.name}"
    return training.train(
        replace(target, as_of=as_of), open_mart(spark, source), model_path
    ).held_out_predictions()


def train_repurchase_model(
    spark: SparkSession, source: str, models: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Train and save the 90-day repurchase model, then score the held-out final year."""
    return _train_and_predict_holdout(targets.REPURCHASE, spark, source, models, as_of)


def train_late_payment_model(
    spark: SparkSession, source: str, models: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Train and save the late-payment model (over 30 days past due), then score the held-out final year."""
    return _train_and_predict_holdout(
        targets.LATE_PAYMENT, spark, source, models, as_of
    )


def train_forward_value_model(
    spark: SparkSession, source: str, models: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Train and save the 30-day spend model for returning customers, then score the held-out final year."""
    return _train_and_predict_holdout(
        targets.FORWARD_VALUE, spark, source, models, as_of
    )


def score_open_receivables(
    spark: SparkSession,
    source: str,
    model: str | None = None,
    lake: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Rank receivables not yet due by amount at risk and write them to a new lake directory for `as_of`.

    `model` is the path to a saved late-payment model. If omitted, a model is fitted and saved first.
    """
    mart = open_mart(spark, source)
    if model is None:
        model = new_temp_path(spark, "model")
        training.fit(targets.LATE_PAYMENT, mart).model.save(model)
    scores = training.rank_receivables_by_risk(LinearModel.load(model), mart, as_of)
    output_path = f"{lake or new_temp_path(spark, 'lake')}/late_payment_scores/{as_of}"
    scores.write.parquet(output_path)
    return spark.read.schema(scores.schema).parquet(output_path)


def explain_model_scores(
    spark: SparkSession, source: str, saved: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Return per-feature contributions to each held-out prediction for all three models.

    `saved` is the directory where the training jobs saved the models. If omitted, they are fitted first.
    """
    mart = open_mart(spark, source)

    def explain_target(target: targets.Target) -> DataFrame:
        fitted = (
            training.load_fitted_model(target, mart, f"{saved}/{target.name}")
            if saved
            else training.fit(target, mart)
        )
        return fitted.held_out_explanations()

    jobs = {
        target.name: partial(explain_target, replace(target, as_of=as_of))
        for target in targets.TARGETS
    }
    return union_all(run_concurrently(spark, jobs).values())


def forecast_customer_revenue(
    spark: SparkSession,
    source: str,
    models: str | None = None,
    lake: str | None = None,
    as_of: date = FORECAST_AS_OF,
) -> DataFrame:
    """Forecast 90-day purchase probability and 30-day revenue for every customer known on `as_of`.

    Forecasts are written to a new lake directory for that date, along with any outcomes observed so far.
    """
    models = f"{models or new_temp_path(spark, 'models')}/customer_forecast"
    sales = open_mart(spark, source).sales("ClienteID")
    return forecast.forecast(
        sales,
        as_of,
        models,
        f"{lake or new_temp_path(spark, 'lake')}/customer_forecasts/{as_of}",
    )


def segment_customers(
    spark: SparkSession, source: str, as_of: date = AS_OF
) -> DataFrame:
    """Cluster customers with purchases into five segments by recency, frequency and monetary value (RFM)."""
    return build_rfm_segments(open_mart(spark, source).sales("ClienteID"), as_of)
