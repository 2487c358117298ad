"""Model training, persistence, evaluation and scoring."""

import json
import logging
from dataclasses import dataclass
from datetime import date

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.models.features import build_payment_history
from starmill.models.linear import LinearModel
from starmill.models.targets import RECEIVABLE_ATTRIBUTES, Target, log1p_sql
from starmill.operators.ranking import add_row_numbers
from starmill.sources.filesystem import StoragePath
from starmill.threads import run_concurrently
from starmill.warehouse.marts import Mart
from starmill.workspace import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FittedModel:
    """A fitted model with its target and full dataset, including examples not used for training."""

    target: Target
    model: LinearModel
    examples: DataFrame

    def held_out_predictions(self) -> DataFrame:
        """Return the holdout ids and labels, with a probability `score` or an amount `prediction`."""
        target = self.target
        # Clamp to the valid range of an amount, which keeps predictions for outliers finite.
        amount_sql = "least(expm1(greatest(prediction, 0D)), 1E36D) AS prediction"
        output_sql = "prediction AS score" if target.is_binary else amount_sql
        return self.model.predict(target.held_out(self.examples)).selectExpr(
            *target.ids, target.column, output_sql
        )

    def held_out_explanations(self) -> DataFrame:
        """Return each feature's contribution to each holdout prediction, in log-odds or ln(1 + amount)."""
        target = self.target
        return self.model.explain(target.held_out(self.examples)).selectExpr(
            f"'{target.name}' AS model",
            "ClienteID",
            f"{target.day} AS Dia",
            (
                "RecebimentoID"
                if "RecebimentoID" in target.ids
                else "bigint(NULL) AS RecebimentoID"
            ),
            "feature",
            "deviation",
            "contribution",
            "baseline",
            "prediction",
        )

    def quality(self) -> dict[str, float | None]:
        """Return holdout metrics: ROC AUC and calibration, or mean absolute log error vs. the training median's."""
        label_col = self.target.column
        predictions = self.held_out_predictions()
        if self.target.is_binary:
            return compute_ranking_metrics(predictions, label_col)
        histogram = (
            self.target.training(self.examples)
            .groupBy(F.expr(f"round({log1p_sql(label_col)}, 3) AS level"))
            .count()
        )
        (median,) = histogram.selectExpr(
            "coalesce(percentile(level, 0.5, count), 0D)"
        ).first()
        errors = predictions.selectExpr(
            "count(*) AS examples",
            f"avg(abs({log1p_sql(label_col)} - log1p(prediction))) AS log_error",
            f"avg(abs({log1p_sql(label_col)} - {median!r}D)) AS log_error_of_median",
        )
        return errors.first().asDict()


def compute_ranking_metrics(
    scored_df: DataFrame, label_col: str
) -> dict[str, float | None]:
    """Return the example count, mean label, mean `score` and ROC AUC."""
    agg_exprs = (
        "count(*) AS examples",
        f"avg({label_col}) AS mean_label",
        "avg(score) AS mean_score",
    )
    stats = scored_df.selectExpr(*agg_exprs).first()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol=label_col
    )
    has_both_labels = stats.mean_label not in (None, 0, 1)
    return {
        **stats.asDict(),
        "roc_auc": evaluator.evaluate(scored_df) if has_both_labels else None,
    }


def fit(target: Target, mart: Mart) -> FittedModel:
    """Fit a model on all examples in the target's training period."""
    examples = materialize(target.examples(mart))
    model = LinearModel.fit(
        target.training(examples),
        target.features,
        target.label,
        target.family,
        target.categories,
    )
    return FittedModel(target, model, examples)


def load_fitted_model(target: Target, mart: Mart, model_dir: str) -> FittedModel:
    """Load a model saved by `train` and pair it with the mart's examples."""
    return FittedModel(
        target, LinearModel.load(f"{model_dir}/model"), target.examples(mart)
    )


def train(target: Target, mart: Mart, model_dir: str) -> FittedModel:
    """`fit`, then save the model as `<folder>/model` and its held-out quality as `<folder>/quality.json`."""
    fitted = fit(target, mart)
    spark = fitted.examples.sparkSession
    results = run_concurrently(
        spark,
        {
            "saved": lambda: fitted.model.save(f"{model_dir}/model"),
            "quality": fitted.quality,
        },
    )
    StoragePath(spark, f"{model_dir}/quality.json").create_text(
        json.dumps(results["quality"])
    )
    log.info("Held-out quality of the %s model: %s", target.name, results["quality"])
    return fitted


def rank_receivables_by_risk(model: LinearModel, mart: Mart, as_of: date) -> DataFrame:
    """Score unpaid receivables due after `as_of` with a late-payment model and rank them by amount at risk."""
    receivables = build_payment_history(
        mart, *RECEIVABLE_ATTRIBUTES, known_through=as_of
    )
    scored_df = model.predict(
        receivables.where(
            F.isnull("DataRecebimento") & (F.col("DataVencimento") > as_of)
        )
    ).selectExpr(
        "RecebimentoID",
        "ClienteID",
        "ValorOriginal",
        "prediction AS score",
        "prediction * ValorOriginal AS amount_at_risk",
    )
    return add_row_numbers(
        scored_df, [F.desc("amount_at_risk"), "RecebimentoID"], "risk_rank"
    )
