"""Logistic, linear and Poisson regression with per-feature explanations.

A model is a Spark ML pipeline that includes its feature expressions, so a saved model is
self-contained. Features are centred on their training means: missing values are mean-imputed, and
the intercept corresponds to the prediction for the average example. Fitting takes one pass over the data
for linear regression and a few passes for the other families.

A categorical column of any cardinality is target-encoded as one feature: each value's log odds ratio
against the base rate. The encoding table (`effects`) is saved with the model and joined to the input.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.operators.joins import lookup_join
from starmill.sources.filesystem import StoragePath
from starmill.workspace import cached, materialize

_FEATURE_PREFIX = "feature_"
_L2_PENALTY = 1e-3
_TOLERANCE = 1e-3
_NEUTRAL_WEIGHT = 0.01
# Pseudo-count that shrinks each category value's target encoding toward the base rate.
_SMOOTHING = 30


@dataclass(frozen=True)
class LinearModel:
    stages: PipelineModel
    effects: Mapping[str, DataFrame]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Mapping[str, str],
        label: str,
        family: str,
        categorical_columns: Sequence[str] = (),
    ) -> "LinearModel":
        """Fit on all rows of `df`. `label` and the values of `features` are SQL expressions over its columns.

        `family` is 'binomial', 'gaussian' or 'poisson'. Only 'binomial' supports `categorical_columns`,
        which must be integer columns.
        """
        encodings = {
            column: materialize(_compute_log_odds_ratios(df, column, label))
            for column in categorical_columns
        }
        features = {
            **features,
            **{
                column: f"coalesce(effect_of_{column}, 0D)"
                for column in categorical_columns
            },
        }
        df = _apply_target_encodings(df, encodings)
        means = df.selectExpr(
            *(f"coalesce(avg(double({sql})), 0D)" for sql in features.values())
        ).first()
        feature_columns = [_FEATURE_PREFIX + name for name in features]
        centred_sql = ", ".join(
            f"coalesce(double({sql}) - ({mean!r}D), 0D) AS {column}"
            for column, sql, mean in zip(feature_columns, features.values(), means)
        )
        transformer = SQLTransformer(statement=f"SELECT *, {centred_sql} FROM __THIS__")
        assembler = VectorAssembler(inputCols=feature_columns, outputCol="features")
        regression = GeneralizedLinearRegression(
            family=family, regParam=_L2_PENALTY, tol=_TOLERANCE, weightCol="weight"
        )
        # A low-weight neutral row keeps the fit well-defined for single-class or empty training data.
        neutral_df = df.sparkSession.range(1, numPartitions=1).selectExpr(
            "0D" if family == "gaussian" else "0.5D",
            f"{_NEUTRAL_WEIGHT}D",
            *("0D" for _ in feature_columns),
        )
        features_df = transformer.transform(df).selectExpr(
            f"double({label}) AS label", "1D AS weight", *feature_columns
        )
        with cached(
            assembler.transform(features_df.union(neutral_df)).drop(*feature_columns)
        ) as train_df:
            return cls(
                PipelineModel([transformer, assembler, regression.fit(train_df)]),
                encodings,
            )

    @classmethod
    def load(cls, path: str) -> "LinearModel":
        spark = SparkSession.active()
        categorical_columns = StoragePath(spark, f"{path}/effects").names("*")
        encodings = {
            column: spark.read.parquet(f"{path}/effects/{column}")
            for column in categorical_columns
        }
        return cls(PipelineModel.load(path), encodings)

    def save(self, path: str) -> None:
        """Save the model to `path`, which must not already exist."""
        self.stages.save(path)
        for column, encoding_df in self.effects.items():
            encoding_df.write.parquet(f"{path}/effects/{column}")

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a `prediction` column containing a probability or an estimate of the label."""
        return self.stages.transform(_apply_target_encodings(df, self.effects)).select(
            *df.columns, "prediction"
        )

    def explain(self, df: DataFrame) -> DataFrame:
        """Like `predict`, but return one row per feature with its `deviation` from the mean and its `contribution`.

        The `baseline` and an input row's contributions sum to its prediction on the link scale (log-odds for a
        probability). For a linear model with independent features, the contributions are the Shapley values.
        """
        _, assembler, glm = self.stages.stages
        contribution_exprs = [
            f"'{column.removeprefix(_FEATURE_PREFIX)}', {column}, {column} * ({float(coefficient)!r}D)"
            for column, coefficient in zip(assembler.getInputCols(), glm.coefficients)
        ]
        return self.stages.transform(
            _apply_target_encodings(df, self.effects)
        ).selectExpr(
            *df.columns,
            "prediction",
            f"{glm.intercept!r}D AS baseline",
            f"stack({len(contribution_exprs)}, {', '.join(contribution_exprs)}) AS (feature, deviation, contribution)",
        )


def _compute_log_odds_ratios(df: DataFrame, column: str, label: str) -> DataFrame:
    (base_rate,) = df.selectExpr(
        f"(count_if({label} = 1) + 1) / (count(*) + 2)"
    ).first()
    positives = F.count_if(F.expr(f"{label} = 1")) + _SMOOTHING * base_rate
    odds = positives / (F.count("*") + _SMOOTHING - positives)
    return df.groupBy(column).agg(
        F.ln(odds * (1 - base_rate) / base_rate).alias(f"effect_of_{column}")
    )


def _apply_target_encodings(
    df: DataFrame, encodings: Mapping[str, DataFrame]
) -> DataFrame:
    for column, encoding_df in encodings.items():
        df = lookup_join(df, column, encoding_df, column, sample_from=df)
    return df
