"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.functions.money import sum_amount
from starmill.models.targets import log1p_sql
from starmill.slices.labels import purchase_days
from starmill.workspace import materialize

_RFM_COLUMNS = ("recency_days", "purchase_days", "revenue")

# K-means has converged once the centroids move by less than this many standard deviations.
_TOLERANCE = 0.02


def build_rfm_segments(
    sales: DataFrame, as_of: date, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each customer's RFM metrics and k-means segment, clustering on standardized log-transformed metrics."""
    rfm_df = materialize(
        purchase_days(sales)
        .groupBy("ClienteID")
        .agg(
            F.datediff(F.lit(as_of), F.max("Dia")).alias("recency_days"),
            F.count("*").alias("purchase_days"),
            sum_amount("ValorDia").alias("revenue"),
        )
    )
    log_exprs = [log1p_sql(column) for column in _RFM_COLUMNS]
    stats = rfm_df.selectExpr(
        *(f"struct(avg({x}), stddev_pop({x}), min({x}) < max({x}))" for x in log_exprs)
    ).first()
    scaled_features = [
        (F.expr(expr) - mean) / stddev
        for expr, (mean, stddev, has_variance) in zip(log_exprs, stats)
        if has_variance
    ]
    if not scaled_features:
        return rfm_df.withColumn("segment", F.lit(0))
    features_df = rfm_df.withColumn("point", array_to_vector(F.array(*scaled_features)))
    kmeans = KMeans(
        k=num_segments,
        seed=seed,
        tol=_TOLERANCE,
        maxIter=50,
        featuresCol="point",
        predictionCol="segment",
    )
    return kmeans.fit(features_df).transform(features_df).drop("point")
