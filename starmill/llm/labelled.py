"""Training samples and holdout folds of labelled documents for classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.operators.joins import union_all
from starmill.workspace import materialize


def is_in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of doc_id as a string, modulo `n_folds`, equals `fold`."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds == fold


def sample_by_label(
    docs: DataFrame, labels: DataFrame, label_col: str, max_per_class: int
) -> tuple[DataFrame, float]:
    """Return a stratified sample (draw, label, text) and the smoothed positive rate of all labelled documents.

    Up to `max_per_class` documents per label are selected by `draw`, a hash of doc_id. Labels other than 0
    and 1 and labels without a document are ignored, and conflicting labels resolve to 1. Capping the
    sample size allows its ids to be broadcast, which avoids shuffling the texts.
    """
    valid_labels = (
        labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
        .where("label IN (0, 1)")
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .withColumn("draw", F.xxhash64("doc_id"))
    )
    valid_labels = materialize(valid_labels)
    n_positive, n_total = valid_labels.selectExpr(
        "count_if(label = 1)", "count(*)"
    ).first()
    sample = union_all(
        valid_labels.where(F.col("label") == value).orderBy("draw").limit(max_per_class)
        for value in (0, 1)
    )
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(sample), "doc_id").select("draw", "label", "text"), (
        n_positive + 1
    ) / (n_total + 2)
