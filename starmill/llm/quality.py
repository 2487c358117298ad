"""A document quality classifier: a small calibrated neural network over pooled random-indexing word vectors."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.llm.executors import make_text_udf
from starmill.llm.labelled import sample_by_label
from starmill.llm.network import Network, compute_class_weights
from starmill.llm.random_indexing import (
    POOLED_FEATURES,
    train_word_vectors,
    pool_word_vectors,
    tokenize,
)

SAMPLE_PER_CLASS = 10_000
QUALITY_THRESHOLD = 0.7


@dataclass(frozen=True)
class QualityModel:
    """Word vectors and a classifier. The model size is fixed at about 1.6 MB, regardless of the training data."""

    vectors: np.ndarray
    network: Network

    def scores(self, texts: pa.Array) -> np.ndarray:
        tokens = tokenize(texts)
        return np.where(
            tokens.sizes > 0,
            self.network.probabilities(pool_word_vectors(tokens, self.vectors)),
            0.0,
        )

    def score(self, text: Column | str) -> Column:
        return make_text_udf(lambda texts: pa.array(self.scores(texts)), "double")(text)


def train_quality(
    docs: DataFrame, labels: DataFrame, sample_per_class: int = SAMPLE_PER_CLASS
) -> QualityModel:
    """Train word vectors on all texts and a classifier on at most `sample_per_class` documents per class.

    `labels` has columns (doc_id, quality); null labels are ignored. With no labelled documents,
    every text with at least one token scores 0.5.
    """
    vectors = train_word_vectors(docs)
    sample, positive_rate = sample_by_label(docs, labels, "quality", sample_per_class)

    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(pool_word_vectors(tokenize(texts), vectors)), pa.list_(pa.float64())
        )

    examples = sample.groupBy("label", "draw").agg(
        F.max(make_text_udf(extract_features, "array<double>")("text")).alias(
            "features"
        )
    )
    table = examples.toArrow().sort_by([("label", "ascending"), ("draw", "ascending")])
    features = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, POOLED_FEATURES)
    )
    is_positive = table["label"].to_numpy() == 1
    return QualityModel(
        vectors,
        Network.fit(
            features, is_positive, compute_class_weights(is_positive, positive_rate)
        ),
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace the `score` column with the probability that the full text is high quality.

    Null, empty and blank texts score 0. Identical texts get identical scores.
    """
    return docs.withColumn("score", model.score("text"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score at least `threshold`, with their columns unchanged."""
    return docs.where(model.score("text") >= threshold)
