"""Score toxicity by comparing how well text windows compress with toxic and non-toxic dictionaries.

Each word is compressed as a separate frame, so a distinct word is compressed once per batch and
a sliding window needs no extra compression. Which compressed-length differences count as evidence, and how much
evidence makes a document toxic, is calibrated on labelled documents held out from dictionary training.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmill.llm.dictionaries import NUM_OUTCOMES, Dictionaries, Vocabulary
from starmill.llm.executors import make_text_udf
from starmill.llm.labelled import sample_by_label
from starmill.llm.minhash import MinHash
from starmill.llm.network import compute_class_weights, sigmoid
from starmill.llm.words import Ragged, hash_shingles, iter_text_slices
from starmill.workspace import scratch_tables

TOXICITY_THRESHOLD = 0.5
WINDOW_WORDS = 100
SAMPLE_PER_CLASS = 5000
SAMPLE_BYTES_PER_CLASS = 10 << 20

_NUM_FOLDS = 5
_SLICE_BYTES = 1 << 22
# An outcome counts as evidence only if it is at least this many times as frequent in toxic documents.
_MIN_LIKELIHOOD_RATIO = 3
_L2_PENALTY = 0.3
# Score with all features and with only the top word and window, so a long text cannot dilute a toxic passage.
_FEATURE_MASKS = np.array([[1, 1, 1, 1, 1], [1, 1, 1, 0, 0]])


@dataclass(frozen=True)
class ToxicityModel:
    dictionaries: Dictionaries
    evidence: np.ndarray
    coefficients: np.ndarray

    @classmethod
    def fit(
        cls, texts: pa.Array, is_toxic: np.ndarray, toxic_rate: float
    ) -> "ToxicityModel":
        unique_indices = _deduplicate_by_minhash(texts)
        vocabulary, is_toxic = (
            Vocabulary.of(texts.take(unique_indices)),
            is_toxic[unique_indices],
        )
        encoded = vocabulary.texts

        def train_dictionaries(row_mask: np.ndarray | bool) -> Dictionaries:
            doc_frequencies = (
                vocabulary.holders(row_mask & class_mask)
                for class_mask in (is_toxic, ~is_toxic)
            )
            return Dictionaries.train(vocabulary.words, *doc_frequencies)

        folds = np.arange(len(encoded)) % _NUM_FOLDS
        outcomes = np.zeros(len(encoded.values), np.uint8)
        for fold in range(_NUM_FOLDS):
            holdout_mask = np.repeat(folds == fold, encoded.sizes)
            word_ids, inverse = np.unique(
                encoded.values[holdout_mask], return_inverse=True
            )
            outcomes[holdout_mask] = train_dictionaries(folds != fold).outcomes(
                vocabulary.words[word_ids]
            )[inverse]

        evidence = _compute_log_likelihood_ratios(
            outcomes, np.repeat(is_toxic, encoded.sizes)
        )
        features = _extract_features(Ragged(evidence[outcomes], encoded.offsets))
        weights = compute_class_weights(is_toxic, toxic_rate)
        return cls(
            train_dictionaries(True),
            evidence,
            np.array(
                [
                    _fit_logistic_regression(features * mask, is_toxic, weights)
                    for mask in _FEATURE_MASKS
                ]
            ),
        )

    def scores(self, texts: pa.Array) -> np.ndarray:
        vocabulary = Vocabulary.of(texts)
        word_evidence = self.evidence[self.dictionaries.outcomes(vocabulary.words)]
        features = _extract_features(
            Ragged(word_evidence[vocabulary.texts.values], vocabulary.texts.offsets)
        )
        return sigmoid((features[:, None] * self.coefficients).sum(axis=2).max(axis=1))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_per_class: int = SAMPLE_PER_CLASS,
    sample_bytes_per_class: int = SAMPLE_BYTES_PER_CLASS,
) -> ToxicityModel:
    """Train on `labels` (doc_id, toxic) using a sample of whole documents, capped per class by count and bytes.

    Null labels are ignored, and a duplicate doc_id counts once. With no labelled documents, every score is 0.5.
    """
    sample_df, toxic_rate = sample_by_label(docs, labels, "toxic", sample_per_class)
    table = _limit_sample_bytes(sample_df, sample_bytes_per_class).sort_by(
        [("label", "ascending"), ("draw", "ascending")]
    )
    return ToxicityModel.fit(
        table["text"].combine_chunks(), table["label"].to_numpy() == 1, toxic_rate
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the `score` column with the probability that the document is toxic.

    Null and empty texts are scored like any other text with no evidence. Identical texts get identical scores.
    """
    score_udf = make_text_udf(
        lambda texts: pa.array(model.scores(texts)), "double", _SLICE_BYTES
    )
    return docs.withColumn("score", score_udf("text"))


def _limit_sample_bytes(sample_df: DataFrame, max_bytes: int) -> pa.Table:
    """Collect up to `max_bytes` per class in `draw` order. Only sizes, not texts, are shuffled to a single task."""
    size = F.octet_length("text") + 1
    running_window = Window.partitionBy("label").orderBy("draw")
    with scratch_tables(sample_df.sparkSession) as materialize:
        texts = materialize(
            sample_df.where(size <= max_bytes)
            .groupBy("label", "draw")
            .agg(F.max("text").alias("text"))
        )
        within_limit_df = texts.select(
            "label", "draw", F.sum(size).over(running_window).alias("bytes")
        ).where(f"bytes <= {max_bytes}")
        return texts.join(F.broadcast(within_limit_df), "draw", "left_semi").toArrow()


def _deduplicate_by_minhash(texts: pa.Array) -> np.ndarray:
    """Return the indices of texts that share no MinHash value with an earlier text.

    Near-duplicates would make their rare words look predictive.
    """
    minhash = MinHash(permutations=3)
    signatures = [
        minhash.signatures(hash_shingles(texts[text_slice], minhash.similarity.width))
        for text_slice in iter_text_slices(texts)
    ]
    indices = np.arange(len(texts))
    for hashes in np.concatenate(signatures).T if signatures else ():
        indices = np.intersect1d(indices, np.unique(hashes, return_index=True)[1])
    return indices


def _compute_log_likelihood_ratios(
    outcomes: np.ndarray, toxic_mask: np.ndarray
) -> np.ndarray:
    """Return each outcome's toxic vs. non-toxic log-likelihood ratio, or 0 if the ratio is below the threshold."""
    toxic_counts, non_toxic_counts = (
        np.bincount(outcomes[mask], minlength=NUM_OUTCOMES)
        for mask in (toxic_mask, ~toxic_mask)
    )
    prior = (toxic_counts.sum() + 1) / (len(outcomes) + 2)
    ratio = (toxic_counts / prior + 2) / (non_toxic_counts / (1 - prior) + 2)
    ratio[0] = 1
    return np.log(np.where(ratio >= _MIN_LIKELIHOOD_RATIO, ratio, 1)).astype(np.float32)


def _extract_features(evidence: Ragged) -> np.ndarray:
    """Return per-text features: intercept, max word evidence, max window evidence, total evidence and length."""
    positions = np.flatnonzero(evidence.values)
    nonzero = Ragged(
        evidence.values[positions].astype(float),
        np.searchsorted(positions, evidence.offsets),
    )
    prefix_sums = np.concatenate([[0], np.cumsum(nonzero.values)])
    window_ends = np.minimum(
        np.searchsorted(positions, positions + WINDOW_WORDS),
        nonzero.offsets[nonzero.rows + 1],
    )
    return np.column_stack(
        [
            np.ones(len(evidence)),
            nonzero.reduce(np.maximum, nonzero.values),
            np.sqrt(
                nonzero.reduce(np.maximum, prefix_sums[window_ends] - prefix_sums[:-1])
            ),
            np.sqrt(nonzero.reduce(np.add, nonzero.values)),
            np.log1p(evidence.sizes / WINDOW_WORDS),
        ]
    )


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit an L2-regularized logistic regression using Newton's method."""
    coefficients = np.zeros(features.shape[1])
    for _ in range(25):
        scores = sigmoid(features @ coefficients)
        gradient = (
            features.T @ (weights * (scores - labels)) + _L2_PENALTY * coefficients
        )
        hessian = (
            features.T * (weights * scores * (1 - scores))
        ) @ features + _L2_PENALTY * np.eye(len(coefficients))
        coefficients -= np.linalg.solve(hessian, gradient)
    return coefficients
