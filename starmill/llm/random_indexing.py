"""Train random-indexing word vectors on a full corpus and pool them per document.

Each token has a sparse random index vector. Its word vector is the sum of the index vectors of its left and
right neighbours across the corpus. Tokens are words or runs of punctuation. They are hashed into a fixed-size
vocabulary with a separate id range for each token shape, so rare words collide only with tokens of the
same shape. See Sahlgren, "An Introduction to Random Indexing" (TKE 2005).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.llm.executors import prepare_executors
from starmill.llm.words import (
    Ragged,
    hash_spans,
    is_letter_or_digit,
    is_space,
    mix64,
    iter_text_slices,
    to_utf8_bytes,
)

DIMENSIONS = 32
ROWS_PER_SHAPE = 2048
_LOWER, _CAPITALISED, _UPPER, _NUMBER, _MARK, _MARKS = _SHAPES = range(6)
VOCAB_SIZE = ROWS_PER_SHAPE * len(_SHAPES)
POOLED_FEATURES = 3 * DIMENSIONS + 2

_NONZERO_ENTRIES = 4
# A lag of two aligns a repeated word with itself, whether or not punctuation separates the repeats.
_TOKEN_LAG = 2
_POOLING_BATCH_SIZE = 1 << 13


def tokenize(texts: pa.Array) -> Ragged:
    """Return the hashed token ids of each text, which index the word vector table."""
    encoded = to_utf8_bytes(texts)
    data = encoded.values
    char_class = (~is_space(data)).view(np.uint8) + is_letter_or_digit(data)
    boundaries = np.flatnonzero(np.diff(char_class, prepend=np.uint8(0)))
    start_indices = np.flatnonzero(char_class[boundaries])
    starts = boundaries[start_indices]
    ends = boundaries[start_indices + 1]

    first_byte = data[starts]
    last_byte = data[ends - 1]
    is_multibyte = ends - starts > 1
    shape = np.select(
        [
            char_class[starts] == 1,
            first_byte - np.uint8(ord("0")) < 10,
            is_multibyte & _is_uppercase(last_byte),
            _is_uppercase(first_byte),
        ],
        [_MARK + is_multibyte, _NUMBER, _UPPER, _CAPITALISED],
        _LOWER,
    )
    token_ids = shape * ROWS_PER_SHAPE + (
        hash_spans(data, starts, ends) % ROWS_PER_SHAPE
    ).astype(np.intp)
    return Ragged(token_ids, np.searchsorted(starts, encoded.offsets))


def compute_context_sums(tokens: Ragged) -> np.ndarray:
    """Sum the neighbours' index vectors for each token id, using separate vectors for left and right context."""
    same_doc = np.ones(len(tokens.values) + 1, bool)
    same_doc[tokens.offsets] = False
    left = tokens.values[:-1][same_doc[1:-1]]
    right = tokens.values[1:][same_doc[1:-1]]
    # Each dimension has separate counters for +1 and -1 entries.
    counters = np.zeros(VOCAB_SIZE * DIMENSIONS * 2, np.int64)
    for side, (token, neighbour) in enumerate(((left, right), (right, left))):
        indices = token[:, None] * (DIMENSIONS * 2) + _index_entries(side).take(
            neighbour, axis=0
        )
        counters += np.bincount(indices.ravel(), minlength=len(counters))
    return (counters[::2] - counters[1::2]).reshape(VOCAB_SIZE, DIMENSIONS)


def train_word_vectors(docs: DataFrame) -> np.ndarray:
    """Train the word vector table. Each task pre-aggregates its partition, so only fixed-size tables are shuffled."""
    prepare_executors(docs.sparkSession)
    dim_columns = [f"dimension_{dim}" for dim in range(DIMENSIONS)]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((VOCAB_SIZE, DIMENSIONS), np.int64)
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"], 1 << 21):
                sums += compute_context_sums(tokenize(batch["text"][text_slice]))
        nonzero_rows = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *sums[nonzero_rows].T], ["row", *dim_columns]
        )

    partial_sums = docs.select("text").mapInArrow(
        sum_partition, ", ".join(f"{name} bigint" for name in ["row", *dim_columns])
    )
    totals = (
        partial_sums.groupBy("row")
        .agg(*(F.sum(name).alias(name) for name in dim_columns))
        .toArrow()
    )
    sums = np.zeros((VOCAB_SIZE, DIMENSIONS))
    sums[totals["row"].to_numpy()] = np.column_stack(
        [totals[name].to_numpy() for name in dim_columns]
    )
    return build_word_vectors(sums)


def build_word_vectors(context_sums: np.ndarray) -> np.ndarray:
    """Build unit vectors from context sums, adding each token's index vector to separate words in similar contexts."""
    entries = _index_entries(2)
    index_vectors = np.zeros((VOCAB_SIZE, DIMENSIONS))
    np.add.at(
        index_vectors,
        (np.arange(VOCAB_SIZE)[:, None], entries // 2),
        1 - 2 * (entries % 2),
    )
    return _l2_normalize(
        _l2_normalize(context_sums) + _l2_normalize(index_vectors) / 2
    ).astype(np.float32)


def pool_word_vectors(tokens: Ragged, vectors: np.ndarray) -> np.ndarray:
    """Pool each text's word vectors into a feature vector.

    The features are the mean, standard deviation and RMS lagged difference of each dimension,
    followed by measures of token count and lexical diversity.
    """
    pooled = np.zeros((len(tokens), POOLED_FEATURES))
    means, stds, rms_diffs, count_features = np.split(
        pooled, [DIMENSIONS, 2 * DIMENSIONS, 3 * DIMENSIONS], axis=1
    )
    for row in range(len(tokens)):
        for start in range(0, len(tokens[row]), _POOLING_BATCH_SIZE):
            with_lookahead = vectors.take(
                tokens[row][start : start + _POOLING_BATCH_SIZE + _TOKEN_LAG], axis=0
            )
            block = with_lookahead[:_POOLING_BATCH_SIZE]
            diffs = with_lookahead[_TOKEN_LAG:] - with_lookahead[:-_TOKEN_LAG]
            means[row] += np.einsum("ij->j", block)
            stds[row] += np.einsum("ij,ij->j", block, block)
            rms_diffs[row] += np.einsum("ij,ij->j", diffs, diffs)
    sizes = tokens.sizes[:, None]
    means /= np.maximum(sizes, 1)
    stds[:] = np.sqrt(np.maximum(stds - sizes * means**2, 0) / np.maximum(sizes - 1, 1))
    rms_diffs[:] = np.sqrt(rms_diffs / np.maximum(sizes - _TOKEN_LAG, 1))
    num_distinct = np.array(
        [np.count_nonzero(np.bincount(tokens[row])) for row in range(len(tokens))]
    )
    count_features[:, 0] = (tokens.sizes + 1) ** -0.5
    count_features[:, 1] = np.log(num_distinct + 2) / np.log(
        np.minimum(tokens.sizes, VOCAB_SIZE) + 2
    )
    return pooled


def _index_entries(side: int) -> np.ndarray:
    """Return each token's sparse index vector entries, encoded as 2 * dimension, plus 1 if the sign is negative."""
    entry_ids = np.arange(
        side * VOCAB_SIZE * _NONZERO_ENTRIES, (side + 1) * VOCAB_SIZE * _NONZERO_ENTRIES
    )
    return (
        (mix64(entry_ids) % (2 * DIMENSIONS))
        .astype(np.int8)
        .reshape(VOCAB_SIZE, _NONZERO_ENTRIES)
    )


def _is_uppercase(data: np.ndarray) -> np.ndarray:
    return data - np.uint8(ord("A")) < 26


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
