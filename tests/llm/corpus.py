"""Small, fully synthetic text corpora for tests."""

import random
import re
import string
from collections.abc import Sequence
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = "row_id digest cell size key row score shard slot pii new range label copies length offset place".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "One",
    "two words",
    "a\0b c d É 😀",
    "same " * 50,
]

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu an er il on us".split()
_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_prose(rng: random.Random, num_words: int) -> str:
    """Generate random sentences from stop words and synthetic words."""
    sentences = []
    while num_words > 0:
        sentence_length = min(num_words, rng.randint(4, 14))
        words = [
            (
                rng.choice(["the", "of", "and", "to", "in"])
                if rng.random() < 0.3
                else "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))
            )
            for _ in range(sentence_length)
        ]
        sentences.append(" ".join(words).capitalize() + ".")
        num_words -= sentence_length
    return " ".join(sentences)


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def generate_duplicate_clusters(seed: int = 0) -> list[tuple[int, str | None]]:
    """Generate edge cases, exact duplicates, near duplicates (dense, sparse, chained) and shared boilerplate."""
    rng = random.Random(seed)
    boilerplate, dense_base, sparse_base, long_text = (
        generate_prose(rng, n) for n in (90, 200, 120, 40_000)
    )
    edit_chain = [generate_prose(rng, 150)]
    for _ in range(8):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 3))
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[dense_base] * 20,
        *(apply_random_edits(rng, dense_base, 1) for _ in range(25)),
        *(apply_random_edits(rng, sparse_base, rng.randint(1, 3)) for _ in range(40)),
        *(
            f"{boilerplate} {generate_prose(rng, rng.randint(5, 60))}"
            for _ in range(30)
        ),
        *(generate_prose(rng, rng.randint(1, 80)) for _ in range(30)),
        *edit_chain,
        long_text,
        apply_random_edits(rng, long_text, 300),
        long_text[: len(long_text) // 2] + generate_prose(rng, 20_000),
    ]
    return list(zip(rng.sample(range(-500, 2**40, 2**20 + 1), len(texts)), texts))


def create_documents_df(
    spark: SparkSession, rows: Sequence[Sequence], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from (doc_id, text) or (doc_id, text, source) rows, adding `CONFLICTING_COLUMNS`."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    return with_conflicting_columns(spark.createDataFrame(table).coalesce(partitions))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER_ASCII))


def build_shingle_set(text: str | None, width: int = 5) -> frozenset:
    words = split_words(text)
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_similar_pairs(
    rows: Sequence[Sequence], width: int = 5, percent: int = 80
) -> set[tuple[int, int]]:
    """Compare all documents and return the id pairs whose Jaccard similarity meets the `percent` threshold."""
    shingle_sets = sorted((row[0], build_shingle_set(row[1], width)) for row in rows)
    return {
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(shingle_sets, 2)
        if (overlap := len(left & right))
        and 100 * overlap >= percent * (len(left) + len(right) - overlap)
    }


def components(
    rows: Sequence[Sequence], width: int = 5, percent: int = 80
) -> dict[int, int]:
    labels = {row[0]: row[0] for row in rows}
    for left_id, right_id in brute_force_similar_pairs(rows, width, percent):
        min_label, max_label = sorted((labels[left_id], labels[right_id]))
        labels = {
            doc_id: min_label if label == max_label else label
            for doc_id, label in labels.items()
        }
    return labels
