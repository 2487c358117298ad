"""Exact Jaccard similarity self-join on word shingles, using count-vector R-trees.

A single tree over the whole corpus would not fit in one task and would prune poorly in so many
dimensions. The corpus is therefore bucketed first, in steps that preserve every matching pair:

1. Documents with identical shingle sets are deduplicated, keeping the smallest doc_id.
2. Sets with too many exclusive shingles to reach the threshold cannot match anything. Sampling a
   third of the shingle hashes is enough to filter out most of them.
3. Prefix filtering sorts the shingles of each remaining set from rare to common. Matching sets share
   one within the first fifth (at 80%), so common boilerplate creates no buckets. A shingle's bucket key
   is the smallest row_id containing it, so a near duplicate goes to a few buckets, not one per shingle.

Within a bucket the tree bounds the overlaps, and the candidate pairs are verified on their full sets.

Texts are not truncated. Shingles are compared by 64-bit hashes. A null, empty or blank text has an
empty set and matches nothing. Duplicate rows each produce an output row, rows with a null doc_id are
dropped, and columns other than doc_id and text are ignored.
"""

from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmill.llm.bloom import apply_bloom_filter
from starmill.llm.count_tree import tree_candidates
from starmill.llm.executors import make_text_udf
from starmill.llm.linking import (
    CHUNK_SHINGLES,
    BucketSimilarityJoin,
    Similarity,
    summarize_shingle_sets,
    deduplicate_shingle_sets,
    add_row_ids,
    row_id,
    assign_representatives,
)
from starmill.llm.words import build_shingle_sets
from starmill.operators.joins import lookup_join
from starmill.workspace import materialize, scratch_tables, short_lived_shuffles

# Ratio of sampled shingles to the number of exclusive shingles needed to rule out any match for a set.
_INSPECTED_MARGIN = 1.6


def find_jaccard_components(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    chunk_shingles: int = CHUNK_SHINGLES,
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id), identifying each connected component by its smallest doc_id."""
    return _compute_components(docs, similarity, chunk_shingles).drop("row_id")


def find_jaccard_pairs(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    chunk_shingles: int = CHUNK_SHINGLES,
) -> tuple[DataFrame, DataFrame]:
    """Return matching pairs (first, second) of distinct sets, and each document's (doc_id, n_shingles, representative).

    The pair count is quadratic in the size of a near-duplicate cluster. Use `find_jaccard_components` to deduplicate.
    """
    with short_lived_shuffles(docs.sparkSession), scratch_tables(
        docs.sparkSession
    ) as persist:
        sets, distinct_sets, texts, members = _build_candidate_buckets(
            docs, similarity, persist
        )
        join = BucketSimilarityJoin(
            similarity, partial(tree_candidates, similarity), chunk_shingles
        )
        membership = assign_representatives(sets, distinct_sets).drop("row_id")
        return materialize(join.pairs(members, texts)), materialize(membership)


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one row per connected component, the one with the smallest doc_id, with all its columns.

    If several texts share a doc_id, the choice is deterministic and is never a duplicate of an earlier document.
    """
    representatives = _compute_components(docs, similarity, CHUNK_SHINGLES).where(
        "doc_id = component_id"
    )
    retained_ids = representatives.groupBy("doc_id").agg(
        F.min("row_id").alias("row_id")
    )
    rows = docs.select(row_id(), F.struct("*").alias("row"))
    return (
        rows.join(retained_ids, "row_id", "left_semi")
        .dropDuplicates(["row_id"])
        .select("row.*")
    )


def _compute_components(
    docs: DataFrame, similarity: Similarity, chunk_shingles: int
) -> DataFrame:
    with short_lived_shuffles(docs.sparkSession), scratch_tables(
        docs.sparkSession
    ) as persist:
        sets, distinct_sets, texts, members = _build_candidate_buckets(
            docs, similarity, persist
        )
        join = BucketSimilarityJoin(
            similarity, partial(tree_candidates, similarity), chunk_shingles
        )
        membership = assign_representatives(
            sets, distinct_sets, join.components(members, texts)
        )
        return materialize(
            membership.withColumnRenamed("representative", "component_id")
        )


def _build_candidate_buckets(
    docs: DataFrame, similarity: Similarity, persist: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Return all set summaries, the distinct ones, the candidate texts, and their bucket assignments."""
    texts = add_row_ids(docs)
    summarize_udf = make_text_udf(
        lambda batch: summarize_shingle_sets(
            build_shingle_sets(batch, similarity.width)
        ),
        "n_shingles bigint, digest binary",
    )
    sets = persist(
        texts.select("row_id", "doc_id", summarize_udf("text").alias("set")).select(
            "row_id", "doc_id", "set.*"
        )
    )
    distinct_sets = persist(deduplicate_shingle_sets(sets))

    nonempty_sets = distinct_sets.where("n_shingles > 0").withColumn(
        "owner", F.xxhash64("digest")
    )
    max_overlap = F.col("n_shingles") - F.coalesce("own", F.lit(0))
    candidates = lookup_join(
        nonempty_sets, "owner", _count_exclusive_shingles(texts, similarity), "owner"
    ).where(100 * max_overlap >= similarity.percent * F.col("n_shingles"))
    candidates = persist(candidates.select("row_id", "n_shingles"))
    candidate_texts = persist(
        lookup_join(
            apply_bloom_filter(texts, candidates, "row_id"),
            "row_id",
            candidates,
            "row_id",
            "inner",
        )
    )
    return (
        sets,
        distinct_sets,
        candidate_texts,
        persist(_build_prefix_buckets(candidate_texts, similarity)),
    )


def _count_exclusive_shingles(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return (owner, own): a lower bound on the number of shingles in each set that occur in no other set."""
    max_hash = min(
        int(_INSPECTED_MARGIN * (101 - similarity.percent) / 100 * 2**64), 2**64 - 1
    )

    def summarize_batch(batch: pa.Array) -> pa.Array:
        sets = build_shingle_sets(batch, similarity.width)
        return summarize_shingle_sets(
            sets, inspected=sets.where(sets.values <= max_hash).to_arrow()
        )

    summary = make_text_udf(
        summarize_batch, "n_shingles bigint, digest binary, inspected array<bigint>"
    )("text")
    return (
        texts.select(summary.alias("set"))
        .select(F.xxhash64("set.digest").alias("owner"), "set.inspected")
        .select("owner", F.explode_outer("inspected").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("owner").alias("owner"), F.max("owner").alias("last"))
        .where("owner = last")
        .groupBy("owner")
        .agg(F.count("shingle").alias("own"))
    )


def _build_prefix_buckets(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Bucket each set by its prefix: the rarest shingles, taken while enough remain to reach the threshold."""
    shingles_udf = make_text_udf(
        lambda batch: build_shingle_sets(batch, similarity.width).to_arrow(),
        "array<bigint>",
    )
    member_cols = ["row_id", "doc_id", "n_shingles"]
    doc_shingles = texts.select(
        *member_cols, F.explode(shingles_udf("text")).alias("shingle")
    )
    shingle_stats = doc_shingles.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.min("row_id").alias("cell")
    )
    frequency_window = Window.partitionBy("row_id").orderBy(
        F.desc("holders"), F.desc("cell")
    )
    return (
        lookup_join(
            doc_shingles,
            "shingle",
            shingle_stats.where("holders > 1"),
            "shingle",
            "inner",
        )
        .groupBy(*member_cols, "holders", "cell")
        .count()
        .withColumn("remaining", F.sum("count").over(frequency_window))
        .where(100 * F.col("remaining") >= similarity.percent * F.col("n_shingles"))
        .select("cell", *member_cols)
        .distinct()
    )
