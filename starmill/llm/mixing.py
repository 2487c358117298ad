"""Mix sources according to target weights, using subset sum to meet each source's word budget.

A source is first repeated in full as often as its target allows. To fill the remaining budget, its
documents are counted by exact length, a bounded knapsack decides how many of each length get an extra
copy, and a seeded hash selects which ones. A task only needs the length histogram of one source.

A document's size is its word count, and documents without words are never selected. A null source is
treated as a separate source, and a source without a weight gets no budget. Duplicate rows count as
separate documents, as do texts with a shared or null doc_id.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.llm.executors import make_text_udf
from starmill.llm.knapsack import select_within_budget
from starmill.llm.words import count_words
from starmill.operators.joins import join_back
from starmill.operators.ranking import add_row_numbers
from starmill.workspace import materialize


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Return (source, weight), assigning weights round-robin to sources sorted by code point, nulls last."""
    ranked_sources = add_row_numbers(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "place"
    )
    weight_idx = F.pmod(F.col("place") - 1, F.lit(len(cycle))).cast("int")
    return ranked_sources.select(
        "source", F.lit([float(weight) for weight in cycle])[weight_idx].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return (doc_id, size, source_size, target, taken, source, copies, text_hash) for every input row.

    The budget, `share` of the total word count, is split across sources by `weights` (source, weight).
    Each target is capped at `max_repeats` times the source's size, and the excess is redistributed to
    the other sources by weight. Input columns other than doc_id, source and text are ignored.
    """
    word_count = make_text_udf(lambda texts: pa.array(count_words(texts)), "bigint")(
        "text"
    )
    doc_sizes = materialize(
        docs.select("doc_id", "source", _text_hash(), word_count.alias("size"))
    )
    histogram = materialize(
        doc_sizes.groupBy("source", "size").agg(F.count("*").alias("documents"))
    )
    targets = _compute_source_targets(histogram, weights, share, max_repeats)
    quotas = (
        join_back(histogram, targets, ["source"])
        .groupBy("source")
        .applyInArrow(
            _make_quota_allocator(seed),
            "source string, size bigint, source_size bigint, target double, repeats bigint, extra bigint",
        )
    )

    # Ranking requires non-null group keys. The prefix distinguishes a null source from an empty string.
    keyed_docs = doc_sizes.withColumn(
        "group", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    )
    sample_key = F.xxhash64(F.lit(seed), "doc_id", "text_hash")
    ranked = add_row_numbers(
        keyed_docs, [sample_key, "doc_id"], "place", ["group", "size"]
    )
    copies = F.col("repeats") + (F.col("place") <= F.col("extra")).cast("int")
    selected_words = copies * F.col("size")
    return join_back(ranked, quotas, ["source", "size"], sample_from=doc_sizes).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        selected_words.alias("taken"),
        "source",
        copies.alias("copies"),
        "text_hash",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Emit the planned copies of each full row. Rows with the same doc_id, source and text are interchangeable."""
    doc_key, plan_key = (
        F.struct("doc_id", "source", text_hash).alias("key")
        for text_hash in (_text_hash(), "text_hash")
    )
    copy_counts = (
        plan.where("copies > 0").groupBy(plan_key).agg(F.sum("copies").alias("copies"))
    )
    rows = (
        docs.select(doc_key, F.struct("*").alias("row"))
        .join(copy_counts, "key")
        .dropDuplicates(["key"])
    )
    return rows.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def _text_hash() -> Column:
    return F.xxhash64("text").alias("text_hash")


def _compute_source_targets(
    histogram: DataFrame, weights: DataFrame, share: float, max_repeats: int
) -> DataFrame:
    """Compute (source, source_size, target) by water-filling.

    The number of words per unit of weight is raised until no further source reaches its cap.
    """
    word_counts = histogram.select(
        "source", (F.col("size") * F.col("documents")).alias("words")
    )
    sources = materialize(
        word_counts.unionByName(
            weights.select("source", F.col("weight").cast("double")),
            allowMissingColumns=True,
        )
        .groupBy("source")
        .agg(
            F.sum("words").alias("source_size"),
            F.greatest(F.max("weight"), F.lit(0.0)).alias("weight"),
        )
        .where(F.col("source_size").isNotNull())
    )
    cap = F.col("source_size") * max_repeats

    def sum_if(amount: Column, condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, amount)), F.lit(0))

    scale = 0.0
    while True:
        is_capped = F.col("weight") * scale > cap
        total_words, capped_words, uncapped_weight = sources.agg(
            sum_if(F.col("source_size"), F.lit(True)),
            sum_if(cap, is_capped),
            sum_if(F.col("weight"), ~is_capped),
        ).first()
        next_scale = (
            (share * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return sources.select(
                "source",
                "source_size",
                F.least(F.col("weight") * scale, cap).alias("target"),
            )
        scale = next_scale


def _make_quota_allocator(seed: int) -> Callable[[pa.Table], pa.Table]:
    def allocate_quotas(histogram: pa.Table) -> pa.Table:
        """Compute the full repeats and the number of documents that get an extra copy, for each length in a source."""
        histogram = histogram.sort_by("size")
        sizes = histogram["size"].to_numpy()
        doc_counts = histogram["documents"].to_numpy()
        repeats, remainder = divmod(
            round(histogram["target"][0].as_py()),
            max(histogram["source_size"][0].as_py(), 1),
        )
        return (
            histogram.select(["source", "size", "source_size", "target"])
            .append_column("repeats", pa.array(np.where(sizes > 0, repeats, 0)))
            .append_column(
                "extra",
                pa.array(select_within_budget(sizes, doc_counts, remainder, seed)),
            )
        )

    return allocate_quotas
