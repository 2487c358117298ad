"""Hot join key detection based on row counts, and key salting.

Adaptive query execution (AQE) detects skew from compressed partition sizes. Rows with a hot key tend
to be similar and compress well, so AQE can miss a partition with many times more rows than the others.
"""

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.workspace import estimate_input_bytes, get_shuffle_partitions

SAMPLE_FRACTION = 0.005
MAX_SALTS = 10_000

# Takes the SQL expression that hashes a join key and returns the hashes of the hot keys.
HotKeyProvider = Callable[[str], list[int]]


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of all inputs to `df` is within Spark's broadcast threshold."""
    return (
        estimate_input_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def columns_fit_broadcast(*scans: DataFrame) -> bool:
    """Return whether the combined size of the scanned columns is within Spark's broadcast threshold."""
    size = sum(
        scan._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        for scan in scans
    )
    return size <= scans[0].sparkSession._jconf.autoBroadcastJoinThreshold()


def id_hash_sql(column: str) -> str:
    """Return SQL for the hash that identifies hot keys in an integer column. Nulls also get a hash."""
    return f"xxhash64(bigint({column}))"


def hot_values(rows: DataFrame, expression: str) -> list[int]:
    """Return the values of a non-null expression that have more rows than an average shuffle partition.

    They are estimated from a sample and only affect partitioning, so a wrong estimate never changes
    results. They can therefore be cached, and all joins on the same table and key share one sample.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    values = rows.selectExpr(f"{expression} AS value")
    return _sample_hot_keys(_HotKeyQuery(values.semanticHash(), num_partitions, values))


def hot_groups(groups: DataFrame, size: str, expression: str) -> list[int]:
    """Like `hot_values`, for pre-aggregated data: `groups` has one row per key, with its row count in `size`."""
    total_rows, max_size = groups.agg(F.sum(size), F.max(size)).first()
    if not total_rows:
        return []
    # A group too small to appear in a sample is not worth salting.
    threshold = max(
        total_rows / get_shuffle_partitions(groups.sparkSession), 1 / SAMPLE_FRACTION
    )
    hot_keys = (
        groups.where(F.col(size) > threshold).selectExpr(expression).collect()
        if max_size > threshold
        else []
    )
    return sorted(value for (value,) in hot_keys)


@dataclass(frozen=True)
class _HotKeyQuery:
    plan_hash: int
    partitions: int
    values: DataFrame = field(compare=False)


@lru_cache(maxsize=64)
def _sample_hot_keys(question: _HotKeyQuery) -> list[int]:
    counts = question.values.sample(SAMPLE_FRACTION, seed=0).rollup("value").count()
    top_counts = dict(
        counts.where("count > 1").orderBy(F.desc("count")).take(question.partitions + 1)
    )
    sample_size = top_counts.pop(None, 0)
    return sorted(
        value
        for value, count in top_counts.items()
        if count * question.partitions > sample_size
    )


def salted_join(
    rows: DataFrame,
    left_is_hot: Column,
    table: DataFrame,
    right_is_hot: Column,
    conditions: list[Column],
    how: str,
) -> DataFrame:
    """Apply an inner, left, semi or anti join, salting hot keys in `rows` and replicating them in `table`.

    The salt is derived from the input partition id. This spreads even identical rows and, unlike a
    random salt, does not depend on row order, so it is deterministic across task retries.
    """
    num_salts = min(get_shuffle_partitions(rows.sparkSession), MAX_SALTS)
    salted_df = rows.withColumn(
        "_salt", F.when(left_is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    )
    max_salt = F.when(right_is_hot, num_salts - 1).otherwise(0)
    replicated_df = table.withColumn("_copy", F.explode(F.sequence(F.lit(0), max_salt)))
    return salted_df.join(
        replicated_df, [*conditions, F.col("_salt") == F.col("_copy")], how
    ).drop("_salt", "_copy")
