"""Skew-aware joins between a large DataFrame and a lookup table.

Given `sample_from`, a cheap scan with the same key columns as the left side, a join detects keys
that would overload a partition and salts only those (see `skew`). If another pass over the data
already finds them, pass `hot_keys` to skip that scan.

Adaptive query execution (AQE) splits any remaining skewed partitions, but only when both sides come
directly from the join's own shuffle and nothing downstream relies on its partitioning. Grouping by
the join key before or after the join would silently disable that optimization. These joins
therefore compare one-to-one expressions of the keys instead of the raw columns. The matches are the
same, but the join never shares a partitioning with adjacent operators.

The decision to broadcast either side is left to Spark's own size check.
"""

from collections.abc import Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.operators.skew import (
    HotKeyProvider,
    fits_broadcast,
    hot_values,
    id_hash_sql,
    salted_join,
)


def lookup_join(
    df: DataFrame,
    column: str,
    table: DataFrame,
    table_id: str,
    how: str = "left",
    sample_from: DataFrame | None = None,
    hot_keys: HotKeyProvider | None = None,
) -> DataFrame:
    """Join `df` to `table` on the integer keys `column` and `table_id`.

    The result includes every column of `table` except `table_id`. Null keys never match.
    """
    lookup_df = table.withColumnRenamed(table_id, "_lookup_id")
    conditions = [F.bitwise_not(column) == F.bitwise_not("_lookup_id")]
    key_hashes = id_hash_sql(column), id_hash_sql("_lookup_id")
    return _skew_aware_join(
        df, lookup_df, conditions, how, key_hashes, sample_from, hot_keys
    ).drop("_lookup_id")


def join_back(
    df: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    sample_from: DataFrame | None = None,
    hot_keys: HotKeyProvider | None = None,
) -> DataFrame:
    """Inner-join `df` to the aggregates in `groups`, using null-safe equality to match `groupBy` semantics."""
    key_aliases = {key: f"_group_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    key_hashes = (
        f"xxhash64({', '.join(key_aliases)})",
        f"xxhash64({', '.join(key_aliases.values())})",
    )
    joined_df = _skew_aware_join(
        df,
        groups.withColumnsRenamed(key_aliases),
        conditions,
        "inner",
        key_hashes,
        sample_from,
        hot_keys,
    )
    return joined_df.drop(*key_aliases.values())


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _skew_aware_join(
    df: DataFrame,
    table: DataFrame,
    conditions: list[Column],
    how: str,
    key_hashes: tuple[str, str],
    sample_from: DataFrame | None,
    hot_keys: HotKeyProvider | None,
) -> DataFrame:
    if hot_keys is None and sample_from is not None:
        hot_keys = partial(hot_values, sample_from)
    hot_hashes = (
        [] if hot_keys is None or fits_broadcast(table) else hot_keys(key_hashes[0])
    )
    if not hot_hashes:
        return df.join(table, conditions, how)
    left_is_hot, right_is_hot = (
        F.expr(key_hash).isin(hot_hashes) for key_hash in key_hashes
    )
    return salted_join(df, left_is_hot, table, right_is_hot, conditions, how)
