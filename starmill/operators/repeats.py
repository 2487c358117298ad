"""Duplicate detection for large tables with few duplicates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.operators.joins import join_back, lookup_join
from starmill.operators.ranking import add_row_numbers
from starmill.workspace import materialize


def find_duplicate_candidates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return all rows duplicated on `columns`, plus rare false positives from hash collisions.

    Counting hashes shuffles eight bytes per row and leaves few candidates for an exact comparison.
    """
    hashed_df = df.withColumn("_hash", F.xxhash64(*columns))
    duplicate_hashes = materialize(
        hashed_df.groupBy("_hash").count().where("count > 1").select("_hash")
    )
    return lookup_join(
        hashed_df, "_hash", duplicate_hashes, "_hash", "semi", sample_from=hashed_df
    ).drop("_hash")


def find_duplicate_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return rows that match a row with a smaller `id` on `columns`, using null-safe equality.

    Each gets `original_id`, the smallest id in its group, and a 1-based `copy_number` ordered by id.
    """
    candidates = materialize(
        find_duplicate_candidates(df.select("id", *columns), columns)
    )
    originals = candidates.groupBy(*columns).agg(F.min("id").alias("original_id"))
    duplicates = join_back(
        candidates, originals, columns, sample_from=candidates
    ).where("id > original_id")
    numbered_df = add_row_numbers(
        duplicates, ["id"], "copy_number", partition_by=["original_id"]
    )
    return numbered_df.withColumn("copy_number", F.col("copy_number").cast("int"))
