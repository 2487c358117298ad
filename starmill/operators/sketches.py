"""Two-stage sketch aggregation that avoids merging every partial sketch in a single task."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

NUM_SHARDS = 512


def group_by_shard(df: DataFrame, *keys: str) -> GroupedData:
    """Group `df` by `keys` and a shard number derived from the input partition id.

    A sketch is as large as thousands of rows, and a large scan has many tasks. Pre-aggregating by
    shard limits the final merge to at most `NUM_SHARDS` sketches per key.
    """
    return df.withColumn("_shard", F.spark_partition_id() % NUM_SHARDS).groupBy(
        *keys, "_shard"
    )
