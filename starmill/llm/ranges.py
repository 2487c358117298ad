"""Range partitioning with overlap, so that one shuffle co-locates every row with its neighbours in sort order."""

from bisect import bisect_left, bisect_right
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmill.llm.executors import prepare_executors
from starmill.workspace import get_shuffle_partitions

_SAMPLES_PER_RANGE = 32


@dataclass(frozen=True)
class OverlappingRanges:
    """Range boundaries, each stored as the lower range's last key and the lower and upper bounds of the overlap.

    There is about one range per shuffle partition, and only a few keys per range are collected to the driver.
    Boundaries are sampled, but they only affect which partition processes a row, never which rows are its neighbours.
    """

    cuts: list
    reach_down: list
    reach_up: list

    @classmethod
    def of(cls, df: DataFrame, key_column: str, reach: int) -> "OverlappingRanges":
        """Build ranges over a non-null integer or string key, each extending `reach` keys past both boundaries."""
        keys = df.select(F.col(key_column).alias("key"))
        sample_modulus = (
            keys.count()
            // (_SAMPLES_PER_RANGE * get_shuffle_partitions(df.sparkSession))
            + 1
        )
        sample = keys.where(
            F.pmod(F.xxhash64("key"), F.lit(sample_modulus)) == 0
        ).distinct()
        boundaries = sorted(row.key for row in sample.collect())[
            _SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE
        ]
        if not boundaries:
            return cls([], [], [])

        window = Window.partitionBy("range").orderBy("key")
        is_edge = (
            F.lag("key", reach).over(window).isNull()
            | F.lead("key", reach).over(window).isNull()
        )
        edge_keys = (
            cls(boundaries, boundaries, boundaries)
            .deal(keys, "key")
            .where("is_own")
            .distinct()
            .withColumn("at_end", is_edge)
        )
        edge_keys = sorted(
            row.key for row in edge_keys.where("at_end").select("key").collect()
        )
        boundary_indices = [bisect_left(edge_keys, boundary) for boundary in boundaries]
        return cls(
            boundaries,
            [edge_keys[max(index - reach + 1, 0)] for index in boundary_indices],
            [
                edge_keys[min(index + reach, len(edge_keys) - 1)]
                for index in boundary_indices
            ],
        )

    def deal(self, df: DataFrame, key_column: str) -> DataFrame:
        """Create one partition per `range`, replicating rows in overlaps. `is_own` marks each row's primary copy."""
        prepare_executors(df.sparkSession)

        def find_ranges(keys: pa.Array) -> pa.Array:
            range_ids = [
                (
                    bisect_left(self.reach_up, key),
                    bisect_left(self.cuts, key),
                    bisect_right(self.reach_down, key),
                )
                for key in keys.to_pylist()
            ]
            return pa.array(
                range_ids,
                pa.struct({"first": pa.int32(), "own": pa.int32(), "last": pa.int32()}),
            )

        return (
            df.withColumn(
                "_ranges",
                F.arrow_udf(find_ranges, "first int, own int, last int")(key_column),
            )
            .withColumn("range", F.explode(F.sequence("_ranges.first", "_ranges.last")))
            .select(
                *df.columns,
                "range",
                (F.col("range") == F.col("_ranges.own")).alias("is_own")
            )
            .repartitionById(len(self.cuts) + 1, "range")
        )
