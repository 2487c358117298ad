"""Column min/max statistics, computed once and used to prune other scans."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.dates import date_literal
from starmill.operators.skew import SAMPLE_FRACTION, fits_broadcast, id_hash_sql
from starmill.workspace import get_shuffle_partitions


@dataclass(frozen=True)
class Bounds:
    """The non-null count of an id or date column, and its minimum and maximum, if any."""

    count: int
    low: int | date | None
    high: int | date | None

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "Bounds":
        return cls(
            *df.selectExpr(
                f"count({column})", f"min({column})", f"max({column})"
            ).first()
        )

    def covers(self, column: str) -> Column:
        """Return a range predicate that Parquet and JDBC scans can push down."""
        low, high = (
            date_literal(bound) if isinstance(bound, date) else bound
            for bound in (self.low, self.high)
        )
        return F.col(column).between(low, high) if self.count else F.lit(False)


@dataclass(frozen=True)
class KeyProfile:
    """Join key statistics: the bounds of an id `column`, and the hot keys of that column and of `other_keys`.

    All are computed lazily in a single pass. The bounds are exact; the hot keys are estimated from a sample.
    """

    rows: DataFrame
    column: str
    other_keys: Sequence[str] = ()

    def bounds(self) -> Bounds:
        return self._measured[0]

    def hot_keys(self, key_hash: str) -> list[int]:
        """Return hot key hashes like `skew.hot_values`, given the `id_hash_sql` of a profiled column."""
        return self._measured[1][key_hash]

    @cached_property
    def _measured(self) -> tuple[Bounds, dict[str, list[int]]]:
        key_hashes = [id_hash_sql(name) for name in (self.column, *self.other_keys)]
        num_partitions = get_shuffle_partitions(self.rows.sparkSession)
        # Position 0 counts every row. Sampled rows are also counted under each of their keys, from position 1.
        groups_sql = f"if(rand(0) < {SAMPLE_FRACTION}, array(0L, {', '.join(key_hashes)}), array(0L))"
        group_stats = (
            self.rows.selectExpr(f"{self.column} AS id", f"{groups_sql} AS groups")
            .selectExpr("id", "posexplode(groups) AS (place, value)")
            .groupBy("place", "value")
            .agg(
                *map(
                    F.expr,
                    (
                        "count(*) AS size",
                        "count(id) AS ids",
                        "min(id) AS low",
                        "max(id) AS high",
                    ),
                )
            )
        )
        top_groups = group_stats.orderBy(F.desc("size"), "place").take(
            len(key_hashes) * num_partitions + 1
        )
        hot_hashes = {key_hash: [] for key_hash in key_hashes}
        if not top_groups:
            return Bounds(0, None, None), hot_hashes
        totals, *sampled_groups = top_groups
        for group in sampled_groups:
            if group.size > max(1, totals.size * SAMPLE_FRACTION / num_partitions):
                hot_hashes[key_hashes[group.place - 1]].append(group.value)
        return Bounds(totals.ids, totals.low, totals.high), hot_hashes


def prune_by_id_range(
    table: DataFrame,
    table_id: str,
    df: DataFrame,
    column: str,
    profile: KeyProfile | None = None,
) -> DataFrame:
    """Filter `table` to the id range of `column` in `df`, unless it is small enough to broadcast.

    Ids increase over time, so an incremental batch references a narrow range. The table scan can then
    skip historical data using Parquet statistics, whereas a join alone would shuffle all of it.
    Pass the column's `profile` if a join also needs it, to save a scan.
    """
    if fits_broadcast(table):
        return table
    id_bounds = profile.bounds() if profile else Bounds.of(df, column)
    return table.where(id_bounds.covers(table_id))
