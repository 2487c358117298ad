"""Running totals and ranks over groups too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.workspace import materialize


def add_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add a running total `<name>` and a group total `<name>_overall` for each entry in `measures`.

    `order_by` must have no ties, and `partition_by` no nulls. Summing 1 gives a row number.

    The rows are range-partitioned, so a large group spans many tasks. Each partition is summed
    independently and then offset by the totals of the preceding ones. Range boundaries are sampled,
    so the partitioned data is materialized before it is read twice.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*partition_by, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    keys = [*partition_by, "_range"]
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # A group has at most one row per shuffle partition here.
    range_window = Window.partitionBy(*partition_by).orderBy("_range")
    preceding_ranges = range_window.rowsBetween(Window.unboundedPreceding, -1)
    all_ranges = range_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    offsets = (
        partitioned_df.groupBy(*keys)
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
        .select(
            *keys,
            *(
                F.coalesce(F.sum(name).over(preceding_ranges), F.lit(0)).alias(
                    f"_{name}"
                )
                for name in measures
            ),
            *(
                F.sum(name).over(all_ranges).alias(f"{name}_overall")
                for name in measures
            ),
        )
    )
    return (
        partitioned_df.withColumns(
            {
                name: F.sum(measure).over(running_window)
                for name, measure in measures.items()
            }
        )
        .join(offsets, keys)
        .select(
            *df.columns,
            *((F.col(name) + F.col(f"_{name}")).alias(name) for name in measures),
            *(f"{name}_overall" for name in measures),
        )
    )


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add `output_col`, the 1-based row number within each group. `order_by` must have no ties."""
    return add_running_totals(df, order_by, {output_col: F.lit(1)}, partition_by).drop(
        f"{output_col}_overall"
    )
