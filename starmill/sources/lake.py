"""Parquet datasets in the data lake, partitioned as `ano=YYYY/mes=MM`."""

import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from starmill.sources.filesystem import StoragePath
from starmill.sources.schemas import Schema, to_ddl, create_empty_df

PARTITION_COLUMNS = {"ano": "int", "mes": "int"}


@dataclass(frozen=True)
class MonthlyDataset:
    """A dataset partitioned by the month of the date column `day`. Rows with a null date are dropped on write."""

    spark: SparkSession
    folder: str
    schema: Schema
    day: str
    order_by: Sequence[str] = ()

    def read(self) -> DataFrame:
        """Read the dataset with its partition columns `ano` and `mes`. Filters on them prune partitions."""
        schema = {**self.schema, **PARTITION_COLUMNS}
        if not StoragePath(self.spark, self.folder).exists():
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(to_ddl(schema)).parquet(self.folder)

    def read_months(self, month_numbers: Iterable[int]) -> DataFrame:
        """Read the partitions for the given `dates.month_number` values."""
        return self.read().where(
            (F.col("ano") * 12 + F.col("mes") - 1).isin(list(month_numbers))
        )

    def replace_months(self, df: DataFrame) -> None:
        """Overwrite the month partitions present in `df`, leaving all others unchanged."""
        self._writer(df).option("partitionOverwriteMode", "dynamic").parquet(
            self.folder, mode="overwrite"
        )

    def append(self, df: DataFrame) -> None:
        """Append the rows to their month partitions."""
        # Appends with the same attempt id share a staging directory. Use a random id to avoid also
        # committing the completed task output of an earlier job that was killed.
        attempt_id = uuid.uuid4().int % 2**31
        self._writer(df).option(
            "mapreduce.job.application.attempt.id", attempt_id
        ).parquet(self.folder, mode="append")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return (
            df.where(F.col(self.day).isNotNull())
            .select(
                *self.schema,
                F.year(self.day).alias("ano"),
                F.lpad(F.month(self.day).cast("string"), 2, "0").alias("mes"),
            )
            # Rebalance so that a small partition is written as one file and a large one is split across tasks.
            .hint("rebalance", *PARTITION_COLUMNS)
            .sortWithinPartitions(*PARTITION_COLUMNS, *self.order_by)
            .write.partitionBy(*PARTITION_COLUMNS)
            .option("compression", "zstd")
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
        )


def month_partition_path() -> Column:
    """The folder of a row read from the lake, such as 'ano=2024/mes=03'."""
    return F.format_string("ano=%d/mes=%02d", "ano", "mes")
