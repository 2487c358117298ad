"""Export slices within the retention window: to CSV, from CSV to the lake, or directly to the lake."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial
from importlib.resources import files
from typing import TypeVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starmill.functions.dates import key_to_date
from starmill.slices.catalog import LATE_PAYMENT, SLICES, Lake, Slice, daily_sales
from starmill.slices.refresh import count_rows_before
from starmill.sources.csv_files import read_csv, write_csv
from starmill.sources.filesystem import StoragePath
from starmill.sources.schemas import conform_to_schema
from starmill.threads import run_concurrently
from starmill.warehouse.store import Warehouse
from starmill.workspace import materialize

log = logging.getLogger(__name__)

T = TypeVar("T")


@dataclass(frozen=True)
class ExportReport:
    """Row counts for a slice before and after the retention filter."""

    slice_name: str
    rows_found: int
    rows_kept: int


def get_retention_start(as_of_year: int, years: int) -> date:
    """Return the start of the last `years` calendar years. All later dates are retained, including future ones."""
    if years < 1:
        raise ValueError(f"At least one year must be kept, not {years}")
    return date(max(as_of_year - years + 1, date.min.year), 1, 1)


def export_csv(
    warehouse: Warehouse, csv_folder: str, as_of_year: int, years: int
) -> list[ExportReport]:
    """Write each slice's retention window to `<csv_folder>/<name>`, overwriting the previous export."""
    start_date = get_retention_start(as_of_year, years)

    def export_slice(slice_def: Slice) -> ExportReport:
        observation = Observation()
        write_csv(
            slice_dfs[slice_def].observe(observation, F.count("*").alias("rows")),
            f"{csv_folder}/{slice_def.name}",
        )
        rows_written = observation.get["rows"]
        report = ExportReport(
            slice_def.name,
            count_rows_before(slice_def, warehouse, start_date) + rows_written,
            rows_written,
        )
        log.info("%s", report)
        return report

    with daily_sales(warehouse, start_date) as daily:
        slice_dfs = {
            slice_def: slice_def.derive(warehouse, start_date, daily=daily)
            for slice_def in SLICES
        }
        return _for_each_slice(warehouse.spark, export_slice)


def read_csv_export(
    spark: SparkSession, csv_folder: str, slice_def: Slice
) -> DataFrame:
    """Read a slice's CSV export. Unparseable values in its `day` and `day_key` columns become null."""
    date_cols = [
        name for name in (slice_def.day, slice_def.day_key) if name in slice_def.schema
    ]
    return read_csv(
        spark, f"{csv_folder}/{slice_def.name}", slice_def.schema, lenient=date_cols
    )


def upload_csv(csv_folder: str, lake: Lake) -> None:
    """Publish the CSV exports to the lake, dropping rows without a valid date."""

    def upload_slice(slice_def: Slice) -> None:
        df = read_csv_export(lake.spark, csv_folder, slice_def)
        if slice_def is LATE_PAYMENT:
            # Partition receivables by the due date key; the date column is only its human-readable form.
            df = df.withColumn(slice_def.day, key_to_date(F.col(slice_def.day_key)))
        lake[slice_def].replace_months(df)

    _for_each_slice(lake.spark, upload_slice)


def publish_slices(
    warehouse: Warehouse, lake: Lake, as_of_year: int, years: int
) -> None:
    """Publish each slice's retention window to the lake without staging to CSV or reading older facts."""
    start_date = get_retention_start(as_of_year, years)
    _for_each_slice(
        lake.spark,
        lambda slice_def: lake[slice_def].replace_months(
            slice_def.derive(warehouse, start_date)
        ),
    )


def build_slices_from_sql(
    warehouse: Warehouse, sql_folder: str | None = None
) -> dict[Slice, DataFrame]:
    """Build each slice by running the Spark SQL in `<sql_folder>/<name>.sql` against the warehouse tables.

    Defaults to the SQL files bundled with this package. Each query runs once and its result is materialized.
    """
    spark = warehouse.spark

    def read_query(slice_def: Slice) -> str:
        if sql_folder:
            return StoragePath(spark, f"{sql_folder}/{slice_def.name}.sql").read_text()
        return read_bundled_sql(slice_def.name)

    warehouse.register_views()
    materialized_dfs = _for_each_slice(
        spark,
        lambda slice_def: materialize(
            conform_to_schema(spark.sql(read_query(slice_def)), slice_def.schema)
        ),
    )
    return dict(zip(SLICES, materialized_dfs))


def read_bundled_sql(name: str) -> str:
    return (files(__package__) / "definitions" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def publish_precomputed_slices(
    slice_dfs: dict[Slice, DataFrame], lake: Lake, as_of_year: int, years: int
) -> None:
    """Publish the retention window of precomputed slices, such as those from `build_slices_from_sql`."""
    start_date = get_retention_start(as_of_year, years)
    _for_each_slice(
        lake.spark,
        lambda slice_def: lake[slice_def].replace_months(
            slice_dfs[slice_def].where(F.col(slice_def.day) >= start_date)
        ),
    )


def _for_each_slice(spark: SparkSession, job: Callable[[Slice], T]) -> list[T]:
    return list(
        run_concurrently(
            spark, {slice_def.name: partial(job, slice_def) for slice_def in SLICES}
        ).values()
    )
