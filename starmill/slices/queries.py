"""Entry points for running slice jobs on a source directory.

Jobs that need the star schema first update the warehouse at `warehouse`. The `warehouse`, `csv`
and `lake` paths default to new directories under the shared working directory. For the two
label reports, `source` may also be a loaded warehouse.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.defaults import AS_OF, RETENTION_YEARS
from starmill.functions.money import sum_amount
from starmill.operators.joins import union_all
from starmill.slices import audit, export, labels
from starmill.slices.catalog import SLICES, Lake, register_views
from starmill.warehouse.loading import load_warehouse
from starmill.warehouse.marts import open_mart
from starmill.warehouse.model import DIM_CALENDAR, FACT_RECEIVABLES, FACT_SALES, FACTS
from starmill.workspace import new_temp_path


def slice_repurchase_90d(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    days: int = labels.REPURCHASE_DAYS,
) -> DataFrame:
    """Label each sales line with whether the customer buys again within `days` days (default 90)."""
    dwh = load_warehouse(spark, source, warehouse, FACT_SALES)
    return labels.repurchase_slice(dwh.read(FACT_SALES), dwh.read(DIM_CALENDAR), days)


def slice_late_payment_30d(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    days: int = labels.LATE_DAYS,
) -> DataFrame:
    """Label each receivable with whether it was paid more than `days` days late (default 30)."""
    dwh = load_warehouse(spark, source, warehouse, FACT_RECEIVABLES)
    return labels.build_late_payment_slice(dwh.read(FACT_RECEIVABLES), days)


def slice_forward_value_30d(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    days: int = labels.VALUE_DAYS,
) -> DataFrame:
    """Label each purchase day of a returning customer with their spend over the next `days` days (default 30)."""
    dwh = load_warehouse(spark, source, warehouse, FACT_SALES)
    return labels.forward_value_slice(
        dwh.read(FACT_SALES), dwh.read(DIM_CALENDAR), days
    )


def export_slices_csv(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    csv: str | None = None,
    as_of_year: int = AS_OF.year,
    years: int = RETENTION_YEARS,
) -> DataFrame:
    """Export each slice's retention window to CSV and return the rows read back from the files."""
    csv = csv or new_temp_path(spark, "csv")
    export.export_csv(
        load_warehouse(spark, source, warehouse, FACT_SALES, FACT_RECEIVABLES),
        csv,
        as_of_year,
        years,
    )
    return union_all(
        export.read_csv_export(spark, csv, slice_def).select(
            *slice_def.common_columns()
        )
        for slice_def in SLICES
    )


def upload_csv_slices_to_lake(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    csv: str | None = None,
    lake: str | None = None,
    as_of_year: int = AS_OF.year,
    years: int = RETENTION_YEARS,
) -> DataFrame:
    """Export the slices to CSV, convert them to Parquet partitioned by month, and return partition statistics."""
    csv = csv or new_temp_path(spark, "csv")
    export.export_csv(
        load_warehouse(spark, source, warehouse, FACT_SALES, FACT_RECEIVABLES),
        csv,
        as_of_year,
        years,
    )
    target_lake = Lake.at(spark, lake)
    export.upload_csv(csv, target_lake)
    return target_lake.folder_report()


def export_sql_slices_to_lake(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    lake: str | None = None,
    sql_folder: str | None = None,
    as_of_year: int = AS_OF.year,
    years: int = RETENTION_YEARS,
) -> DataFrame:
    """Publish the slices defined in SQL files, and compare returned and published row counts by month."""
    slice_dfs = export.build_slices_from_sql(
        load_warehouse(spark, source, warehouse, FACT_SALES, FACT_RECEIVABLES),
        sql_folder,
    )
    target_lake = Lake.at(spark, lake)
    export.publish_precomputed_slices(slice_dfs, target_lake, as_of_year, years)
    query_result_dfs = [
        df.where(F.isnotnull(slice_def.day)).selectExpr(
            f"'{slice_def.name}' AS slice_name",
            f"year({slice_def.day}) AS ano",
            f"month({slice_def.day}) AS mes",
            "1 AS returned",
        )
        for slice_def, df in slice_dfs.items()
    ]
    return (
        union_all([*query_result_dfs, target_lake.read_all()])
        .groupBy("slice_name", "ano", "mes")
        .agg(
            F.count("returned").alias("rows_returned"),
            F.count("slice_date").alias("rows_published"),
            sum_amount("amount").alias("amount"),
            sum_amount("target").alias("target"),
        )
    )


def lake_label_balance(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    lake: str | None = None,
    as_of_year: int = AS_OF.year,
    years: int = RETENTION_YEARS,
    years_read: int = 2,
) -> DataFrame:
    """Publish the slices and report monthly label balance.

    The last `years_read` years are read back from the lake, as a training job would read them.
    """
    target_lake = Lake.at(spark, lake)
    export.publish_slices(
        load_warehouse(spark, source, warehouse, FACT_SALES, FACT_RECEIVABLES),
        target_lake,
        as_of_year,
        years,
    )
    return audit.compute_monthly_label_balance(
        target_lake, range(as_of_year - years_read + 1, as_of_year + 1)
    )


def query_slice_views(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    statement: str | None = None,
) -> DataFrame:
    """Load the warehouse and run Spark SQL against the resulting snapshot of its tables and slice views.

    The default `statement` summarizes the three views by customer and year.
    """
    register_views(load_warehouse(spark, source, warehouse, *FACTS))
    return spark.sql(statement or export.read_bundled_sql("customer_years"))


def labels_by_horizon(
    spark: SparkSession, source: str, horizons: Sequence[int] = (7, 30, 90, 365)
) -> DataFrame:
    """Compute repurchase and forward value labels per purchase day to compare candidate horizons."""
    return labels.compute_targets_by_horizon(
        open_mart(spark, source).sales("ClienteID"), horizons
    )


def label_maturity(spark: SparkSession, source: str, as_of: date = AS_OF) -> DataFrame:
    """Count labels per month by state: positive, true negative, undecided, or overdue and unpaid."""
    return audit.compute_monthly_label_maturity(open_mart(spark, source), as_of)
