"""Entry points for scheduled or manual operations on an existing warehouse."""

import json
from collections.abc import Sequence
from dataclasses import astuple
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmill.defaults import AS_OF, RETENTION_YEARS
from starmill.plans.extract import extract_tables
from starmill.plans.publish import publish_log, publish_warehouse
from starmill.quality import constraints
from starmill.slices import audit, export, refresh
from starmill.slices.catalog import SLICES, Lake, register_views
from starmill.sources.database import Database
from starmill.sources.filesystem import StoragePath
from starmill.sources.schemas import SOURCE_SCHEMAS, create_literal_df
from starmill.streaming.job import StreamJob, read_file_stream
from starmill.streaming.loads import load_batch
from starmill.warehouse import backup, corrections, totals
from starmill.warehouse.landing import open_sources
from starmill.warehouse.loading import IncrementalStrategy, load_table
from starmill.warehouse.model import Table
from starmill.warehouse.store import Warehouse
from starmill.workspace import new_temp_path


def extract(
    spark: SparkSession,
    url: str,
    tables: Sequence[str],
    landing: str,
    properties: str | None = None,
    connections: int = Database.connections,
    new_only: bool = False,
) -> None:
    """Extract new source rows over JDBC to the landing area, plus payment updates unless `new_only` is set.

    Each entry in `tables` is `name` or `name=schema.relation`. `properties` is a JSON file of
    connection properties, which keeps the password off the command line.
    """
    relations = {
        name: relation or name
        for name, _, relation in (table.partition("=") for table in tables)
    }
    database = _create_database(spark, url, properties, connections)
    extract_tables(database, relations, Warehouse(spark, landing), new_only=new_only)


def load(
    spark: SparkSession,
    table: Table,
    source: str,
    warehouse: str,
    new_rows: IncrementalStrategy | None = None,
    strict: bool = False,
) -> None:
    """Load one table using the existing dimensions.

    `new_rows` is the incremental strategy, 'watermark' or 'missing'. With `strict`, any invalid row fails the batch.
    """
    load_table(
        table,
        open_sources(spark, source),
        Warehouse(spark, warehouse),
        new_rows,
        strict,
    )


def stream(
    spark: SparkSession,
    table: Table,
    streamed: str,
    inbox: str,
    checkpoint: str,
    source: str,
    warehouse: str,
    every: str | None = None,
) -> None:
    """Stream Parquet files of the source table `streamed` from `inbox` into a warehouse table.

    If `every` is a trigger interval such as '5 minutes', the query runs until stopped. Otherwise it
    processes the available files and exits.
    """

    def process_batch(batch_df: DataFrame) -> None:
        # Reopen the sources for each micro-batch to pick up new extracts in the landing area.
        load_batch(
            table,
            streamed,
            batch_df,
            open_sources(spark, source),
            Warehouse(spark, warehouse),
        )

    job = StreamJob(
        read_file_stream(spark, inbox, SOURCE_SCHEMAS[streamed]), process_batch
    )
    job.start(checkpoint, every).awaitTermination()


def retry(spark: SparkSession, table: Table, source: str, warehouse: str) -> None:
    """Load late-arriving dimension members, then reprocess a fact table's quarantined rows."""
    corrections.retry_quarantine(
        table, open_sources(spark, source), Warehouse(spark, warehouse)
    )


def merge(spark: SparkSession, table: Table, source: str, warehouse: str) -> None:
    """Upsert new and changed source rows, such as titles paid since the last load."""
    corrections.merge_changes(
        table, open_sources(spark, source), Warehouse(spark, warehouse)
    )


def repair_products(spark: SparkSession, source: str, warehouse: str) -> DataFrame:
    """Backfill null category and supplier keys that now resolve, and return the updated products."""
    products_df = corrections.backfill_product_keys(
        open_sources(spark, source), Warehouse(spark, warehouse)
    )
    return products_df.where("category_repaired OR supplier_repaired")


def compact(spark: SparkSession, tables: Sequence[Table], warehouse: str) -> DataFrame:
    """Compact each table's small loads into one, and return load, file and row counts before and after."""
    layout_stats = [
        (table.name, stage, *astuple(layout))
        for table in tables
        for stage, layout in zip(
            ("before", "after"), corrections.compact(table, Warehouse(spark, warehouse))
        )
    ]
    schema = {
        "table_name": "string",
        "stage": "string",
        "loads": "int",
        "files": "bigint",
        "row_count": "bigint",
    }
    return create_literal_df(spark, schema, layout_stats)


def unused_folders(spark: SparkSession, table: Table, warehouse: str) -> str:
    """List the folders left by a table's failed or superseded loads, without deleting them.

    They are safe to delete when no load of the table is running and no reader has an older run open.
    """
    stored_table = Warehouse(spark, warehouse).open(table)
    return "\n".join(
        stored_table.rows.unused_folders() + stored_table.rejected.unused_folders()
    )


def export_csv(
    spark: SparkSession,
    warehouse: str,
    csv: str,
    as_of_year: int = AS_OF.year,
    years: int = RETENTION_YEARS,
) -> None:
    """Export the three slices as CSV, limited to the retention window."""
    export.export_csv(Warehouse(spark, warehouse), csv, as_of_year, years)


def upload_csv(spark: SparkSession, csv: str, lake: str) -> DataFrame:
    """Publish the CSV slices to the lake and return its folder report."""
    target_lake = Lake(spark, lake)
    export.upload_csv(csv, target_lake)
    return target_lake.folder_report().orderBy("slice_name", "ano", "mes")


def refresh_lake(
    spark: SparkSession,
    table: Table,
    published_run: int,
    warehouse: str,
    lake: str,
    as_of_year: int = AS_OF.year,
    years: int = RETENTION_YEARS,
) -> None:
    """Overwrite only the monthly lake partitions that a fact table's runs after `published_run` may have changed."""
    dwh = Warehouse(spark, warehouse)
    retention_start = export.get_retention_start(as_of_year, years)
    for slice_spec in (slice_spec for slice_spec in SLICES if slice_spec.fact is table):
        stale_months = refresh.find_stale_months(
            slice_spec, dwh, published_run, retention_start
        )
        refresh.republish_months(slice_spec, dwh, Lake(spark, lake), stale_months)


def compare_lake(
    spark: SparkSession,
    warehouse: str,
    lake: str,
    as_of_year: int = AS_OF.year,
    years: int = RETENTION_YEARS,
) -> DataFrame:
    """Reconcile the published slices with the warehouse row by row, marking each month current, stale or missing."""
    return audit.reconcile_lake(
        Warehouse(spark, warehouse),
        Lake(spark, lake),
        export.get_retention_start(as_of_year, years),
    )


def code_usage(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count the products and fact rows that reference each category, payment method and title status."""
    return totals.code_usage(Warehouse(spark, warehouse))


def validate(
    spark: SparkSession, warehouse: str, reports: str | None = None
) -> DataFrame:
    """Write constraint violations to the new folder `reports` and return their counts."""
    return constraints.validate(
        Warehouse(spark, warehouse), reports or new_temp_path(spark, "violations")
    )


def load_log(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the load log, ordered by table and run."""
    return Warehouse(spark, warehouse).load_log().orderBy("table_name", "run")


def sql(spark: SparkSession, warehouse: str, statement: str) -> DataFrame:
    """Run a Spark SQL statement against the warehouse tables and the three slice views."""
    register_views(Warehouse(spark, warehouse))
    return spark.sql(statement)


def back_up(
    spark: SparkSession, warehouse: str, backups: str, as_of: date = AS_OF
) -> str:
    """Back up the warehouse to a folder under `backups` named after the `as_of` date."""
    return backup.back_up(Warehouse(spark, warehouse), backups, as_of)


def restore(spark: SparkSession, backup_folder: str, warehouse: str) -> str:
    """Restore a backup unless a warehouse already exists at the target path."""
    is_restored = backup.restore(backup_folder, Warehouse(spark, warehouse))
    return (
        "Restored."
        if is_restored
        else "A warehouse exists there, so nothing was restored."
    )


def publish_to_database(
    spark: SparkSession,
    warehouse: str,
    url: str,
    properties: str | None = None,
    connections: int = Database.connections,
    strict: bool = False,
) -> DataFrame:
    """Append the warehouse's new rows to its replica in a JDBC database.

    Rows that the database would reject are deferred to a later run. With `strict`, they fail the whole run.
    """
    database = _create_database(spark, url, properties, connections)
    publish_warehouse(Warehouse(spark, warehouse), database, strict=strict)
    return publish_log(database)


def _create_database(
    spark: SparkSession, url: str, properties: str | None, connections: int
) -> Database:
    jdbc_properties = (
        json.loads(StoragePath(spark, properties).read_text()) if properties else {}
    )
    return Database(spark, url, jdbc_properties, connections)
