"""Nightly pipeline: load dimensions, load facts, export CSV slices, then upload them to the lake.

A failed stage stops all downstream stages. Every stage is idempotent and resumes from stored state,
so an interrupted run can be completed by rerunning it.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starmill.defaults import AS_OF, RETENTION_YEARS
from starmill.slices.catalog import SLICES, Lake
from starmill.slices.export import ExportReport, export_csv, upload_csv
from starmill.sources.operational import Sources
from starmill.warehouse.landing import open_sources
from starmill.warehouse.loading import load_star
from starmill.warehouse.store import LoadReport, Warehouse
from starmill.warehouse.totals import table_totals, totals_by_name
from starmill.workspace import new_temp_path


@dataclass(frozen=True)
class NightlyReport:
    loads: list[LoadReport]
    exports: list[ExportReport]


def run_night(
    sources: Sources,
    warehouse: Warehouse,
    csv_dir: str,
    lake: Lake,
    as_of_year: int,
    years: int = RETENTION_YEARS,
    facts_at_once: int | None = None,
) -> NightlyReport:
    """Run all stages. Lower `facts_at_once` if the cluster cannot cache three batches concurrently."""
    loads = load_star(sources, warehouse, at_once=facts_at_once)
    exports = export_csv(warehouse, csv_dir, as_of_year, years)
    upload_csv(csv_dir, lake)
    return NightlyReport(loads, exports)


def stored_totals(warehouse: Warehouse, lake: Lake) -> DataFrame:
    """Return the row count and control total of every warehouse table and every slice in the lake."""
    slices = {
        spec.name: lake[spec].read().selectExpr("0 AS key", f"{spec.amount} AS amount")
        for spec in SLICES
    }
    return table_totals(warehouse).unionByName(totals_by_name(slices)).drop("max_key")


def nightly_run(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    csv: str | None = None,
    lake: str | None = None,
    as_of_year: int = AS_OF.year,
    years: int = RETENTION_YEARS,
    code_tables: Sequence[str] = (),
) -> DataFrame:
    """Run the nightly pipeline on the given paths and return control totals for all stored data.

    For code lists stored as separate tables, pass `list=location` entries in `code_tables`.
    """
    sources = open_sources(
        spark, source, **dict(entry.split("=", 1) for entry in code_tables)
    )
    target_warehouse = Warehouse.at(spark, warehouse)
    target_lake = Lake.at(spark, lake)
    run_night(
        sources,
        target_warehouse,
        csv or new_temp_path(spark, "csv"),
        target_lake,
        as_of_year,
        years,
    )
    return stored_totals(target_warehouse, target_lake)
