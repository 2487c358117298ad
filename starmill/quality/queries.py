"""Entry points for data quality checks on a source folder and the warehouse loaded from it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmill.quality import constraints, control_totals, keys, values
from starmill.warehouse.landing import open_sources
from starmill.warehouse.loading import load_warehouse
from starmill.warehouse.model import FACTS
from starmill.workspace import new_temp_path


def dq_repeated_keys(spark: SparkSession, source: str) -> DataFrame:
    """Return duplicate business keys. A single variant means the rows are identical apart from their ids."""
    return keys.find_duplicate_keys(open_sources(spark, source))


def dq_required_values(spark: SparkSession, source: str) -> DataFrame:
    """Count nulls in each source column that feeds a required warehouse column."""
    return values.count_nulls(open_sources(spark, source))


def dq_orphan_references(spark: SparkSession, source: str) -> DataFrame:
    """Return source foreign key values with no parent row."""
    return keys.find_orphan_references(open_sources(spark, source))


def dq_dates_outside_calendar(
    spark: SparkSession,
    source: str,
    first: date = date(2021, 1, 1),
    last: date = date(2026, 12, 31),
) -> DataFrame:
    """Return source dates that a date dimension from `first` to `last` would not cover."""
    return values.find_out_of_range_dates(open_sources(spark, source), first, last)


def dq_oversized_values(spark: SparkSession, source: str) -> DataFrame:
    """Find strings and computed costs that exceed the warehouse's declared length or precision."""
    return values.find_oversized_values(open_sources(spark, source))


def dq_person_kinds(spark: SparkSession, source: str) -> DataFrame:
    """Return persons that are both natural and legal, neither, or not in `pessoa`, with affected invoice totals."""
    return keys.find_ineligible_persons(open_sources(spark, source))


def dq_double_entered_lines(spark: SparkSession, source: str) -> DataFrame:
    """Return invoice lines duplicated under a new id, which would inflate the sales fact table."""
    return keys.find_duplicate_lines(open_sources(spark, source)["item_nota_fiscal"])


def dq_double_entered_bills(spark: SparkSession, source: str) -> DataFrame:
    """Return bills duplicated under a new id, which risk being paid twice."""
    return keys.find_duplicate_bills(open_sources(spark, source)["conta_pagar"])


def approx_dominant_ids(
    spark: SparkSession, source: str, share: float = 0.01
) -> DataFrame:
    """Return hot keys, such as catch-all customers and high-volume products, that skew slices and reports."""
    return keys.find_hot_keys(open_sources(spark, source), share)


def reconcile_invoice_totals(spark: SparkSession, source: str) -> DataFrame:
    """Return invoices whose total is missing or differs from the sum of their lines or instalments."""
    return control_totals.find_invoice_mismatches(open_sources(spark, source))


def reconcile_instalment_titles(spark: SparkSession, source: str) -> DataFrame:
    """Return instalments that are unbilled, billed more than once, or billed with a different amount or due date."""
    return control_totals.find_billing_mismatches(open_sources(spark, source))


def reconcile_source_to_facts(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Load the fact tables and use monthly control totals to verify that all source rows are loaded or quarantined."""
    return control_totals.reconcile_control_totals(
        open_sources(spark, source), load_warehouse(spark, source, warehouse, *FACTS)
    )


def validate_warehouse(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    reports: str | None = None,
) -> DataFrame:
    """Load the warehouse and count invalid rows by table and constraint type."""
    dwh = load_warehouse(spark, source, warehouse, *FACTS)
    return constraints.validate(dwh, reports or new_temp_path(spark, "violations"))
