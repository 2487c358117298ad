"""Incremental loads of dimensions and facts from the sources."""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from enum import Enum
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmill.sources.operational import Sources
from starmill.threads import run_concurrently
from starmill.warehouse import dimensions, facts, model
from starmill.warehouse.calendar import DATE_COLUMNS, extend_calendar
from starmill.warehouse.incremental import (
    above_watermark,
    append,
    append_strict,
    filter_new_source_rows,
    filter_new_candidates,
)
from starmill.warehouse.landing import open_sources
from starmill.warehouse.model import Table
from starmill.warehouse.rejections import REJECTION_COLUMN
from starmill.warehouse.store import LoadReport, Warehouse


class IncrementalStrategy(Enum):
    """How an incremental load detects new rows."""

    # A filter pushed down to the source scan. Misses late-arriving ids below the watermark.
    ABOVE_WATERMARK = "watermark"
    # An anti-join against the stored ids, which also picks up late-arriving rows.
    NOT_STORED = "missing"


@dataclass(frozen=True)
class LoadSpec:
    """Load configuration for a table.

    `source` names the source table that it maps to one-to-one, if any. A row with no match in one
    of the dimensions listed in `requires` is rejected.
    """

    candidates: Callable[[Sources, Warehouse], DataFrame]
    source: str | None = None
    new_rows: IncrementalStrategy = IncrementalStrategy.ABOVE_WATERMARK
    has_joins: bool = True
    requires: tuple[Table, ...] = ()

    def origin(self, sources: Sources) -> DataFrame | None:
        return sources[self.source] if self.source else None


# Customers, sellers and suppliers become dimension members only with their first invoice or
# product, so their ids arrive out of order.
LOAD_SPECS = {
    model.DIM_CATEGORY: LoadSpec(dimensions.categories, has_joins=False),
    model.DIM_PAYMENT_FORM: LoadSpec(dimensions.payment_forms, has_joins=False),
    model.DIM_TITLE_STATUS: LoadSpec(dimensions.title_statuses, has_joins=False),
    model.DIM_CUSTOMER: LoadSpec(
        dimensions.customers, new_rows=IncrementalStrategy.NOT_STORED
    ),
    model.DIM_SELLER: LoadSpec(
        dimensions.sellers, new_rows=IncrementalStrategy.NOT_STORED
    ),
    model.DIM_SUPPLIER: LoadSpec(
        dimensions.suppliers, new_rows=IncrementalStrategy.NOT_STORED
    ),
    model.DIM_PRODUCT: LoadSpec(dimensions.products, "produto"),
    model.DIM_INVOICE: LoadSpec(dimensions.invoices, "nota_fiscal", has_joins=False),
    model.DIM_INSTALMENT: LoadSpec(dimensions.instalments, "parcela", has_joins=False),
    model.FACT_SALES: LoadSpec(
        facts.sales,
        "item_nota_fiscal",
        requires=(
            model.DIM_PRODUCT,
            model.DIM_INVOICE,
            model.DIM_CUSTOMER,
            model.DIM_SELLER,
            model.DIM_PAYMENT_FORM,
        ),
    ),
    model.FACT_RECEIVABLES: LoadSpec(
        facts.receivables,
        "conta_receber",
        requires=(model.DIM_INSTALMENT, model.DIM_INVOICE, model.DIM_CUSTOMER),
    ),
    model.FACT_PAYABLES: LoadSpec(facts.payables, "conta_pagar"),
}


def load_table(
    table: Table,
    sources: Sources,
    warehouse: Warehouse,
    new_rows: IncrementalStrategy | None = None,
    strict: bool = False,
) -> LoadReport:
    """Append the table's new source rows, resolving keys against the currently stored dimensions.

    Invalid rows are quarantined. With `strict`, they fail the whole batch instead, as do nulls in
    required columns and strings that exceed their maximum length.
    """
    spec = LOAD_SPECS[table]
    target = warehouse.open(table)
    use_watermark = (
        new_rows or spec.new_rows
    ) is IncrementalStrategy.ABOVE_WATERMARK or target.max_id is None
    with ExitStack() as exit_stack:
        if spec.source:
            source_df = sources[spec.source]
            new_df = (
                source_df.where(above_watermark(target, "id"))
                if use_watermark
                else filter_new_source_rows(target, source_df, exit_stack)
            )
            candidates_df = spec.candidates(
                sources.swap(**{spec.source: new_df}), warehouse
            )
        elif use_watermark:
            candidates_df = spec.candidates(sources, warehouse).where(
                above_watermark(target, table.source_id)
            )
        else:
            candidates_df = filter_new_candidates(
                target, spec.candidates(sources, warehouse)
            )
        if strict:
            return append_strict(target, candidates_df)
        return append(target, candidates_df, cache=spec.has_joins or not use_watermark)


def load_tables(
    tables: Sequence[Table],
    sources: Sources,
    warehouse: Warehouse,
    new_rows: IncrementalStrategy | None = None,
    at_once: int | None = None,
) -> list[LoadReport]:
    """Load the tables concurrently, up to `at_once` at a time. Each waits for any parent tables listed before it."""
    load_tasks = {
        table.name: partial(load_table, table, sources, warehouse, new_rows)
        for table in tables
    }
    dependencies = {
        table.name: [parent.name for parent in table.parents] for table in tables
    }
    return list(
        run_concurrently(warehouse.spark, load_tasks, dependencies, at_once).values()
    )


def load_dimensions(
    sources: Sources,
    warehouse: Warehouse,
    tables: Sequence[Table] = model.FACTS,
    new_rows: IncrementalStrategy | None = None,
) -> list[LoadReport]:
    """Load the dimensions referenced by `tables` and extend the calendar to cover all their dates."""
    dimension_tables = [
        dimension
        for dimension in model.get_referenced_dimensions(tables)
        if dimension in LOAD_SPECS
    ]
    date_sources = [
        LOAD_SPECS[table].source
        for table in (*dimension_tables, *tables)
        if LOAD_SPECS[table].source in DATE_COLUMNS
    ]
    # Date keys are computed, not looked up, so no dimension has to wait for the calendar.
    load_tasks = {
        "fed": lambda: load_tables(dimension_tables, sources, warehouse, new_rows),
        "calendar": lambda: (
            [extend_calendar(sources, warehouse, date_sources)] if date_sources else []
        ),
    }
    return [
        report
        for reports in run_concurrently(warehouse.spark, load_tasks).values()
        for report in reports
    ]


def load_star(
    sources: Sources,
    warehouse: Warehouse,
    tables: Sequence[Table] = model.FACTS,
    at_once: int | None = None,
) -> list[LoadReport]:
    """Load the referenced dimensions, then load `tables` with up to `at_once` running concurrently."""
    return load_dimensions(sources, warehouse, tables) + load_tables(
        tables, sources, warehouse, at_once=at_once
    )


def quarantine_invalid_rows(
    fact: Table, sources: Sources, warehouse: Warehouse
) -> DataFrame:
    """Quarantine the fact's invalid source rows without loading the valid ones.

    Only the dimensions needed for validation are loaded first. Returns all of the fact's quarantined rows.
    """
    spec = LOAD_SPECS[fact]
    required_dimensions = [
        *model.get_referenced_dimensions(spec.requires),
        *spec.requires,
    ]
    load_tables(
        [dimension for dimension in required_dimensions if dimension in LOAD_SPECS],
        sources,
        warehouse,
    )
    target = warehouse.open(fact)
    rejected_df = (
        spec.candidates(sources, warehouse)
        .select(fact.source_id, REJECTION_COLUMN)
        .where(f"{REJECTION_COLUMN} IS NOT NULL")
    )
    append(target, filter_new_candidates(target, rejected_df))
    return warehouse.quarantine(fact)


def load_warehouse(
    spark: SparkSession, source_folder: str, warehouse: str | None, *tables: Table
) -> Warehouse:
    """Open or create the warehouse, run `load_star` from `source_folder`, and return the warehouse."""
    target = Warehouse.at(spark, warehouse)
    load_star(open_sources(spark, source_folder), target, tables)
    return target
