"""Corrections for issues that append-only loads leave unresolved: quarantined rows, stale rows and null keys."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starmill.operators.joins import union_all
from starmill.sources.operational import Sources
from starmill.warehouse import dimensions, members
from starmill.warehouse.incremental import append, merge
from starmill.warehouse.loading import LOAD_SPECS, IncrementalStrategy, load_dimensions
from starmill.warehouse.model import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_SELLER,
    DIM_SUPPLIER,
    Table,
)
from starmill.warehouse.store import FileSet, LoadReport, Warehouse

MEMBER_EXTRACTORS = {
    DIM_CUSTOMER: members.customers,
    DIM_SELLER: members.sellers,
    DIM_SUPPLIER: members.suppliers,
}


def retry_quarantine(fact: Table, sources: Sources, warehouse: Warehouse) -> LoadReport:
    """Load late-arriving dimension members, then reprocess the fact table's quarantined rows.

    Rows that now pass validation move to the fact table in a single commit, regardless of its watermark.
    """
    load_dimensions(sources, warehouse, [fact], IncrementalStrategy.NOT_STORED)
    load_spec = LOAD_SPECS[fact]
    stored_table = warehouse.open(fact)
    retry_sources = sources.swap(**{load_spec.source: stored_table.rejected.read()})
    return append(stored_table, load_spec.candidates(retry_sources, warehouse))


def merge_changes(table: Table, sources: Sources, warehouse: Warehouse) -> LoadReport:
    """Upsert new and changed source rows, such as receivables paid since they were loaded.

    Rows absent from `sources` are left unchanged, so it can be filtered to recent changes.
    """
    load_spec = LOAD_SPECS[table]
    return merge(
        warehouse.open(table),
        load_spec.candidates(sources, warehouse),
        load_spec.origin(sources),
    )


def with_merge_action(table: Table, warehouse: Warehouse) -> DataFrame:
    """Return the stored rows with the latest run's `merge_action`: 'inserted', 'updated' or 'unchanged'."""
    stored_table = warehouse.open(table)
    action = (
        F.when(F.col("inserted_run") == stored_table.run, "inserted")
        .when(F.col("updated_run") == stored_table.run, "updated")
        .otherwise("unchanged")
    )
    return stored_table.read(audit=True).select(
        *table.schema, action.alias("merge_action")
    )


def backfill_product_keys(sources: Sources, warehouse: Warehouse) -> DataFrame:
    """Backfill null category and supplier keys that the stored dimensions can now resolve.

    Returns every stored product's keys, with flags indicating which were backfilled.
    """
    stored_table = warehouse.open(DIM_PRODUCT)
    resolved_df = dimensions.products(sources, warehouse).selectExpr(
        "ProdutoID", "CategoriaKey AS category_now", "FornecedorKey AS supplier_now"
    )
    backfill_exprs = {
        "CategoriaKey": F.coalesce("CategoriaKey", "category_now"),
        "FornecedorKey": F.coalesce("FornecedorKey", "supplier_now"),
    }
    incomplete_df = (
        stored_table.read()
        .where("CategoriaKey IS NULL OR FornecedorKey IS NULL")
        .drop("ProdutoKey")
    )
    merge(
        stored_table,
        incomplete_df.join(resolved_df, "ProdutoID")
        .withColumns(backfill_exprs)
        .select(*incomplete_df.columns),
    )

    before_df = stored_table.read().selectExpr(
        "ProdutoID",
        "CategoriaKey IS NULL AS lacked_category",
        "FornecedorKey IS NULL AS lacked_supplier",
    )
    comparison_df = warehouse.read(DIM_PRODUCT).join(before_df, "ProdutoID")
    return comparison_df.selectExpr(
        "ProdutoKey",
        "ProdutoID",
        "CategoriaKey",
        "FornecedorKey",
        "lacked_category AND CategoriaKey IS NOT NULL AS category_repaired",
        "lacked_supplier AND FornecedorKey IS NOT NULL AS supplier_repaired",
    )


def find_members_missed_by_watermark(
    previous_sources: Sources, current_sources: Sources
) -> DataFrame:
    """Find customers, sellers and suppliers added since `previous_sources` with ids below its watermark.

    A watermark-based load would skip these members and the `source_rows` that reference them.
    """
    loaded_df = _extract_members(previous_sources)
    watermarks_df = loaded_df.groupBy("table_name").agg(
        F.max("member_id").alias("last_id")
    )
    return (
        _extract_members(current_sources)
        .join(loaded_df, ["table_name", "member_id"], "anti")
        .join(watermarks_df, "table_name")
        .where("member_id < last_id")
        .select("table_name", "member_id", "last_id", "source_rows")
    )


def _extract_members(sources: Sources) -> DataFrame:
    return union_all(
        extractor(sources).selectExpr(
            f"'{table.name}' AS table_name", "id AS member_id", "source_rows"
        )
        for table, extractor in MEMBER_EXTRACTORS.items()
    )


@dataclass(frozen=True)
class Layout:
    """A table's storage layout: the number of load directories, files and rows."""

    loads: int
    files: int
    row_count: int

    @classmethod
    def of(cls, files: FileSet, row_count: int | None = None) -> "Layout":
        """Compute the layout of a file set. Pass `row_count` if it is already known, to avoid a scan."""
        return cls(
            len(files.folders),
            files.file_count(),
            files.read().count() if row_count is None else row_count,
        )


def compact(table: Table, warehouse: Warehouse) -> tuple[Layout, Layout]:
    """Compact the small directories from frequent loads into one, sorted by id. Returns the layouts before and after."""

    def compact_files(
        files: FileSet,
        order_by: str | list[str],
        observation: Observation | None = None,
    ) -> FileSet:
        if not files.folders:
            return files
        return files.only(
            files.read() if files.dated_by else files.read().orderBy(order_by),
            observation,
        )

    stored_table = warehouse.open(table)
    count_observation = Observation()
    compacted_files = compact_files(
        stored_table.rows, table.source_id or list(table.schema), count_observation
    )
    stored_table.commit(
        "compact",
        replace(
            stored_table,
            rows=compacted_files,
            rejected=compact_files(stored_table.rejected, "id"),
        ),
    )
    return Layout.of(
        stored_table.rows,
        count_observation.get["rows"] if stored_table.rows.folders else 0,
    ), Layout.of(compacted_files)
