"""Streaming loads into warehouse tables, reusing the nightly batch load logic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.operators.id_sets import deduplicate_by_id
from starmill.sources.operational import Sources
from starmill.sources.schemas import SOURCE_SCHEMAS
from starmill.streaming.job import StreamJob
from starmill.warehouse.facts import build_payable_candidates
from starmill.warehouse.incremental import merge
from starmill.warehouse.loading import IncrementalStrategy, load_table
from starmill.warehouse.model import FACT_PAYABLES, Table
from starmill.warehouse.store import LoadReport, Warehouse

# Each event is a full snapshot of a payable at a given `version`. Versions start at 1.
BILL_EVENT_SCHEMA = {**SOURCE_SCHEMAS["conta_pagar"], "version": "int"}


def load_batch(
    table: Table,
    source_name: str,
    batch_df: DataFrame,
    sources: Sources,
    warehouse: Warehouse,
) -> LoadReport:
    """Load a table from a micro-batch of `source_name` rows, which may be already loaded or out of order."""
    return load_table(
        table,
        sources.swap(**{source_name: deduplicate_by_id(batch_df, "id")}),
        warehouse,
        IncrementalStrategy.NOT_STORED,
    )


def build_table_stream(
    table: Table,
    source_name: str,
    stream_df: DataFrame,
    sources: Sources,
    warehouse: Warehouse,
) -> StreamJob:
    """Build a job that loads a dimension or fact table from a stream of `source_name` rows.

    The stored dimensions are reopened for every batch.
    """
    return StreamJob(
        stream_df,
        lambda batch_df: load_batch(table, source_name, batch_df, sources, warehouse),
    )


def build_settlements_stream(events_df: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Build a job that upserts each payable's highest version into the fact table, regardless of arrival order."""

    def apply_batch(batch_df: DataFrame) -> LoadReport:
        latest_df = (
            batch_df.groupBy("id")
            .agg(F.max_by(F.struct("*"), "version").alias("bill"))
            .select("bill.*")
        )
        candidates_df = build_payable_candidates(
            latest_df, warehouse, F.col("version").alias(FACT_PAYABLES.version)
        )
        return merge(warehouse.open(FACT_PAYABLES), candidates_df, origin=batch_df)

    return StreamJob(events_df, apply_batch)
