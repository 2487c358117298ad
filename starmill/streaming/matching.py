"""Join a stream of invoice lines to a stream of invoice headers, with unbounded lateness.

Without a watermark, a stream-stream join would keep every line in state indefinitely, with all lines
of an invoice in one state partition. Instead, headers are persisted to a table and only unmatched lines
are buffered, in the output table's quarantine. They are removed in the same commit that matches them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.functions.money import MONEY_TYPE
from starmill.operators.bounds import prune_by_id_range
from starmill.operators.id_sets import filter_by_ids, deduplicate_by_id
from starmill.operators.joins import lookup_join, union_all
from starmill.sources.schemas import SOURCE_SCHEMAS
from starmill.streaming.job import StreamJob
from starmill.warehouse.incremental import (
    append,
    filter_new_source_rows,
    filter_new_candidates,
)
from starmill.warehouse.model import define_working_table, build_quarantine_schema
from starmill.warehouse.rejections import Check, first_rejection
from starmill.warehouse.store import Warehouse

HEADERS = define_working_table(
    "InvoiceHeaders",
    {"NotaFiscalID": "bigint", "ClienteID": "bigint", "DataVenda": "date"},
    "NotaFiscalID",
)
MATCHED_LINES = define_working_table(
    "MatchedLines",
    {"ItemID": "bigint", "ValorVendaReal": MONEY_TYPE, **HEADERS.schema},
    "ItemID",
    quarantine=build_quarantine_schema("item_nota_fiscal"),
)


def build_matching_stream(
    lines_df: DataFrame, headers_df: DataFrame, store: Warehouse
) -> StreamJob:
    """Build a job that writes each line with its header's customer and date once both records have arrived."""

    def apply_batch(batch_df: DataFrame) -> None:
        batch_headers_df = batch_df.where("header IS NOT NULL").select("header.*")
        _append_new_headers(batch_headers_df, store)
        quarantined_df = store.quarantine(MATCHED_LINES).select(
            *SOURCE_SCHEMAS["item_nota_fiscal"]
        )
        retry_df = filter_by_ids(
            quarantined_df, "id_nota_fiscal", batch_headers_df, "id", "semi"
        )
        _match_lines_to_headers(
            batch_df.where("line IS NOT NULL").select("line.*").unionByName(retry_df),
            store,
        )

    combined_df = union_all(
        [
            lines_df.selectExpr("struct(*) AS line"),
            headers_df.selectExpr("struct(*) AS header"),
        ]
    )
    return StreamJob(combined_df, apply_batch)


def get_line_match_statuses(store: Warehouse) -> DataFrame:
    """Return every received line with its outcome: 'matched', 'waiting' or 'no_reference' (null invoice id)."""
    stored_table = store.open(MATCHED_LINES)
    quarantined_df = stored_table.rejected.read().selectExpr(
        "id AS ItemID",
        "id_nota_fiscal AS NotaFiscalID",
        "valor_venda_real AS ValorVendaReal",
        "reason AS outcome",
    )
    return union_all(
        [quarantined_df, stored_table.read().withColumn("outcome", F.lit("matched"))]
    )


def _append_new_headers(batch_headers_df: DataFrame, store: Warehouse) -> None:
    stored_table = store.open(HEADERS)
    headers_df = batch_headers_df.selectExpr(
        "id AS NotaFiscalID", "id_cliente AS ClienteID", "data_venda AS DataVenda"
    )
    append(
        stored_table,
        filter_new_candidates(
            stored_table,
            deduplicate_by_id(headers_df, "NotaFiscalID"),
            origin=batch_headers_df,
        ),
    )


def _match_lines_to_headers(lines_df: DataFrame, store: Warehouse) -> None:
    stored_table = store.open(MATCHED_LINES)
    headers_df = store.read(HEADERS).selectExpr("*", "NotaFiscalID AS header")
    headers_df = prune_by_id_range(headers_df, "header", lines_df, "id_nota_fiscal")
    unmatched_df = deduplicate_by_id(
        filter_new_source_rows(stored_table, lines_df), "id"
    )
    candidates_df = lookup_join(
        unmatched_df, "id_nota_fiscal", headers_df, "header", sample_from=lines_df
    ).select(
        F.col("id").alias("ItemID"),
        F.col("valor_venda_real").alias("ValorVendaReal"),
        *HEADERS.schema,
        first_rejection(
            MATCHED_LINES,
            Check("no_reference", F.isnull("id_nota_fiscal")),
            Check("waiting", F.isnull("NotaFiscalID"), "id_nota_fiscal"),
        ),
    )
    append(stored_table, candidates_df)
