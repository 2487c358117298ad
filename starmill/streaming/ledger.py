"""Monthly category totals from a ledger stream with duplicate and late-arriving rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.functions.money import TOTAL_TYPE, sum_amount
from starmill.ledger.reconciliation import group_by_month_and_category
from starmill.streaming.job import StreamJob
from starmill.warehouse.incremental import upsert_by_keys
from starmill.warehouse.model import define_working_table
from starmill.warehouse.store import Warehouse

_GROUP_KEY_SCHEMA = {"Ano": "int", "Mes": "int", "Categoria_Transacao": "string"}

CATEGORY_TOTALS = define_working_table(
    "CategoryTotals", {**_GROUP_KEY_SCHEMA, "row_count": "bigint", "Valor": TOTAL_TYPE}
)


def build_category_totals_stream(
    transactions_df: DataFrame, store: Warehouse
) -> StreamJob:
    """Build a job that drops exact duplicate transactions and upserts their totals into `CATEGORY_TOTALS`.

    Duplicates can arrive at any time, so there is no watermark and the state store holds every distinct
    row; use RocksDB, as `session.build_session` does. Each batch contains the full totals of the
    groups it updated, so the upsert is idempotent.
    """
    totals_df = group_by_month_and_category(transactions_df.dropDuplicates()).agg(
        F.count("*").alias("row_count"), sum_amount("valor").alias("Valor")
    )
    return StreamJob(
        totals_df,
        lambda batch_df: upsert_by_keys(
            store.open(CATEGORY_TOTALS), batch_df, list(_GROUP_KEY_SCHEMA), "Ano"
        ),
        output_mode="update",
    )
