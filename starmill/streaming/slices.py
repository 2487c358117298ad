"""Streaming updates to the labels and the lake.

A sale affects the labels of earlier days and may itself arrive late. Each batch therefore first
appends its sales to a stored table, deduplicated by line, then recomputes only the affected
output months from that table. If the job fails between the two steps, the batch replay recovers it.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.functions.dates import month_number, expand_months_forward
from starmill.functions.money import MONEY_TYPE, TOTAL_TYPE
from starmill.operators.bounds import Bounds, prune_by_id_range
from starmill.operators.horizons import Timeline
from starmill.slices import labels
from starmill.slices.catalog import LATE_PAYMENT, Lake
from starmill.slices.refresh import find_affected_months
from starmill.sources.lake import MonthlyDataset
from starmill.sources.operational import Sources
from starmill.streaming.job import StreamJob
from starmill.streaming.loads import load_batch
from starmill.warehouse.incremental import append, filter_new_candidates, upsert_by_keys
from starmill.warehouse.marts import SourceMart
from starmill.warehouse.model import FACT_RECEIVABLES, define_working_table
from starmill.warehouse.store import Warehouse
from starmill.workspace import cached

STREAMED_SALES = define_working_table(
    "StreamedSales",
    {
        "ItemID": "bigint",
        "ClienteID": "bigint",
        "DataVenda": "date",
        "ValorVendaReal": MONEY_TYPE,
    },
    "ItemID",
    dated_by="DataVenda",
)
REPURCHASE_LABELS = define_working_table(
    "RepurchaseLabels",
    {
        "ClienteID": "bigint",
        "DataVenda": "date",
        "line_count": "bigint",
        "Recompra90Dias": "int",
    },
    dated_by="DataVenda",
)


def build_repurchase_stream(
    lines: DataFrame, sources: Sources, store: Warehouse
) -> StreamJob:
    """Build a job that maintains `REPURCHASE_LABELS`, with one label per customer and purchase day."""
    horizon_days = labels.REPURCHASE_DAYS

    def apply_batch(batch_df: DataFrame) -> None:
        with _record_sales(batch_df, sources, store) as sales_df:
            affected_months = find_affected_months(
                sales_df.select("DataVenda"), horizon_days
            )
            if not affected_months:
                return
            horizon_sales_df = store.open(STREAMED_SALES).read(
                months=expand_months_forward(affected_months, horizon_days)
            )
            purchase_days_df = labels.purchase_days(horizon_sales_df).join(
                sales_df.select("ClienteID").distinct(), "ClienteID"
            )
            labels_df = purchase_days_df.select(
                "ClienteID",
                F.col("Dia").alias("DataVenda"),
                "line_count",
                Timeline("ClienteID", "Dia")
                .returns_within(horizon_days)
                .cast("int")
                .alias("Recompra90Dias"),
            )
            stored_table = store.open(REPURCHASE_LABELS)
            affected_labels_df = labels_df.where(
                month_number("DataVenda").isin(affected_months)
            )
            changed_df = affected_labels_df.join(
                stored_table.read(months=affected_months),
                affected_labels_df.columns,
                "anti",
            )
            upsert_by_keys(
                stored_table,
                changed_df,
                ["ClienteID", "DataVenda"],
                "ClienteID",
                affected_months,
            )

    return StreamJob(lines, apply_batch)


def open_forward_value_dataset(spark: SparkSession, path: str) -> MonthlyDataset:
    """Open the streaming forward value slice, which uses the customer's source id instead of a surrogate key."""
    schema = {
        "ClienteID": "bigint",
        "Dia": "date",
        "ValorDia": TOTAL_TYPE,
        "ValorProximos30Dias": TOTAL_TYPE,
    }
    return MonthlyDataset(spark, path, schema, "Dia")


def build_forward_value_stream(
    lines: DataFrame,
    sources: Sources,
    store: Warehouse,
    dataset: MonthlyDataset,
    start_date: date,
) -> StreamJob:
    """Build a job that overwrites the affected partitions of `dataset` from the month of `start_date` onward.

    Use `open_forward_value_dataset` to open the dataset.
    """

    def apply_batch(batch_df: DataFrame) -> None:
        with _record_sales(batch_df, sources, store) as sales_df:
            affected_months = find_affected_months(
                sales_df.select("DataVenda"), labels.VALUE_DAYS, start_date
            )
        if affected_months:
            horizon_sales_df = store.open(STREAMED_SALES).read(
                months=expand_months_forward(affected_months, labels.VALUE_DAYS)
            )
            purchase_days_df = labels.purchase_days(horizon_sales_df)
            dataset.replace_months(
                labels.compute_forward_values(purchase_days_df, "ClienteID").where(
                    month_number("Dia").isin(affected_months)
                )
            )

    return StreamJob(lines, apply_batch)


def build_late_payment_stream(
    receivables_df: DataFrame,
    sources: Sources,
    warehouse: Warehouse,
    lake: Lake,
    start_date: date,
) -> StreamJob:
    """Build a job that appends receivables to the fact table and the late-payment slice.

    The slice only includes receivables due from `start_date` onward.
    """

    def apply_batch(batch_df: DataFrame) -> None:
        load_batch(FACT_RECEIVABLES, "conta_receber", batch_df, sources, warehouse)
        affected_months = find_affected_months(
            batch_df.select("vencimento"), 0, start_date
        )
        # Within the batch's id range and months, append only the fact rows missing from the lake. This is
        # idempotent whether an earlier attempt wrote none, some or all of its rows.
        in_batch_range = Bounds.of(batch_df, "id").covers("RecebimentoID")
        published_df = (
            lake[LATE_PAYMENT]
            .read_months(affected_months)
            .where(in_batch_range)
            .select("RecebimentoID")
        )
        loaded_df = LATE_PAYMENT.derive_months(warehouse, affected_months).where(
            in_batch_range
        )
        lake[LATE_PAYMENT].append(loaded_df.join(published_df, "RecebimentoID", "anti"))

    return StreamJob(receivables_df, apply_batch)


@contextmanager
def _record_sales(
    lines: DataFrame, sources: Sources, store: Warehouse
) -> Iterator[DataFrame]:
    """Derive sales from the invoice lines, append the new ones to `STREAMED_SALES`, and yield all of them."""
    invoices_df = prune_by_id_range(
        sources["nota_fiscal"], "id", lines, "id_nota_fiscal"
    )
    mart = SourceMart(sources.swap(item_nota_fiscal=lines, nota_fiscal=invoices_df))
    with cached(
        mart.sales("ClienteID")
        .select(*STREAMED_SALES.schema)
        .dropDuplicates(["ItemID"])
    ) as sales_df:
        stored_table = store.open(STREAMED_SALES)
        append(
            stored_table,
            filter_new_candidates(stored_table, sales_df, origin=lines),
            cache=False,
        )
        yield sales_df
