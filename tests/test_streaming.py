"""Tests for streaming jobs with out-of-order rows, duplicates and a failure before Spark commits a batch."""

from dataclasses import replace
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import SparkRuntimeException, StreamingQueryException

from starmill.expected import with_warehouse_ctes
from starmill.slices import labels
from starmill.slices.catalog import FORWARD_VALUE, LATE_PAYMENT, REPURCHASE, Lake
from starmill.sources.lake import MonthlyDataset
from starmill.sources.schemas import SOURCE_SCHEMAS
from starmill.streaming import ledger, loads, matching, slices
from starmill.streaming.job import StreamJob, read_file_stream
from starmill.warehouse import backup, corrections, model
from starmill.warehouse.incremental import overwrite
from tests.odd_shop import HUGE_ID, TABLES
from tests.support import (
    assert_matches_duckdb,
    list_data_files,
    get_final_plan,
    create_df,
    collect_sorted,
    write_parquet_file,
)

pytestmark = pytest.mark.usefixtures("no_broadcasts")


class FileStreamSource:
    def __init__(self, spark, source_dir: Path, schema):
        source_dir.mkdir()
        self.folder, self.schema = source_dir, schema
        self.stream = read_file_stream(spark, str(source_dir), schema)
        self.checkpoint = f"{source_dir}-progress"

    def send(self, rows) -> None:
        staging_path = self.folder / "_draft"
        write_parquet_file(staging_path, self.schema, rows)
        staging_path.rename(
            self.folder / f"{len(list_data_files(self.folder))}.parquet"
        )


@pytest.fixture
def inbox_of(spark, tmp_path):
    return lambda name, schema=None: FileStreamSource(
        spark, tmp_path / name, schema or SOURCE_SCHEMAS[name]
    )


def run_with_failure_after_batch(job: StreamJob, checkpoint: str) -> None:
    def apply_and_fail(batch_df):
        job.apply_batch(batch_df)
        raise InterruptedError

    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        replace(job, apply_batch=apply_and_fail).catch_up(checkpoint)


def run_with_restart_and_duplicates(
    job: StreamJob, source: FileStreamSource, rows
) -> None:
    """Process every other row and fail, then restart with the remaining rows plus two duplicates."""
    source.send(rows[1::2])
    run_with_failure_after_batch(job, source.checkpoint)
    source.send([*rows[::2], *rows[:2]])
    job.catch_up(source.checkpoint)


def test_batches_run_with_adaptive_execution(inbox_of):
    source, plans = inbox_of("pessoa"), []
    source.send(TABLES["pessoa"])
    StreamJob(
        source.stream,
        lambda batch_df: plans.append(get_final_plan(batch_df.distinct())),
    ).catch_up(source.checkpoint)
    assert "AdaptiveSparkPlan" in plans[0]


def test_stream_with_trigger_interval_stays_active(inbox_of):
    source, batch_sizes = inbox_of("pessoa"), []
    query = StreamJob(
        source.stream, lambda batch_df: batch_sizes.append(batch_df.count())
    ).start(source.checkpoint, "1 second")
    try:
        for rows in ([(1,)], [(2,), (3,)]):
            source.send(rows)
            query.processAllAvailable()
        assert query.isActive and batch_sizes == [1, 2]
    finally:
        query.stop()


def test_instalments_get_surrogate_keys_in_arrival_order(
    shop, shop_star, warehouse, inbox_of
):
    table = model.DIM_INSTALMENT
    source = inbox_of("parcela")
    run_with_restart_and_duplicates(
        loads.build_table_stream(table, "parcela", source.stream, shop, warehouse),
        source,
        TABLES["parcela"],
    )
    assert collect_sorted(warehouse.read(table), table.key, table.source_id) == list(
        enumerate([2, 4, 6, 1, 3, 5, 7], start=1)
    )
    assert collect_sorted(warehouse.read(table).drop(table.key)) == collect_sorted(
        shop_star.read(table).drop(table.key)
    )


def test_customers_are_inserted_on_first_invoice(shop, warehouse, inbox_of):
    table = model.DIM_CUSTOMER
    source = inbox_of("nota_fiscal")
    run_with_restart_and_duplicates(
        loads.build_table_stream(table, "nota_fiscal", source.stream, shop, warehouse),
        source,
        TABLES["nota_fiscal"],
    )
    assert collect_sorted(warehouse.keys(table)) == [
        (-5, 5),
        (0, 1),
        (1, 2),
        (2, 3),
        (HUGE_ID, 4),
    ]


def test_each_line_item_is_loaded_or_quarantined_exactly_once(
    shop, shop_star, shop_dimensions, inbox_of
):
    fact = model.FACT_SALES
    source = inbox_of("item_nota_fiscal")
    job = loads.build_table_stream(
        fact, "item_nota_fiscal", source.stream, shop, shop_dimensions
    )
    run_with_restart_and_duplicates(job, source, TABLES["item_nota_fiscal"])
    assert collect_sorted(shop_dimensions.read(fact), fact.key) == collect_sorted(
        shop_star.read(fact), fact.key
    )
    assert collect_sorted(shop_dimensions.read(fact).drop(fact.key)) == collect_sorted(
        shop_star.read(fact).drop(fact.key)
    )
    assert collect_sorted(shop_dimensions.quarantine(fact)) == collect_sorted(
        shop_star.quarantine(fact)
    )


def make_bill_event(bill_id, version):
    payment_date, amount = ("2024-02-03", 9 + version) if version > 1 else (None, 10)
    return (
        bill_id,
        "doc",
        "2024-01-01",
        "2024-01-31",
        payment_date,
        10,
        amount,
        1,
        1,
        None,
        version,
    )


def test_late_arriving_issue_event_does_not_reopen_paid_bill(shop_dimensions, inbox_of):
    source = inbox_of("events", loads.BILL_EVENT_SCHEMA)
    job = loads.build_settlements_stream(source.stream, shop_dimensions)
    source.send(
        [
            make_bill_event(7, 2),
            make_bill_event(8, 1),
            make_bill_event(9, 1),
            make_bill_event(9, 1),
        ]
    )
    job.catch_up(source.checkpoint)
    source.send(
        [
            make_bill_event(7, 1),
            make_bill_event(8, 2),
            make_bill_event(1, 2),
            make_bill_event(1, 1),
        ]
    )
    run_with_failure_after_batch(job, source.checkpoint)
    job.catch_up(source.checkpoint)

    payables_df = shop_dimensions.read(model.FACT_PAYABLES, audit=True)
    assert collect_sorted(
        payables_df,
        "FatoPagamentosKey",
        "PagamentoID",
        "last_version",
        "ValorPago",
        "DiasEmAtraso",
    ) == [
        (1, 7, 2, 11, 3),
        (2, 8, 2, 11, 3),
        (3, 9, 1, None, None),
        (4, 1, 2, 11, 3),
    ]


def test_versions_are_preserved_across_merge_compaction_backup_and_restore(
    spark, shop, shop_dimensions, warehouse, tmp_path
):
    fact = model.FACT_PAYABLES
    events_by_version = {
        version: create_df(
            spark, loads.BILL_EVENT_SCHEMA, [make_bill_event(7, version)]
        )
        for version in (2, 3, 4)
    }
    loads.build_settlements_stream(events_by_version[3], shop_dimensions).apply_batch(
        events_by_version[3]
    )
    assert (
        corrections.merge_changes(
            fact, shop.swap(conta_pagar=events_by_version[4]), shop_dimensions
        ).updated
        == 1
    )
    corrections.compact(fact, shop_dimensions)
    backup.restore(
        backup.back_up(shop_dimensions, str(tmp_path / "backups"), date(2025, 12, 28)),
        warehouse,
    )

    assert (
        loads.build_settlements_stream(events_by_version[2], warehouse)
        .apply_batch(events_by_version[2])
        .unchanged
        == 1
    )
    assert collect_sorted(
        warehouse.read(fact, audit=True), "last_version", "ValorPago"
    ) == [(3, 13)]


def test_sales_streamed_beyond_calendar_range_produce_same_slices_as_full_load(
    shop, shop_star, shop_dimensions
):
    calendar_table = shop_dimensions.open(model.DIM_CALENDAR)
    overwrite(calendar_table, calendar_table.read().where("Ano = 2023"))
    with pytest.raises(SparkRuntimeException, match="The calendar has no day"):
        labels.repurchase_slice(
            shop_star.read(model.FACT_SALES), shop_dimensions.read(model.DIM_CALENDAR)
        ).collect()

    loads.load_batch(
        model.FACT_SALES,
        "item_nota_fiscal",
        shop["item_nota_fiscal"],
        shop,
        shop_dimensions,
    )
    for slice_spec in (REPURCHASE, FORWARD_VALUE):
        assert collect_sorted(slice_spec.derive(shop_dimensions)) == collect_sorted(
            slice_spec.derive(shop_star)
        )
    assert (
        shop_dimensions.read(model.DIM_CALENDAR)
        .exceptAll(shop_star.read(model.DIM_CALENDAR))
        .isEmpty()
    )


def test_batch_with_backdated_sale_skips_intermediate_month_partitions(
    spark, shop, warehouse
):
    backdated_df = create_df(
        spark, SOURCE_SCHEMAS["nota_fiscal"], [(99, "Z", 1, "2000-01-01", 1, 7, 1)]
    )
    sources = shop.swap(nota_fiscal=shop["nota_fiscal"].union(backdated_df))
    line_items_df = shop["item_nota_fiscal"]
    job = slices.build_repurchase_stream(line_items_df, sources, warehouse)
    job.apply_batch(line_items_df)
    # Corrupt the files in the intermediate month partitions so that reading any of them fails the batch.
    for path in Path(warehouse.folder).glob("*/rows/*/month=202[234]*/*.parquet"):
        path.write_bytes(b"damaged")
    files_before = list_data_files(warehouse.folder)

    late_rows = [(HUGE_ID + 5, 99, -1, 1, 1, 1), (HUGE_ID + 6, 25, -1, 1, 1, 1)]
    job.apply_batch(create_df(spark, SOURCE_SCHEMAS["item_nota_fiscal"], late_rows))
    written_partitions = sorted(
        Path(name).parent.name
        for name in list_data_files(warehouse.folder) - files_before
    )
    assert written_partitions == ["month=200001"] * 2 + ["month=202512"] * 2


def test_pending_line_items_match_late_headers_across_restarts(warehouse, inbox_of):
    line_source = inbox_of("item_nota_fiscal")
    header_source = inbox_of("nota_fiscal")
    job = matching.build_matching_stream(
        line_source.stream, header_source.stream, warehouse
    )

    def collect_match_statuses():
        return collect_sorted(
            matching.get_line_match_statuses(warehouse),
            "ItemID",
            "outcome",
            "ClienteID",
        )

    line_source.send([(1, 10, 1, 1, 1, 1), (2, 99, 1, 1, 1, 1), (3, None, 1, 1, 1, 1)])
    header_source.send([(20, "B", 1, None, None, 7, 1)])
    job.catch_up(line_source.checkpoint)
    assert collect_match_statuses() == [
        (1, "waiting", None),
        (2, "waiting", None),
        (3, "no_reference", None),
    ]

    line_source.send([(0, 20, 1, 1, 1, 1), (1, 10, 1, 1, 1, 1)])
    header_source.send([(10, "A", 1, "2024-01-01", 5, 7, 1)] * 2)
    run_with_failure_after_batch(job, line_source.checkpoint)
    job.catch_up(line_source.checkpoint)
    assert collect_match_statuses() == [
        (0, "matched", None),
        (1, "matched", 5),
        (2, "waiting", None),
        (3, "no_reference", None),
    ]


def test_repurchase_labels_are_independent_of_arrival_order(shop, warehouse, inbox_of):
    source = inbox_of("item_nota_fiscal")
    run_with_restart_and_duplicates(
        slices.build_repurchase_stream(source.stream, shop, warehouse),
        source,
        TABLES["item_nota_fiscal"][::-1],
    )
    expected_sql = with_warehouse_ctes(
        "SELECT ClienteID, Dia AS DataVenda, line_count, Recompra90Dias FROM targets"
    )
    assert_matches_duckdb(
        warehouse.read(slices.REPURCHASE_LABELS), shop.folder, expected_sql
    )


def test_late_arriving_sale_rewrites_only_affected_partitions(
    spark, shop, warehouse, inbox_of, tmp_path
):
    source = inbox_of("item_nota_fiscal")
    dataset = slices.open_forward_value_dataset(spark, str(tmp_path / "lake"))
    job = slices.build_forward_value_stream(
        source.stream, shop, warehouse, dataset, date(2022, 1, 1)
    )
    source.send([(1, 20, -1, 1, 1, 10), (2, 21, -1, 1, 1, 20)])
    job.catch_up(source.checkpoint)
    december_files = list_data_files(dataset.folder)

    source.send([(3, 22, -1, 1, 1, 40)])
    job.catch_up(source.checkpoint)
    assert list_data_files(dataset.folder) == december_files

    source.send([(0, 21, -1, 1, 1, -25), (2, 21, -1, 1, 1, 20)])
    run_with_failure_after_batch(job, source.checkpoint)
    job.catch_up(source.checkpoint)
    assert collect_sorted(dataset.read()) == [(2, date(2022, 12, 16), 10, -5, 2022, 12)]


def test_failure_between_fact_and_lake_writes_causes_no_data_loss_or_duplicates(
    spark, shop, shop_star, shop_dimensions, inbox_of
):
    source = inbox_of("conta_receber")
    lake = Lake.at(spark)
    start_date = date(2023, 1, 1)
    job = slices.build_late_payment_stream(
        source.stream, shop, shop_dimensions, lake, start_date
    )
    source.send(TABLES["conta_receber"][:2])
    with patch.object(
        MonthlyDataset, "append", side_effect=InterruptedError
    ), pytest.raises(StreamingQueryException):
        job.catch_up(source.checkpoint)
    assert (
        shop_dimensions.read(model.FACT_RECEIVABLES).count(),
        lake[LATE_PAYMENT].read().count(),
    ) == (2, 0)

    job.catch_up(source.checkpoint)
    run_with_restart_and_duplicates(job, source, TABLES["conta_receber"][2:])
    assert collect_sorted(
        lake[LATE_PAYMENT].read().drop("ano", "mes")
    ) == collect_sorted(LATE_PAYMENT.derive(shop_star, start_date))


def test_duplicate_ledger_rows_are_counted_once(shop, warehouse, inbox_of):
    source = inbox_of("transacoes")
    run_with_restart_and_duplicates(
        ledger.build_category_totals_stream(source.stream, warehouse),
        source,
        TABLES["transacoes"],
    )
    assert collect_sorted(warehouse.read(ledger.CATEGORY_TOTALS)) == [
        (2024, 1, "food", 2, 20),
        (2024, 2, "", 1, 0),
        (2024, 2, "Food ", 1, -4),
        (2024, 2, 'a,"b"', 1, 8),
        (2024, 2, "food", 1, 3),
    ]
