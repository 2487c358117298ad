from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from starmill.warehouse import backup, corrections, model
from starmill.warehouse.loading import load_star, load_table, load_tables
from starmill.warehouse.store import FileSet, TableNotLoadedError
from tests.support import list_data_files, collect_sorted

pytestmark = pytest.mark.usefixtures("no_broadcasts")

BACKUP_DAY = date(2025, 12, 28)


def test_retry_loads_quarantined_rows_below_watermark(shop, shop_star, warehouse):
    fact = model.FACT_SALES
    load_star(shop.where("nota_fiscal", F.col("id") != 25), warehouse, [fact])
    assert collect_sorted(
        warehouse.quarantine(fact).where("id = 9"), "reason", "missing_id"
    ) == [("invoice", 25)]

    assert corrections.retry_quarantine(fact, shop, warehouse).inserted == 1
    assert collect_sorted(warehouse.keys(fact).where("ItemID = 9")) == [(9, 12)]
    assert collect_sorted(warehouse.quarantine(fact)) == collect_sorted(
        shop_star.quarantine(fact)
    )
    assert corrections.retry_quarantine(fact, shop, warehouse).inserted == 0


def test_merge_preserves_keys_and_rewrites_only_affected_files(
    shop, shop_star, shop_dimensions
):
    fact = model.FACT_RECEIVABLES
    unpaid_df = shop["conta_receber"].withColumn(
        "data_recebimento", F.expr("if(id = 5, NULL, data_recebimento)")
    )
    load_table(
        fact, shop.swap(conta_receber=unpaid_df.where("id <= 3")), shop_dimensions
    )
    load_table(
        fact, shop.swap(conta_receber=unpaid_df.where("id <= 6")), shop_dimensions
    )
    snapshot_df = shop_dimensions.read(fact)
    locations_before = set(
        collect_sorted(snapshot_df, "RecebimentoID", "input_file_name()")
    )

    report = corrections.merge_changes(fact, shop, shop_dimensions)
    assert (report.inserted, report.updated, report.unchanged, report.skipped) == (
        2,
        1,
        5,
        5,
    )
    assert collect_sorted(shop_dimensions.read(fact)) == collect_sorted(
        shop_star.read(fact)
    )
    changed_df = corrections.with_merge_action(fact, shop_dimensions).where(
        "merge_action <> 'unchanged'"
    )
    assert collect_sorted(changed_df, "RecebimentoID", "merge_action") == [
        (5, "updated"),
        (7, "inserted"),
        (8, "inserted"),
    ]
    locations_after = collect_sorted(
        shop_dimensions.read(fact), "RecebimentoID", "input_file_name()"
    )
    assert [
        receivable_id
        for receivable_id, _ in locations_before.difference(locations_after)
    ] == [5]
    assert collect_sorted(snapshot_df.where("RecebimentoID = 5"), "DiasEmAtraso") == [
        (None,)
    ]

    rerun_report = corrections.merge_changes(fact, shop, shop_dimensions)
    assert (rerun_report.inserted, rerun_report.updated, rerun_report.unchanged) == (
        0,
        0,
        8,
    )


def test_folder_is_dropped_once_its_last_file_is_rewritten(spark, tmp_path):
    def update_name(file_set, row_id):
        ids_df = spark.range(row_id, row_id + 1)
        return file_set.replacing(
            ids_df, ids_df.selectExpr("id", "'new' AS name"), F.lit(True)
        )

    two_partition_df = spark.range(4, numPartitions=2).selectExpr("id", "'old' AS name")
    original = FileSet(spark, str(tmp_path), {"id": "bigint", "name": "string"}).plus(
        two_partition_df
    )
    (folder,), updated_once = original.folders, update_name(original, 0)
    updated_twice = update_name(updated_once, 3)
    assert (
        collect_sorted(updated_once.read())
        == [(0, "new"), (1, "old"), (2, "old"), (3, "old")]
        and len(updated_once.folders[folder]) == 1
    )
    assert (
        collect_sorted(updated_twice.read())
        == [(0, "new"), (1, "old"), (2, "old"), (3, "new")]
        and folder not in updated_twice.folders
    )


def test_merge_keeps_existing_row_when_source_becomes_invalid(
    shop, shop_star, star_copy
):
    fact = model.FACT_PAYABLES
    invalid_df = shop["conta_pagar"].withColumn("emissao", F.lit(None).cast("date"))
    assert (
        corrections.merge_changes(
            fact, shop.swap(conta_pagar=invalid_df), star_copy
        ).skipped
        == 6
    )
    assert collect_sorted(star_copy.read(fact)) == collect_sorted(shop_star.read(fact))
    assert collect_sorted(star_copy.quarantine(fact), "id") == [(3,), (8,)]


def test_backfills_product_keys_from_late_arriving_dimensions(
    shop, shop_star, warehouse
):
    load_table(model.DIM_PRODUCT, shop, warehouse)
    load_tables([model.DIM_CATEGORY, model.DIM_SUPPLIER], shop, warehouse)

    repaired_df = corrections.backfill_product_keys(shop, warehouse)
    flags = collect_sorted(
        repaired_df, "ProdutoID", "category_repaired", "supplier_repaired"
    )
    assert flags == [
        (-1, True, True),
        (2, False, True),
        (3, False, False),
        (40, True, True),
    ]
    assert collect_sorted(warehouse.read(model.DIM_PRODUCT)) == collect_sorted(
        shop_star.read(model.DIM_PRODUCT)
    )
    assert (
        corrections.backfill_product_keys(shop, warehouse)
        .where("category_repaired OR supplier_repaired")
        .isEmpty()
    )


def test_finds_dimension_members_missed_by_watermark(shop):
    previous_sources = shop.where("nota_fiscal", F.col("id") == 10).where(
        "produto", F.lit(False)
    )
    assert collect_sorted(
        corrections.find_members_missed_by_watermark(previous_sources, shop)
    ) == [
        ("DimCliente", -5, 1, 1),
        ("DimCliente", 0, 1, 1),
        ("DimVendedor", 1, 7, 2),
        ("DimVendedor", 6, 7, 1),
    ]


def test_compaction_changes_only_file_layout(shop, shop_dimensions):
    fact = model.FACT_PAYABLES
    for max_id in (3, 8, 9):
        load_table(
            fact, shop.where("conta_pagar", F.col("id") <= max_id), shop_dimensions
        )
    before = shop_dimensions.open(fact)

    layouts = corrections.compact(fact, shop_dimensions)
    assert [(layout.loads, layout.row_count) for layout in layouts] == [(3, 4), (1, 4)]
    after = shop_dimensions.open(fact)
    assert (
        len(before.rows.folders),
        len(after.rows.folders),
        len(after.rejected.folders),
    ) == (3, 1, 1)
    assert {path.rpartition("/")[2] for path in after.rows.unused_folders()} == set(
        before.rows.folders
    )
    assert (after.max_id, after.max_key) == (before.max_id, before.max_key)
    assert collect_sorted(after.read(audit=True)) == collect_sorted(
        before.read(audit=True)
    )
    assert collect_sorted(after.rejected.read()) == collect_sorted(
        before.rejected.read()
    )


def test_restore_recovers_backup_state_and_supports_incremental_loads(
    shop, shop_star, shop_dimensions, warehouse, tmp_path
):
    fact = model.FACT_PAYABLES
    live_warehouse = shop_dimensions
    load_table(fact, shop.where("conta_pagar", F.col("id") <= 7), live_warehouse)
    backup_dir = backup.back_up(live_warehouse, str(tmp_path / "backups"), BACKUP_DAY)
    backup_files = list_data_files(backup_dir)
    load_table(fact, shop, live_warehouse)

    assert backup_dir.endswith("/2025-12-28")
    assert (
        list_data_files(
            backup.back_up(live_warehouse, str(tmp_path / "backups"), BACKUP_DAY)
        )
        == backup_files
    )
    assert not backup.restore(backup_dir, live_warehouse)
    assert live_warehouse.read(fact).count() == 4
    assert backup.restore(backup_dir, warehouse)
    assert warehouse.read(fact).count() == 3

    load_table(fact, shop, warehouse)
    assert collect_sorted(warehouse.read(fact)) == collect_sorted(shop_star.read(fact))
    assert collect_sorted(warehouse.quarantine(fact)) == collect_sorted(
        shop_star.quarantine(fact)
    )


def test_interrupted_restore_is_unreadable_until_retried(
    shop_star, warehouse, tmp_path
):
    def fail_on_sales_commit(stored_table, _report):
        if stored_table.table is model.FACT_SALES:
            raise InterruptedError

    backup_dir = backup.back_up(shop_star, str(tmp_path / "backups"), BACKUP_DAY)
    with pytest.raises(InterruptedError):
        backup.restore(
            backup_dir, replace(warehouse, before_commit=fail_on_sales_commit)
        )
    with pytest.raises(TableNotLoadedError, match="restore"):
        warehouse.read(model.DIM_CUSTOMER)

    assert backup.restore(backup_dir, warehouse) and not backup.restore(
        backup_dir, warehouse
    )
    for table in (model.DIM_CUSTOMER, *model.FACTS):
        assert collect_sorted(warehouse.read(table, audit=True)) == collect_sorted(
            shop_star.read(table, audit=True)
        )


def test_restore_rejects_directory_without_complete_backup(shop_star, warehouse):
    with pytest.raises(FileNotFoundError):
        backup.restore(shop_star.folder, warehouse)
    assert not warehouse.exists()
