from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starmill.plans.nightly import run_night, stored_totals
from starmill.plans.operations import refresh_lake
from starmill.slices import audit, export, labels, refresh
from starmill.slices.catalog import (
    FORWARD_VALUE,
    LATE_PAYMENT,
    REPURCHASE,
    SLICES,
    Lake,
)
from starmill.sources.operational import Sources
from starmill.warehouse import model
from starmill.warehouse.corrections import merge_changes
from starmill.warehouse.loading import load_star, load_table
from starmill.warehouse.store import TableNotLoadedError
from tests.support import list_data_files, collect_sorted, write_sources


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.mark.parametrize(
    ("days", "flags"), [(89, [0, 0, 0]), (90, [1, 0, 0]), (91, [1, 1, 0])]
)
def test_repurchase_window_includes_last_day_and_excludes_same_day(
    shop_star, days, flags
):
    labelled_df = labels.repurchase_slice(
        shop_star.read(model.FACT_SALES), shop_star.read(model.DIM_CALENDAR), days
    )
    customer_labels_df = (
        labelled_df.where("ClienteKey = 3")
        .select("DateKey", f"Recompra{days}Dias")
        .distinct()
    )
    assert collect_sorted(customer_labels_df) == list(
        zip([20240101, 20240331, 20240630], flags)
    )


@pytest.mark.parametrize(
    ("days", "values"), [(29, []), (30, [(10, 20)]), (61, [(10, 60), (20, 40)])]
)
def test_forward_value_keeps_only_days_with_later_sale_in_window(
    shop_star, days, values
):
    forward_value_df = labels.forward_value_slice(
        shop_star.read(model.FACT_SALES), shop_star.read(model.DIM_CALENDAR), days
    )
    assert (
        collect_sorted(forward_value_df, "ValorDia", f"ValorProximos{days}Dias")
        == values
    )


@pytest.mark.parametrize(("days", "flags"), [(30, [0, 0, 0, 1]), (29, [0, 0, 1, 1])])
def test_late_payment_label_uses_exclusive_threshold_and_is_zero_when_unpaid(
    shop_star, days, flags
):
    labelled_df = labels.build_late_payment_slice(
        shop_star.read(model.FACT_RECEIVABLES).where("RecebimentoID <= 4"), days
    )
    assert collect_sorted(labelled_df, "DiasEmAtraso", f"Atraso{days}Dias") == list(
        zip([None, -5, 30, 31], flags)
    )


@pytest.mark.parametrize("piece", SLICES, ids=lambda slice_spec: slice_spec.name)
def test_slice_for_date_range_matches_filtered_full_slice(shop_star, piece):
    full_df = piece.derive(shop_star)
    assert dict(full_df.dtypes) == piece.schema
    for start_date, end_date in [
        (date(2022, 12, 1), date(2022, 12, 31)),
        (date(2023, 1, 16), date(2024, 2, 1)),
    ]:
        expected_df = full_df.where(F.col(piece.day).between(start_date, end_date))
        assert collect_sorted(
            piece.derive(shop_star, start_date, end_date)
        ) == collect_sorted(expected_df)


def test_csv_export_overwrites_previous_export_and_round_trips(
    spark, shop_star, tmp_path
):
    export.export_csv(shop_star, str(tmp_path), 2025, 10)
    reports = export.export_csv(shop_star, str(tmp_path), 2025, 3)
    assert [(report.rows_found, report.rows_kept) for report in reports] == [
        (12, 11),
        (8, 7),
        (1, 0),
    ]
    for slice_spec in SLICES:
        recent_df = slice_spec.derive(shop_star).where(F.year(slice_spec.day) >= 2023)
        assert collect_sorted(
            export.read_csv_export(spark, str(tmp_path), slice_spec)
        ) == collect_sorted(recent_df)


def test_export_without_recent_rows_still_counts_older_rows(shop_star, tmp_path):
    reports = export.export_csv(shop_star, str(tmp_path), 2040, 1)
    assert [(report.rows_found, report.rows_kept) for report in reports] == [
        (12, 0),
        (8, 0),
        (1, 0),
    ]


def test_cached_historical_row_counts_reflect_incremental_loads(shop, shop_dimensions):
    counts = []
    for max_id in (4, 5, 9, 9):
        load_table(
            FORWARD_VALUE.fact,
            shop.where("item_nota_fiscal", F.col("id") <= max_id),
            shop_dimensions,
        )
        counts.append(
            refresh.count_rows_before(FORWARD_VALUE, shop_dimensions, date(2023, 1, 1))
        )
    assert counts == [0, 1, 1, 1]


def test_export_of_empty_warehouse_raises_before_load_and_reports_zeros_after(
    spark, warehouse, tmp_path
):
    with pytest.raises(TableNotLoadedError):
        export.export_csv(warehouse, str(tmp_path / "csv"), 2025, 3)
    load_star(Sources(spark, write_sources(tmp_path / "sources", {})), warehouse)
    reports = export.export_csv(warehouse, str(tmp_path / "csv"), 2025, 3)
    assert [(report.rows_found, report.rows_kept) for report in reports] == [(0, 0)] * 3


def test_csv_direct_and_sql_publishing_write_identical_rows(spark, shop_star, tmp_path):
    csv_lake, direct_lake, sql_lake = (
        Lake(spark, str(tmp_path / name)) for name in ("by_csv", "direct", "by_sql")
    )
    export.export_csv(shop_star, str(tmp_path / "csv"), 2025, 4)
    for _ in range(2):
        export.upload_csv(str(tmp_path / "csv"), csv_lake)
    export.publish_slices(shop_star, direct_lake, 2025, 4)
    export.publish_precomputed_slices(
        export.build_slices_from_sql(shop_star), sql_lake, 2025, 4
    )

    for slice_spec in SLICES:
        assert (
            collect_sorted(csv_lake[slice_spec].read())
            == collect_sorted(direct_lake[slice_spec].read())
            == collect_sorted(sql_lake[slice_spec].read())
            != []
        )
    for path in Path(sql_lake[REPURCHASE].folder).rglob("*.parquet"):
        sort_keys = [
            (row["ClienteKey"], row["DataVenda"])
            for row in pq.read_table(path).to_pylist()
        ]
        assert sort_keys == sorted(sort_keys)


def test_sql_definitions_are_loaded_from_given_directory(shop_star, tmp_path):
    for slice_spec in SLICES:
        bundled_sql_path = (
            Path(export.__file__).with_name("definitions") / f"{slice_spec.name}.sql"
        )
        (tmp_path / bundled_sql_path.name).write_text(
            bundled_sql_path.read_text().replace(
                "DiasEmAtraso > 30", "DiasEmAtraso < 0"
            )
        )
    late_payment_df = export.build_slices_from_sql(shop_star, str(tmp_path))[
        LATE_PAYMENT
    ]
    assert collect_sorted(
        late_payment_df.where("Atraso30Dias = 1"), "RecebimentoID"
    ) == [(3,)]


def test_upload_drops_invalid_dates_and_partitions_receivables_by_date_key(
    lake, tmp_path
):
    # Synthetic records, some with malformed or missing dates.
    records = {
        REPURCHASE: [
            "1,20240105,2024-01-05,1,0",
            "2,20240105,soon,1,0",
            "3,20240105,,1,0",
        ],
        LATE_PAYMENT: [
            "1,1,4,,,,20240310,,1970-01-01,,1,1,,,0",
            "2,1,5,,,,20241399,,2024-03-10,,1,1,,,0",
        ],
        FORWARD_VALUE: [],
    }
    for slice_spec, lines in records.items():
        (tmp_path / slice_spec.name).write_text(
            "\n".join([",".join(slice_spec.schema), *lines])
        )
    export.upload_csv(str(tmp_path), lake)
    assert collect_sorted(
        lake.folder_report(), "slice_name", "folder", "row_count"
    ) == [
        ("atrasos", "ano=2024/mes=03", 1),
        ("recompra", "ano=2024/mes=01", 1),
    ]


def test_label_balance_prunes_partitions_of_other_years(shop_star, lake):
    export.publish_slices(shop_star, lake, 2025, 3)
    for path in Path(lake.folder).glob("*/ano=2023/*/*.parquet"):
        path.write_bytes(b"overwritten for the test")
    balance_df = audit.compute_monthly_label_balance(lake, [2024]).where(
        "slice_name = 'atrasos'"
    )
    assert collect_sorted(balance_df, "mes", "row_count", "mean_target") == [
        (2, 2, 0.5),
        (3, 1, 0.0),
    ]


def test_refresh_rewrites_only_partitions_affected_by_new_sale(
    shop, shop_dimensions, lake
):
    line_items_df = shop["item_nota_fiscal"].where("id < 50")
    initial_load = load_table(
        model.FACT_SALES,
        shop.swap(item_nota_fiscal=line_items_df.where("id <> 2")),
        shop_dimensions,
    )
    lake[REPURCHASE].replace_months(REPURCHASE.derive(shop_dimensions))
    files_before = list_data_files(lake[REPURCHASE].folder)
    backdated_df = line_items_df.where("id = 2").withColumn("id", F.col("id") + 100)
    load_table(
        model.FACT_SALES, shop.swap(item_nota_fiscal=backdated_df), shop_dimensions
    )

    assert collect_sorted(
        refresh.refresh_repurchase(shop_dimensions, lake, initial_load.run)
    ) == [
        (1, date(2024, 1, 1), 3, 3, 0, 1),
        (1, date(2024, 3, 31), 0, 1, None, 0),
    ]
    rewritten_files = list_data_files(lake[REPURCHASE].folder) - files_before
    assert {str(Path(name).parent) for name in rewritten_files} == {
        "ano=2024/mes=01",
        "ano=2024/mes=03",
    }
    assert collect_sorted(lake[REPURCHASE].read().drop("ano", "mes")) == collect_sorted(
        REPURCHASE.derive(shop_dimensions)
    )


def test_refresh_propagates_merged_payment_to_lake(spark, shop, star_copy, lake):
    export.publish_slices(star_copy, lake, 2025, 3)
    files_before = list_data_files(lake.folder)
    paid_df = (
        shop["conta_receber"]
        .where("id = 4")
        .withColumn("data_recebimento", F.lit(date(2024, 6, 1)))
    )
    merge_changes(model.FACT_RECEIVABLES, shop.swap(conta_receber=paid_df), star_copy)

    refresh_lake(spark, model.FACT_RECEIVABLES, 1, star_copy.folder, lake.folder)
    assert [
        str(Path(name).parent) for name in list_data_files(lake.folder) - files_before
    ] == ["atrasos/ano=2024/mes=03"]
    assert collect_sorted(
        lake[LATE_PAYMENT].read().where("RecebimentoID = 4"), "Atraso30Dias"
    ) == [(1,)]


def test_nightly_run_stops_on_fact_load_failure_and_resumes_on_rerun(
    shop, shop_star, warehouse, lake, tmp_path
):
    def fail_on_receivables(pending_write, _report):
        if pending_write.table is model.FACT_RECEIVABLES:
            raise InterruptedError

    csv_dir = tmp_path / "csv"
    with pytest.raises(InterruptedError):
        run_night(
            shop,
            replace(warehouse, before_commit=fail_on_receivables),
            str(csv_dir),
            lake,
            2025,
            facts_at_once=1,
        )
    empty_tables = collect_sorted(
        stored_totals(warehouse, lake).where("row_count = 0"), "table_name"
    )
    assert empty_tables == [
        ("FatoPagamentos",),
        ("FatoRecebimentos",),
        ("atrasos",),
        ("recompra",),
        ("valor_30dias",),
    ]
    assert not csv_dir.exists()

    nightly_report = run_night(shop, warehouse, str(csv_dir), lake, 2025)
    assert [load.table_name for load in nightly_report.loads if load.inserted] == [
        "FatoRecebimentos",
        "FatoPagamentos",
    ]
    assert all(
        collect_sorted(warehouse.read(fact)) == collect_sorted(shop_star.read(fact))
        for fact in model.FACTS
    )
    assert lake.read_all().count() == 18
