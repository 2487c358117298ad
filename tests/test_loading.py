from dataclasses import replace
from datetime import date
from decimal import Decimal
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from starmill.operators.numbering import number_by_id
from starmill.warehouse import dimensions, model
from starmill.warehouse.calendar import (
    DATE_COLUMNS,
    build_calendar_attributes,
    extend_calendar,
)
from starmill.warehouse.incremental import BatchRejectedError, append
from starmill.warehouse.loading import (
    IncrementalStrategy,
    load_star,
    load_table,
    quarantine_invalid_rows,
)
from starmill.warehouse.store import Warehouse
from tests.odd_shop import HUGE_ID
from tests.support import list_data_files, create_df, collect_sorted


def test_initial_load_accepts_zero_and_negative_ids(shop_star):
    assert collect_sorted(shop_star.keys(model.DIM_CUSTOMER)) == [
        (-5, 1),
        (0, 2),
        (1, 3),
        (2, 4),
        (HUGE_ID, 5),
    ]


def test_margin_uses_unrounded_cost_and_is_null_without_cost(shop_star):
    sales_df = shop_star.read(model.FACT_SALES).where("ItemID IN (-7, 0, 3, 4)")
    assert collect_sorted(sales_df, "ItemID", "ValorCustoTotal", "MargemBruta") == [
        (-7, Decimal("3.13"), Decimal("1.88")),
        (0, None, None),
        (3, Decimal("-3.13"), Decimal("0.13")),
        (4, None, None),
    ]


def test_quarantine_keeps_source_values_and_first_rejection_reason(shop_star):
    assert collect_sorted(
        shop_star.quarantine(model.FACT_SALES),
        "id",
        "id_nota_fiscal",
        "reason",
        "missing_id",
    ) == [
        (50, 30, "product", 999),
        (51, 999, "invoice", 999),
        (52, 30, "customer", 4),
        (53, 31, "customer", None),
        (54, 32, "seller", 2),
        (55, 33, "payment_form", 3),
        (56, 34, "null_value", None),
        (57, 10, "null_value", None),
        (58, 10, "null_value", None),
        (HUGE_ID + 1, None, "product", None),
    ]
    assert collect_sorted(shop_star.quarantine(model.DIM_CUSTOMER)) == [
        (4, "Dupla", "Dupla S.A.", "both_kinds", None)
    ]


def test_quarantine_invalid_rows_matches_load_without_inserting_facts(
    shop, shop_star, shop_dimensions
):
    fact = model.FACT_RECEIVABLES
    assert collect_sorted(
        quarantine_invalid_rows(fact, shop, shop_dimensions)
    ) == collect_sorted(shop_star.quarantine(fact))
    assert shop_dimensions.read(fact).isEmpty()
    assert load_table(fact, shop, shop_dimensions).inserted == 8
    assert collect_sorted(shop_dimensions.quarantine(fact)) == collect_sorted(
        shop_star.quarantine(fact)
    )


def test_load_is_idempotent_for_tables_and_quarantines(shop, shop_star, star_copy):
    assert [report.inserted for report in load_star(shop, star_copy)] == [0] * 13
    for table in model.TABLES:
        assert collect_sorted(star_copy.read(table, audit=True)) == collect_sorted(
            shop_star.read(table, audit=True)
        )
        if table.quarantine:
            assert collect_sorted(star_copy.quarantine(table)) == collect_sorted(
                shop_star.quarantine(table)
            )


@pytest.mark.usefixtures("no_broadcasts")
def test_incremental_loads_match_full_load_and_are_logged(
    shop, shop_star, shop_dimensions
):
    fact = model.FACT_SALES
    for max_id in (-100, 2, 55, HUGE_ID + 1):
        load_table(
            fact, shop.where("item_nota_fiscal", F.col("id") <= max_id), shop_dimensions
        )

    assert collect_sorted(shop_dimensions.read(fact)) == collect_sorted(
        shop_star.read(fact)
    )
    assert collect_sorted(shop_dimensions.quarantine(fact)) == collect_sorted(
        shop_star.quarantine(fact)
    )
    log_df = shop_dimensions.load_log().where(F.col("table_name") == fact.name)
    assert collect_sorted(
        log_df, "run", "last_id", "found", "inserted", "skipped", "max_key"
    ) == [
        (1, 0, 0, 0, 0, 0),
        (2, 0, 4, 4, 0, 4),
        (3, 2, 13, 7, 6, 11),
        (4, 9, 11, 1, 10, 12),
    ]


def test_late_arriving_member_is_skipped_by_watermark_but_loaded_by_default(
    shop, warehouse
):
    table = model.DIM_CUSTOMER
    load_table(table, shop.where("nota_fiscal", F.col("id_cliente") == 2), warehouse)
    load_table(table, shop, warehouse, IncrementalStrategy.ABOVE_WATERMARK)
    assert collect_sorted(warehouse.keys(table)) == [(2, 1), (HUGE_ID, 2)]
    load_table(table, shop, warehouse)
    assert collect_sorted(warehouse.keys(table)) == [
        (-5, 3),
        (0, 4),
        (1, 5),
        (2, 1),
        (HUGE_ID, 2),
    ]


def test_uncommitted_load_is_invisible_and_consumes_no_surrogate_keys(
    shop, shop_star, shop_dimensions
):
    fact = model.FACT_PAYABLES

    def abort_before_commit(staged, _report):
        assert staged.read().count() == 4
        raise InterruptedError

    with pytest.raises(InterruptedError):
        load_table(
            fact, shop, replace(shop_dimensions, before_commit=abort_before_commit)
        )
    assert list_data_files(f"{shop_dimensions.folder}/{fact.name}")
    assert (
        shop_dimensions.read(fact).isEmpty()
        and shop_dimensions.quarantine(fact).isEmpty()
    )

    load_table(fact, shop, shop_dimensions)
    assert collect_sorted(shop_dimensions.read(fact)) == collect_sorted(
        shop_star.read(fact)
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_load_recovers_from_lost_cache_and_shuffle_output(
    spark, shop, shop_star, shop_dimensions
):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()

    def count_cached_blocks() -> int:
        return (
            spark_env.blockManager().master().getStorageStatus()[0].rddBlocks().size()
        )

    def number_after_executor_loss(*args):
        assert count_cached_blocks()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in spark._jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        return number_by_id(*args)

    with patch(
        "starmill.warehouse.incremental.number_by_id", number_after_executor_loss
    ):
        load_table(model.FACT_SALES, shop, shop_dimensions)
    assert collect_sorted(shop_dimensions.read(model.FACT_SALES)) == collect_sorted(
        shop_star.read(model.FACT_SALES)
    )


def test_concurrent_write_to_same_run_fails(shop, warehouse):
    stale_table = warehouse.open(model.DIM_CATEGORY)
    load_table(model.DIM_CATEGORY, shop, warehouse)
    with pytest.raises(FileExistsError):
        append(stale_table, dimensions.categories(shop, warehouse))
    assert warehouse.read(model.DIM_CATEGORY).count() == 3


def test_warehouse_path_with_wildcards_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="wildcard"):
        Warehouse(spark, str(tmp_path / "copy [2]")).exists()


def test_strict_load_rejects_batch_and_reports_violations(shop, shop_dimensions):
    fact = model.FACT_PAYABLES
    with pytest.raises(BatchRejectedError) as exc_info:
        load_table(fact, shop, shop_dimensions, strict=True)
    assert collect_sorted(exc_info.value.violations) == [
        (3, "required", "DataEmissaoKey"),
        (7, "length", "Documento"),
        (8, "required", "ValorOriginal"),
    ]
    assert shop_dimensions.read(fact).isEmpty()

    load_table(
        fact,
        shop.where("conta_pagar", F.col("id").isin(1, 2, 9)),
        shop_dimensions,
        strict=True,
    )
    assert collect_sorted(shop_dimensions.keys(fact)) == [(1, 1), (2, 2), (9, 3)]


def test_calendar_extends_in_both_directions(shop, shop_star, warehouse):
    first_report = extend_calendar(shop, warehouse, ["conta_pagar"])
    second_report = extend_calendar(shop, warehouse)
    full_calendar = collect_sorted(shop_star.read(model.DIM_CALENDAR))
    assert (first_report.inserted, second_report.inserted) == (
        63,
        len(full_calendar) - 63,
    )
    assert collect_sorted(warehouse.read(model.DIM_CALENDAR)) == full_calendar


def test_load_within_covered_date_range_skips_missing_date_check(shop, shop_dimensions):
    with patch(
        "starmill.warehouse.calendar.cached",
        side_effect=AssertionError("The batch was read again."),
    ):
        assert load_table(model.FACT_PAYABLES, shop, shop_dimensions).inserted > 0


@pytest.mark.parametrize("years", [1, 3])
def test_load_between_or_after_covered_date_ranges_adds_missing_dates(
    shop, warehouse, years
):
    def shift_payable_dates(year_offset):
        shifted_columns = {
            name: F.add_months(name, 12 * year_offset)
            for name in DATE_COLUMNS["conta_pagar"]
        }
        return shop.swap(conta_pagar=shop["conta_pagar"].withColumns(shifted_columns))

    for year_offset in (0, 2):
        extend_calendar(shift_payable_dates(year_offset), warehouse, ["conta_pagar"])
    load_table(model.FACT_PAYABLES, shift_payable_dates(years), warehouse)
    date_keys = {
        key
        for row in collect_sorted(
            warehouse.read(model.FACT_PAYABLES), *model.FACT_PAYABLES.date_keys
        )
        for key in row
    }
    assert (
        set()
        < date_keys - {None}
        < {
            key
            for (key,) in collect_sorted(warehouse.read(model.DIM_CALENDAR), "DateKey")
        }
    )


def test_calendar_localizes_day_and_month_names(spark):
    calendar_df = build_calendar_attributes(
        create_df(spark, {"Data": "date"}, [("2024-03-31",)]), "en"
    )
    assert collect_sorted(calendar_df) == [
        (20240331, date(2024, 3, 31), 31, 3, 2024, "March", "Sunday", 1, True)
    ]
