"""Tests for physical plan properties that keep queries efficient on large tables."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from starmill.functions.dates import to_month_number
from starmill.models.features import build_payment_history
from starmill.reports import sales as sales_reports
from starmill.slices.catalog import FORWARD_VALUE, LATE_PAYMENT, REPURCHASE
from starmill.slices.labels import compute_targets_by_horizon
from starmill.warehouse import facts, model
from starmill.warehouse.incremental import filter_new_candidates
from starmill.warehouse.marts import SourceMart, WarehouseMart
from tests.support import get_scanned_months

pytestmark = pytest.mark.usefixtures("no_broadcasts")


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_scan_details(df, table: str) -> str:
    """Return the pushed filters and read schema for a table, which must be scanned exactly once."""
    (scan,) = re.findall(
        rf"FileScan .*/{table}[./].*(PushedFilters: .*)", get_executed_plan(df)
    )
    return scan


def test_incremental_batch_pushes_id_ranges_down_to_line_and_invoice_scans(
    shop, shop_star
):
    candidates_df = facts.sales(
        shop.where("item_nota_fiscal", F.col("id").between(4, 6)), shop_star
    )
    assert "GreaterThanOrEqual(id,4)" in get_scan_details(
        candidates_df, "item_nota_fiscal"
    )
    assert "GreaterThanOrEqual(id,20), LessThanOrEqual(id,22)" in get_scan_details(
        candidates_df, "nota_fiscal"
    )
    assert "GreaterThanOrEqual(NotaFiscalID,20)" in get_scan_details(
        candidates_df, "DimNotaFiscal"
    )


def test_batch_above_watermark_skips_target_table_scan(spark, shop_star):
    batch_df = spark.range(100, 110)
    new_df = filter_new_candidates(
        shop_star.open(model.DIM_INSTALMENT),
        batch_df.toDF("ParcelaID"),
        origin=batch_df,
    )
    assert "FileScan" not in get_executed_plan(new_df) and new_df.count() == 10


def test_payables_load_prunes_description_column(shop, shop_star):
    assert "descricao" not in get_scan_details(
        facts.payables(shop, shop_star), "conta_pagar"
    )


def test_slice_date_filter_is_pushed_down_below_window(shop_star):
    scan = get_scan_details(
        FORWARD_VALUE.derive(shop_star, date(2024, 1, 1), date(2024, 1, 31)),
        "FatoVendas",
    )
    assert (
        "GreaterThanOrEqual(DateKey,20240101), LessThanOrEqual(DateKey,20240301)"
        in scan
    )
    assert scan.endswith(
        "struct<DateKey:int,ClienteKey:bigint,ValorVendaReal:decimal(18,2)>"
    )


def test_slice_prunes_partitions_outside_requested_months_and_horizons(shop_star):
    assert get_scanned_months(REPURCHASE.derive(shop_star), "FatoVendas") == [
        202212,
        202301,
        202302,
        202401,
        202403,
        202406,
        202510,
        202512,
    ]
    months = [
        to_month_number(date(2000, 1, 1)),
        to_month_number(date(2024, 1, 1)),
        to_month_number(date(2025, 12, 1)),
    ]
    assert get_scanned_months(
        REPURCHASE.derive_months(shop_star, months), "FatoVendas"
    ) == [202401, 202403, 202512]
    assert get_scanned_months(
        REPURCHASE.derive(shop_star, date(2025, 1, 1)), "FatoVendas"
    ) == [202510, 202512]
    assert (
        len(get_scanned_months(LATE_PAYMENT.derive(shop_star), "FatoRecebimentos")) > 3
    )
    march_df = LATE_PAYMENT.derive_months(
        shop_star, [to_month_number(date(2024, 3, 1))]
    )
    assert get_scanned_months(march_df, "FatoRecebimentos") == [202403]


def test_large_joins_are_planned_once(shop):
    assert get_scan_details(
        sales_reports.compute_margin_rollup(SourceMart(shop)), "item_nota_fiscal"
    )
    assert "conta_receber" not in get_executed_plan(
        build_payment_history(SourceMart(shop))
    )


def test_hot_keys_are_sampled_once_per_table(spark, shop):
    SourceMart(shop).sales("ClienteID")
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "second plan")
    SourceMart(shop).sales("ProdutoID")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert get_job_ids("second plan") == []


def test_report_joins_only_required_dimensions(shop_star):
    assert set(
        re.findall(
            r"/(Dim\w+)/",
            get_executed_plan(WarehouseMart(shop_star).sales("ClienteID")),
        )
    ) == {"DimCliente"}


def test_all_horizons_share_one_window(shop):
    assert (
        get_executed_plan(
            compute_targets_by_horizon(SourceMart(shop).sales("ClienteID"), [7, 30, 90])
        ).count("Window [")
        == 1
    )


def test_top_products_applies_partial_limit_before_shuffle(shop):
    assert re.search(
        r"WindowGroupLimit .*, 10, Partial",
        get_executed_plan(sales_reports.get_top_products(SourceMart(shop), 10)),
    )
