"""Tests that a slice's historical monthly row counts stay current without scanning recent fact rows."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from starmill.functions.dates import to_month_number
from starmill.slices.catalog import FORWARD_VALUE, SLICES
from starmill.slices.refresh import count_rows_before, find_stale_months
from starmill.warehouse.loading import load_table
from tests.support import recorded_scans, get_scanned_row_counts


def test_historical_count_does_not_scan_new_sales_beyond_label_horizon(
    spark, shop, shop_dimensions
):
    load_table(
        FORWARD_VALUE.fact,
        shop.where("item_nota_fiscal", F.col("id") <= 7),
        shop_dimensions,
    )
    assert count_rows_before(FORWARD_VALUE, shop_dimensions, date(2023, 1, 1)) == 1
    assert load_table(FORWARD_VALUE.fact, shop, shop_dimensions).inserted == 3
    with recorded_scans(spark) as scans:
        assert count_rows_before(FORWARD_VALUE, shop_dimensions, date(2023, 1, 1)) == 1
    assert get_scanned_row_counts(scans, "/FatoVendas/") == []


@pytest.mark.parametrize("piece", SLICES, ids=lambda slice_spec: slice_spec.name)
def test_stale_months_before_cutoff_match_filtered_full_result(shop_star, piece):
    all_stale_months = find_stale_months(piece, shop_star, 0)
    for cutoff_date in (date.min, date(2023, 11, 1), date(2024, 1, 15), date.max):
        assert find_stale_months(piece, shop_star, 0, before=cutoff_date) == [
            month for month in all_stale_months if month < to_month_number(cutoff_date)
        ]
