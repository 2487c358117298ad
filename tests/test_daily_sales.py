"""Tests that both sales slices share one aggregation by customer and day."""

from datetime import date
from unittest.mock import patch

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from starmill.slices import export, labels
from starmill.slices.catalog import SLICES, daily_sales
from starmill.warehouse import model
from starmill.warehouse.loading import load_table
from starmill.workspace import MOST_CACHED_BYTES
from tests.support import (
    create_df,
    recorded_scans,
    get_scanned_row_counts,
    settings,
    collect_sorted,
)

pytestmark = pytest.mark.usefixtures("no_broadcasts")

SALES_SCHEMA = {
    "ClienteKey": "bigint",
    "DateKey": "int",
    "ValorVendaReal": "decimal(18,2)",
}
EDGE_CASE_SALES = [
    (None, 20240101, 1),
    (None, 20240102, None),
    (1, 20240101, 2),
    (1, 20240101, 2),
    (1, 20240131, -3),
]
parametrize_labels = pytest.mark.parametrize(
    "label", [labels.repurchase_slice, labels.forward_value_slice]
)


@pytest.mark.parametrize(
    "most_cached", [MOST_CACHED_BYTES, 0], ids=["cached", "staged"]
)
def test_export_scans_sales_once_to_aggregate_and_once_to_label(
    spark, star_copy, tmp_path, most_cached
):
    with patch("starmill.workspace.MOST_CACHED_BYTES", most_cached), recorded_scans(
        spark
    ) as scans:
        export.export_csv(star_copy, str(tmp_path / "csv"), 2025, 10)
    assert get_scanned_row_counts(scans, "/FatoVendas/") == [12, 12]
    for slice_spec in SLICES:
        assert collect_sorted(
            export.read_csv_export(spark, str(tmp_path / "csv"), slice_spec)
        ) == collect_sorted(slice_spec.derive(star_copy))


@parametrize_labels
@pytest.mark.parametrize("rows", [[], EDGE_CASE_SALES], ids=["empty", "odd"])
def test_precomputed_totals_give_same_labels_with_nulls_and_duplicates(
    spark, shop_star, label, rows
):
    sales_df = create_df(spark, SALES_SCHEMA, rows)
    calendar_df = shop_star.read(model.DIM_CALENDAR)
    assert collect_sorted(
        label(sales_df, calendar_df, totals=labels.aggregate_daily_sales(sales_df))
    ) == collect_sorted(label(sales_df, calendar_df))


@parametrize_labels
def test_raises_when_sales_date_is_missing_from_calendar(spark, shop_star, label):
    sales_df = create_df(spark, SALES_SCHEMA, [*EDGE_CASE_SALES, (1, 20990101, 1)])
    with pytest.raises(SparkRuntimeException, match="The calendar has no day"):
        label(
            sales_df,
            shop_star.read(model.DIM_CALENDAR),
            totals=labels.aggregate_daily_sales(sales_df),
        ).collect()


def test_skewed_customer_day_is_spread_across_partitions(spark, shop_star):
    sales_df = spark.range(90_000, numPartitions=32).selectExpr(
        "nullif(id % 3 * id, 0) AS ClienteKey",
        "20240101 AS DateKey",
        "1.00 AS ValorVendaReal",
    )
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "32", "spark.sql.adaptive.enabled": "false"},
    ):
        labelled_df = labels.repurchase_slice(
            sales_df,
            shop_star.read(model.DIM_CALENDAR),
            totals=labels.aggregate_daily_sales(sales_df),
        )
        partition_sizes = [
            size
            for _, size in labelled_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 90_000 and max(partition_sizes) < 10_000


def test_slices_exclude_sales_committed_after_aggregation(shop, shop_dimensions):
    fact = model.FACT_SALES
    start_date = date(2022, 1, 1)
    load_table(fact, shop.where("item_nota_fiscal", F.col("id") <= 5), shop_dimensions)
    expected = {
        slice_spec: collect_sorted(slice_spec.derive(shop_dimensions, start_date))
        for slice_spec in SLICES
        if slice_spec.fact is fact
    }
    with daily_sales(shop_dimensions, start_date) as daily:
        load_table(fact, shop, shop_dimensions)
        assert {
            slice_spec: collect_sorted(
                slice_spec.derive(shop_dimensions, start_date, daily=daily)
            )
            for slice_spec in expected
        } == expected
