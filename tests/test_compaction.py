"""Tests that compaction counts existing rows in the same pass that rewrites them."""

import pytest

from starmill.warehouse import model
from starmill.warehouse.corrections import Layout, compact
from starmill.warehouse.incremental import overwrite
from tests.support import recorded_scans, get_scanned_row_counts, collect_sorted


def test_scans_existing_fact_loads_once(spark, star_copy):
    original_files = star_copy.open(model.FACT_SALES).rows
    with recorded_scans(spark) as scans:
        before, after = compact(model.FACT_SALES, star_copy)
    assert [
        get_scanned_row_counts(scans, folder) for folder in original_files.folders
    ] == [[12]]
    assert (before, after) == (
        Layout.of(original_files),
        Layout.of(star_copy.open(model.FACT_SALES).rows),
    )


@pytest.mark.parametrize(
    "table", [model.DIM_INVOICE, model.FACT_PAYABLES], ids=lambda table: table.name
)
@pytest.mark.parametrize("copies", [0, 2])
def test_row_counts_are_exact_for_empty_loads_and_duplicates(
    spark, shop_star, warehouse, table, copies
):
    df = shop_star.read(table).crossJoin(spark.range(copies)).drop("id")
    overwrite(warehouse.open(table), df)
    assert [layout.row_count for layout in compact(table, warehouse)] == [
        df.count()
    ] * 2
    assert collect_sorted(warehouse.read(table)) == collect_sorted(df)


def test_unloaded_table_returns_empty_layouts(warehouse):
    assert compact(model.FACT_SALES, warehouse) == (Layout(0, 0, 0), Layout(0, 0, 0))
