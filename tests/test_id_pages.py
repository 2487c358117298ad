"""Tests that a load builds each ID set once and releases it when no longer needed."""

from contextlib import ExitStack
from unittest.mock import patch

import pytest

from starmill.operators.id_sets import IdSet
from starmill.sources.operational import Sources
from starmill.sources.schemas import SOURCE_SCHEMAS
from starmill.streaming.loads import load_batch
from starmill.warehouse import model
from starmill.warehouse.calendar import extend_calendar
from starmill.warehouse.loading import load_table
from starmill.workspace import MOST_CACHED_BYTES
from tests.support import (
    create_df,
    recorded_scans,
    get_scanned_row_counts,
    collect_sorted,
    write_sources,
)

parametrize_storage_modes = pytest.mark.parametrize(
    "most_cached", [MOST_CACHED_BYTES, 0], ids=["cached", "staged"]
)


def get_cached_rdd_ids(spark) -> set[int]:
    return set(spark._jsc.getPersistentRDDs())


@parametrize_storage_modes
@pytest.mark.usefixtures("no_broadcasts")
def test_micro_batch_scans_existing_ids_once(spark, shop, shop_dimensions, most_cached):
    fact = model.FACT_SALES
    cached_before = get_cached_rdd_ids(spark)
    # Every fifth line item has a null invoice ID.
    rows = [(number, 10 if number % 5 else None, 2, 1, 1, 1) for number in range(200)]
    lines_df = create_df(spark, SOURCE_SCHEMAS["item_nota_fiscal"], rows)
    load_batch(
        fact, "item_nota_fiscal", lines_df.where("id % 2 = 0"), shop, shop_dimensions
    )
    with patch("starmill.workspace.MOST_CACHED_BYTES", most_cached), recorded_scans(
        spark
    ) as scans:
        load_batch(
            fact, "item_nota_fiscal", lines_df.union(lines_df), shop, shop_dimensions
        )
    assert len(get_scanned_row_counts(scans, "/FatoVendas/rows/")) == 1
    assert collect_sorted(shop_dimensions.read(fact), "ItemID") == [
        (number,) for number in range(200) if number % 5
    ]
    assert collect_sorted(shop_dimensions.quarantine(fact), "id") == list(
        zip(range(0, 200, 5))
    )
    assert get_cached_rdd_ids(spark) <= cached_before


@parametrize_storage_modes
def test_large_batch_is_scanned_once_each_for_count_key_assignment_and_write(
    spark, warehouse, tmp_path, most_cached
):
    ids = [number for number in range(-10_000, 10_000) if number % 7]
    instalments = [(number, None, 1, 1, "2024-01-01") for number in reversed(ids)]
    sources = Sources(
        spark, write_sources(tmp_path / "sources", {"parcela": instalments})
    )
    extend_calendar(sources, warehouse)
    with patch("starmill.workspace.MOST_CACHED_BYTES", most_cached), recorded_scans(
        spark
    ) as scans:
        load_table(model.DIM_INSTALMENT, sources, warehouse)
    assert get_scanned_row_counts(scans, "/parcela.") == [len(ids)] * 3
    assert collect_sorted(
        warehouse.read(model.DIM_INSTALMENT), "ParcelaKey", "ParcelaID"
    ) == list(enumerate(ids, start=1))


@pytest.mark.parametrize(("step", "is_compact"), [(1, True), (100_003, False)])
def test_only_compact_id_sets_are_cached(spark, step, is_compact):
    df = create_df(
        spark, {"id": "bigint"}, list(zip([None, 0, *range(0, 100 * step, step)]))
    )
    cached_before = get_cached_rdd_ids(spark)
    with ExitStack() as stack:
        id_set = IdSet.of(df, "id", stack)
        assert (id_set.id_count, id_set.row_count, id_set.is_compact) == (
            100,
            102,
            is_compact,
        )
        assert bool(get_cached_rdd_ids(spark) - cached_before) == is_compact
    assert get_cached_rdd_ids(spark) <= cached_before
