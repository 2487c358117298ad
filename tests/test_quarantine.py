"""Tests that a batch is compared with the quarantine only when their ID ranges can overlap."""

from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from starmill.operators.id_sets import filter_by_ids
from starmill.warehouse import model
from starmill.warehouse.loading import load_table
from tests.support import collect_sorted


@pytest.mark.parametrize(
    ("highest", "is_compared", "rejected"),
    [((7, 9), False, [3, 8]), ((3, 9), True, [3, 8]), ((3, 7), True, [3])],
)
def test_batch_above_max_quarantined_id_skips_comparison(
    shop, shop_dimensions, highest, is_compared, rejected
):
    fact = model.FACT_PAYABLES
    duplicated_sources = shop.swap(
        conta_pagar=shop["conta_pagar"].union(shop["conta_pagar"])
    )
    with patch(
        "starmill.warehouse.store.filter_by_ids", wraps=filter_by_ids
    ) as filter_spy:
        for max_id in highest:
            load_table(
                fact,
                duplicated_sources.where("conta_pagar", F.col("id") <= max_id),
                shop_dimensions,
            )
    assert filter_spy.called == is_compared
    assert collect_sorted(shop_dimensions.quarantine(fact), "id") == sorted(
        zip(rejected * 2)
    )


def test_valid_batch_above_max_quarantined_id_does_not_rewrite_quarantine(
    shop, shop_dimensions
):
    fact = model.FACT_PAYABLES
    load_table(fact, shop.where("conta_pagar", F.col("id") <= 7), shop_dimensions)
    folders_before = shop_dimensions.open(fact).rejected.folders
    assert (
        load_table(
            fact, shop.where("conta_pagar", F.col("id") == 9), shop_dimensions
        ).inserted
        == 1
    )
    assert shop_dimensions.open(fact).rejected.folders == folders_before != {}
