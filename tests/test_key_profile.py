"""Tests that a fact load profiles the join keys of its batch in a single pass."""

import pytest
from pyspark.sql import functions as F

from starmill.operators.bounds import Bounds, KeyProfile
from starmill.operators.joins import lookup_join
from starmill.operators.skew import hot_values, id_hash_sql
from starmill.warehouse import model
from starmill.warehouse.loading import LOAD_SPECS, load_table
from tests.support import (
    create_df,
    recorded_scans,
    get_scanned_row_counts,
    settings,
    collect_sorted,
)


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize(
    ("fact", "inputs"),
    [
        (model.FACT_SALES, ["/item_nota_fiscal."]),
        (model.FACT_RECEIVABLES, ["id_parcela#", "/DimParcela/"]),
    ],
    ids=["sales", "receivables"],
)
def test_batch_is_scanned_once_for_planning_and_once_for_joins(
    spark, shop, shop_star, shop_dimensions, fact, inputs
):
    with recorded_scans(spark) as scans:
        load_table(
            fact,
            shop.where(LOAD_SPECS[fact].source, F.col("id") > -99),
            shop_dimensions,
        )
    assert [len(get_scanned_row_counts(scans, table)) for table in inputs] == [2] * len(
        inputs
    )
    assert collect_sorted(shop_dimensions.read(fact)) == collect_sorted(
        shop_star.read(fact)
    )
    assert collect_sorted(shop_dimensions.quarantine(fact)) == collect_sorted(
        shop_star.quarantine(fact)
    )


@pytest.mark.parametrize(
    "ids", [[], [None, None], [0], [7, None, -(2**63), 7, 2**63 - 1]], ids=str
)
def test_bounds_are_exact_for_empty_null_and_duplicate_ids(spark, ids):
    df = create_df(spark, {"key": "bigint", "id": "bigint"}, [(key, 1) for key in ids])
    profile = KeyProfile(df, "key", ["id"])
    assert profile.bounds() == Bounds.of(df, "key")
    assert (
        profile.hot_keys(id_hash_sql("key"))
        == profile.hot_keys(id_hash_sql("id"))
        == []
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_hot_keys_are_detected_per_column_and_salted(spark):
    df = spark.range(90_000, numPartitions=32).selectExpr(
        "CASE id % 3 WHEN 0 THEN 6 WHEN 1 THEN id END AS invoice",
        "int(if(id % 5 = 0, -1, id)) AS product",
    )
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "32", "spark.sql.adaptive.enabled": "false"},
    ):
        profile = KeyProfile(df, "invoice", ["product"])
        assert profile.bounds() == Bounds(60_000, 1, 89_998)
        for key_hash, expected_count in (
            (id_hash_sql("invoice"), 2),
            (id_hash_sql("product"), 1),
        ):
            assert sorted(profile.hot_keys(key_hash)) == hot_values(df, key_hash)
            assert len(profile.hot_keys(key_hash)) == expected_count
        lookup_df = spark.range(90_000).selectExpr("id", "-id AS value")
        joined_df = lookup_join(
            df, "invoice", lookup_df, "id", hot_keys=profile.hot_keys
        )
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 90_000 and max(partition_sizes) < 10_000


def test_join_with_small_table_skips_profiling(spark):
    failing_profile = KeyProfile(
        spark.range(100).selectExpr("bigint(raise_error('read')) AS id"), "id"
    )
    assert (
        lookup_join(
            spark.range(5),
            "id",
            spark.range(3),
            "id",
            "inner",
            hot_keys=failing_profile.hot_keys,
        ).count()
        == 3
    )
