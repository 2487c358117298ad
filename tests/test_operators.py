import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from starmill.operators.bounds import Bounds
from starmill.operators.components import connected_components
from starmill.operators.joins import join_back, lookup_join
from starmill.operators.numbering import number_by_id
from starmill.operators.ranking import add_running_totals
from tests.support import get_final_plan, create_df, settings, collect_sorted

# Make Spark treat tens of thousands of rows as a table too large to broadcast.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.mark.parametrize(
    "ids",
    [
        pytest.param([], id="none"),
        pytest.param([2**63 - 1, 0, -(2**63), -1], id="extremes"),
        pytest.param(range(-20_000, 30_000), id="dense"),
        pytest.param([*range(40_000), 2**62], id="outlier"),
        pytest.param(
            random.Random(1).sample(range(-(2**62), 2**62 - 1), 20_000), id="scattered"
        ),
    ],
)
def test_number_by_id_assigns_consecutive_keys_in_id_order(spark, ids):
    df = create_df(spark, {"id": "bigint"}, list(zip(ids))).repartition(5)
    assert collect_sorted(number_by_id(df, "id", "key", after=7)) == list(
        enumerate(sorted(ids), start=8)
    )


def test_number_by_id_balances_partitions_despite_outlier(spark):
    df = spark.range(400_000).union(spark.range(2**62, 2**62 + 1))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = number_by_id(df, "id", "key").where("key > 0")
        partition_sizes = numbered_df.groupBy(F.spark_partition_id()).count().collect()
    assert max(size for _, size in partition_sizes) < 400_000 / 3


def test_bounds_of_all_null_column_match_no_rows(spark):
    df = create_df(spark, {"id": "bigint", "other": "bigint"}, [(3, None), (9, None)])
    id_bounds = Bounds.of(df, "id")
    null_bounds = Bounds.of(df, "other")
    assert (id_bounds, null_bounds) == (Bounds(2, 3, 9), Bounds(0, None, None))
    assert (
        df.where(id_bounds.covers("id")).count(),
        df.where(null_bounds.covers("id")).count(),
    ) == (2, 0)


def test_running_totals_are_correct_across_range_partitions_and_ties(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice([1, 1, 1, 2, 3]), rng.choice([5, 5, 5, -2, 9]), row_id)
        for row_id in range(3000)
    ]
    expected = []
    for _, group in groupby(
        sorted(rows, key=lambda row: (row[0], -row[1], row[2])), key=lambda row: row[0]
    ):
        group_rows = list(group)
        running_totals = list(accumulate(amount for _, amount, _ in group_rows))
        expected += [
            (*row, total, running_totals[-1])
            for row, total in zip(group_rows, running_totals)
        ]

    df = create_df(spark, {"team": "int", "amount": "int", "id": "int"}, rows)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_df = add_running_totals(
            df, [F.desc("amount"), "id"], {"earned": F.col("amount")}, ["team"]
        )
        assert collect_sorted(result_df) == sorted(expected)


def test_join_group_results_is_null_safe_but_lookup_join_is_not(spark):
    df = create_df(spark, {"key": "bigint"}, [(-1,), (0,), (None,)])
    lookup_df = create_df(
        spark, {"key": "bigint", "name": "string"}, [(-1, "minus"), (None, "null")]
    )
    assert collect_sorted(lookup_join(df, "key", lookup_df, "key")) == [
        (None, None),
        (-1, "minus"),
        (0, None),
    ]
    assert collect_sorted(join_back(df, lookup_df, ["key"])) == [
        (None, "null"),
        (-1, "minus"),
    ]


@pytest.mark.parametrize(
    ("join", "is_split"),
    [
        pytest.param(
            lambda df, counts_df: df.join(counts_df, "key"), False, id="plain"
        ),
        pytest.param(
            lambda df, counts_df: lookup_join(df, "key", counts_df, "key"),
            True,
            id="lookup",
        ),
        pytest.param(
            lambda df, counts_df: join_back(df, counts_df, ["key"]),
            True,
            id="join_back",
        ),
    ],
)
def test_skewed_partition_is_split_between_aggregations_on_join_key(
    spark, join, is_split
):
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 999) AS key", "xxhash64(id) AS load"
    )
    with settings(spark, LARGE_TABLE_CONF):
        joined_df = join(df, df.groupBy("key").count())
        plan = get_final_plan(
            joined_df.groupBy("key").agg(F.max("load"), F.max("count"))
        )
    assert ("skew=true" in plan) == is_split


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salting_distributes_identical_rows_and_preserves_results(spark, how):
    # Key 6 covers a third of the rows and has two matches, another third are null, and odd keys have no match.
    key_sql = "CASE id % 3 WHEN 0 THEN 6 WHEN 1 THEN id END"
    df = spark.range(90_000, numPartitions=32).selectExpr(f"int({key_sql}) AS key")
    lookup_df = (
        spark.range(0, 90_000, 2)
        .union(spark.range(6, 7))
        .selectExpr("id", "-id AS value")
    )
    with settings(spark, {**LARGE_TABLE_CONF, "spark.sql.adaptive.enabled": "false"}):
        salted_df = lookup_join(df, "key", lookup_df, "id", how, sample_from=df)
        assert collect_sorted(salted_df) == collect_sorted(
            df.join(lookup_df, F.expr("key = id"), how).drop("id")
        )
        assert (
            max(
                size
                for _, size in salted_df.groupBy(F.spark_partition_id())
                .count()
                .collect()
            )
            < 10_000
        )


def test_composite_join_keys_are_salted(spark):
    df = spark.range(90_000, numPartitions=32).selectExpr(
        "nullif(id % 3 * id, 0) AS number", "'same' AS word"
    )
    with settings(spark, {**LARGE_TABLE_CONF, "spark.sql.adaptive.enabled": "false"}):
        joined_df = join_back(df, df.distinct(), ["number", "word"], sample_from=df)
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 90_000 and max(partition_sizes) < 10_000


def test_join_with_small_table_skips_sampling(spark):
    failing_df = spark.range(100_000).selectExpr("bigint(raise_error('sampled')) AS id")
    assert (
        lookup_join(
            spark.range(5), "id", spark.range(3), "id", "inner", sample_from=failing_df
        ).count()
        == 3
    )


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(-300, 300), 600)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(4000, 4500)),
        (9000, 9000),
    ]
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(220)
    ]
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))

    result_df = connected_components(
        create_df(spark, {"a": "bigint", "b": "bigint"}, edges), "a", "b"
    )
    assert collect_sorted(result_df) == sorted(
        (node, min(nodes)) for node, nodes in components.items() if node != min(nodes)
    )
