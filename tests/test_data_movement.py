"""Tests that loads avoid unnecessary shuffles and keep their output small."""

from datetime import date
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from starmill.expected import load_expected_sql
from starmill.operators.id_sets import filter_by_ids, deduplicate_by_id
from starmill.operators.numbering import number_by_id
from starmill.reports.queries import sales_margin_rollup
from starmill.sources.lake import MonthlyDataset
from starmill.sources.operational import Sources
from starmill.streaming import loads, matching
from starmill.warehouse import backup, facts, model
from starmill.warehouse.incremental import append
from starmill.warehouse.store import FileSet, Warehouse
from tests.odd_shop import TABLES
from tests.support import (
    assert_matches_duckdb,
    create_df,
    settings,
    collect_sorted,
    write_parquet_file,
    write_sources,
)

ID_SCHEMA = {"id": "bigint"}
DENSE_IDS = [
    -(2**63),
    *(number for number in range(-1500, 1500) if number % 7),
    2**63 - 1,
]
SPARSE_IDS = [number * 100_003 for number in range(-50, 50)]
AQE_DISABLED_CONF = {"spark.sql.adaptive.enabled": "false"}


def get_child_nodes(node) -> list:
    children = node.children()
    return [children.apply(index) for index in range(children.size())]


def count_shuffles(df, table: str) -> int:
    """Return the maximum number of shuffles between a scan of the table and the root of the plan."""

    def get_shuffle_depths(node) -> list[int]:
        if node.nodeName().startswith("Scan parquet"):
            return (
                [0]
                if f"/{table}" in node.relation().location().rootPaths().mkString()
                else []
            )
        is_shuffle = node.nodeName() == "Exchange"
        return [
            depth + is_shuffle
            for child in get_child_nodes(node)
            for depth in get_shuffle_depths(child)
        ]

    with settings(df.sparkSession, AQE_DISABLED_CONF):
        return max(
            get_shuffle_depths(df.select("*")._jdf.queryExecution().executedPlan())
        )


def create_candidates_df(spark, directory, ids):
    write_parquet_file(directory / "offered.parquet", ID_SCHEMA, list(zip(ids)))
    return spark.read.parquet(str(directory / "offered.parquet"))


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize(
    ("listed", "pages", "shuffles"),
    [(DENSE_IDS, 999, 0), (DENSE_IDS, 2, 1), (SPARSE_IDS, 999, 1)],
)
def test_filter_avoids_shuffle_only_for_compact_id_set(
    spark, tmp_path, listed, pages, shuffles
):
    ids = [None, -(2**63), *range(-2100, 2100), 2099, 100_003, 2**63 - 1]
    df = create_candidates_df(spark, tmp_path, ids)
    lookup_df = create_df(spark, ID_SCHEMA, list(zip([None, *listed, *listed[:5]])))
    with patch("starmill.operators.id_sets.MOST_BROADCAST_PAGES", pages):
        matched_df, unmatched_df = (
            filter_by_ids(df, "id", lookup_df, "id", how) for how in ("semi", "anti")
        )
    assert collect_sorted(matched_df) == [
        (number,) for number in ids if number in listed
    ]
    assert collect_sorted(unmatched_df) == [
        (number,) for number in ids if number not in listed
    ]
    assert count_shuffles(unmatched_df, "offered") == shuffles


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize(("again", "shuffles"), [([], 0), ([-1], 1), ([None, None], 1)])
def test_deduplication_shuffles_only_when_duplicates_exist(
    spark, tmp_path, again, shuffles
):
    df = create_candidates_df(spark, tmp_path, DENSE_IDS + again)
    deduped_df = deduplicate_by_id(df, "id")
    assert (
        collect_sorted(deduped_df) == collect_sorted(df.distinct())
        and count_shuffles(deduped_df, "offered") == shuffles
    )


def test_replayed_batch_skips_join_for_already_loaded_lines(shop, star_copy):
    with patch(
        "starmill.warehouse.facts._invoices_of", wraps=facts._invoices_of
    ) as invoices_spy:
        report = loads.load_batch(
            model.FACT_SALES,
            "item_nota_fiscal",
            shop["item_nota_fiscal"],
            shop,
            star_copy,
        )
    assert report.inserted == 0
    assert collect_sorted(invoices_spy.call_args.args[0], "id") == collect_sorted(
        star_copy.quarantine(model.FACT_SALES), "id"
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_invoices_are_shuffled_once_per_join_key(shop, shop_star):
    assert count_shuffles(facts.sales(shop, shop_star), "nota_fiscal") == 4
    assert count_shuffles(facts.sales(shop, shop_star), "DimNotaFiscal") == 1


@pytest.mark.usefixtures("no_broadcasts")
def test_pending_lines_are_shuffled_only_for_header_join(spark, warehouse, tmp_path):
    tables = {
        "item_nota_fiscal": [
            (number, number // 4, 1, 1, 1, 1) for number in range(200)
        ],
        "nota_fiscal": [
            (number, "", 4, "2024-01-01", -number, 7, 1) for number in range(40)
        ],
    }
    sources = Sources(spark, write_sources(tmp_path / "sources", tables))
    shuffle_counts = []
    lines_df = sources["item_nota_fiscal"]
    headers_df = sources["nota_fiscal"]

    def count_shuffles_and_append(stored_table, candidates_df):
        if stored_table.rejected.folders:
            shuffle_counts.append(count_shuffles(candidates_df, "quarantine"))
        return append(stored_table, candidates_df)

    with patch("starmill.streaming.matching.append", count_shuffles_and_append):
        for batch_dfs in (
            (lines_df, headers_df.limit(0)),
            (lines_df.limit(0), headers_df),
        ):
            job = matching.build_matching_stream(*batch_dfs, warehouse)
            job.apply_batch(job.rows)
    matched = [(number, "matched", -(number // 4)) for number in range(160)]
    pending = [(number, "waiting", None) for number in range(160, 200)]
    assert (
        collect_sorted(
            matching.get_line_match_statuses(warehouse),
            "ItemID",
            "outcome",
            "ClienteID",
        )
        == matched + pending
    )
    assert shuffle_counts == [1]


def test_numbering_dense_ids_preserves_row_order(spark, tmp_path):
    ids = [
        -(2**63),
        *(number for number in range(-15_000, 15_000) if number % 7),
        2**63 - 1,
    ]
    df = create_candidates_df(spark, tmp_path, ids[::-1]).withColumn(
        "load", F.xxhash64("id")
    )
    numbered_df = number_by_id(df, "id", "key", after=7)
    assert collect_sorted(numbered_df, "key", "id") == list(enumerate(ids, start=8))
    assert [row.id for row in numbered_df.collect()] == ids[::-1]


def test_keys_are_consecutive_across_id_pages(spark):
    df = spark.range(400_000).selectExpr(
        "id AS place", "id div 20 * 4096 + id % 20 * 50 - 40960000 AS id"
    )
    assert number_by_id(df, "id", "key").where("key = place + 1").count() == 400_000


def test_duplicate_ids_get_unique_keys(spark):
    df = spark.range(20_000).selectExpr("id div 2 AS id", "id AS load")
    assert collect_sorted(number_by_id(df, "id", "key"), "key") == list(
        zip(range(1, 20_001))
    )


def test_invoices_keep_customer_id_only_when_key_lookup_fails(shop, shop_star):
    invoices_df = facts._invoices_of(
        shop["item_nota_fiscal"], shop, shop_star, id_cliente=model.DIM_CUSTOMER
    )
    unmatched_df = shop["nota_fiscal"].join(
        shop_star.keys(model.DIM_CUSTOMER), F.expr("id_cliente = ClienteID"), "anti"
    )
    actual, expected = (
        collect_sorted(df.where("id_cliente IS NOT NULL"), "id", "id_cliente")
        for df in (invoices_df, unmatched_df)
    )
    assert actual and actual == expected


def test_date_partitioned_files_use_under_one_byte_per_id(spark, tmp_path):
    file_set = FileSet(
        spark,
        str(tmp_path),
        {**ID_SCHEMA, "day": "int"},
        dated_by="day",
        sorted_by=["id"],
    )
    written_files = file_set.plus(
        spark.range(50_000).selectExpr("id * 3 AS id", "20240101 AS day")
    )
    assert collect_sorted(written_files.read(), "id") == list(zip(range(0, 150_000, 3)))
    assert sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 50_000


def test_backup_does_not_shuffle(spark, shop_star, tmp_path):
    with patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as write_spy:
        backup_warehouse = Warehouse(
            spark, backup.back_up(shop_star, str(tmp_path), date(2025, 12, 28))
        )
    assert {
        count_shuffles(call.args[0]._df, "load=") for call in write_spy.call_args_list
    } == {0}
    assert collect_sorted(
        backup_warehouse.read(model.FACT_SALES, audit=True)
    ) == collect_sorted(shop_star.read(model.FACT_SALES, audit=True))


def test_join_to_small_product_table_does_not_shuffle_lines(spark, shop, shop_star):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        assert count_shuffles(facts.sales(shop, shop_star), "item_nota_fiscal") == 1


def test_rollup_avoids_per_invoice_aggregation(spark, tmp_path):
    def get_max_group_count(node) -> int:
        group_count = (
            node.longMetric("numOutputRows").value()
            if node.nodeName() == "HashAggregate"
            else 0
        )
        return max([group_count, *map(get_max_group_count, get_child_nodes(node))])

    invoices = [
        (number, "", 3, f"2024-0{1 + number % 2}-01", 1, 7, 1)
        for number in range(-1000, 1000)
    ]
    lines = [
        (number, number // 3, (-1, -1, 2, 40)[number % 4], 1, 1, number % 9)
        for number in range(-3000, 3000)
    ]
    source_dir = write_sources(
        tmp_path, {**TABLES, "nota_fiscal": invoices, "item_nota_fiscal": lines}
    )
    with settings(spark, {**AQE_DISABLED_CONF, "spark.sql.shuffle.partitions": "1"}):
        rollup_df = sales_margin_rollup(spark, source_dir)
        assert_matches_duckdb(
            rollup_df,
            source_dir,
            load_expected_sql("starmill.reports", "sales_margin_rollup"),
        )
    assert (
        0
        < get_max_group_count(rollup_df._jdf.queryExecution().executedPlan())
        < len(invoices) / 4
    )


def test_lake_partitions_use_zstd_compression(spark, tmp_path):
    lake = MonthlyDataset(
        spark, str(tmp_path / "lake"), {**ID_SCHEMA, "day": "date"}, "day"
    )
    lake.replace_months(spark.range(100).selectExpr("id", "DATE '2024-03-01' AS day"))
    (file,) = tmp_path.rglob("*.parquet")
    metadata = pq.read_metadata(file)
    assert (metadata.num_rows, metadata.row_group(0).column(0).compression) == (
        100,
        "ZSTD",
    )
