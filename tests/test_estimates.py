"""Tests that compare sketch-based estimates with exact results."""

from collections import defaultdict

import pytest

from starmill.expected import with_warehouse_ctes
from starmill.ledger.diagnosis import estimate_id_overlap
from starmill.ledger.queries import approx_customer_id_overlap
from starmill.quality.keys import find_hot_keys
from starmill.reports.queries import approx_active_customers, approx_days_late_quantiles
from tests.support import run_duckdb_query, collect_sorted


@pytest.fixture(params=["shop_folder", "larger_folder"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


def test_active_customer_estimates_are_within_five_percent(spark, source):
    buyers = defaultdict(list)
    _, sales = run_duckdb_query(
        source,
        with_warehouse_ctes("SELECT CategoriaID, Ano * 12 + Mes, ClienteID FROM sales"),
    )
    for category, month, customer in sales:
        buyers[category, month].append(customer)

    estimates = approx_active_customers(spark, source).collect()
    assert len(estimates) == len(buyers)
    for row in estimates:
        monthly_buyers = [
            buyers.get((row.CategoriaID, row.Ano * 12 + row.Mes - lag), [])
            for lag in range(12)
        ]
        assert row.line_count == len(monthly_buyers[0])
        assert row.customers == pytest.approx(len(set(monthly_buyers[0])), rel=0.05)
        assert row.customers_12m == pytest.approx(
            len(set().union(*monthly_buyers)), rel=0.05
        )


def test_days_late_quantiles_are_within_rank_tolerance(spark, source):
    delays = defaultdict(list)
    for kind in ("receivable", "payable"):
        paid_query = f"SELECT year(DataVencimento), DiasEmAtraso FROM {kind}s WHERE DiasEmAtraso IS NOT NULL"
        for year, days in run_duckdb_query(source, with_warehouse_ctes(paid_query))[1]:
            delays[kind, year].append(days)

    estimates = approx_days_late_quantiles(spark, source).collect()
    assert len(estimates) == len(delays)
    for row in estimates:
        group = delays[row.kind, row.Ano]
        assert row.paid_titles == len(group)
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in group
            assert (
                sum(days < estimate for days in group)
                <= (quantile + 0.002) * len(group) + 1
            )
            assert (
                sum(days <= estimate for days in group)
                >= (quantile - 0.002) * len(group) - 1
            )


def test_overlap_ignores_nulls_and_duplicates(spark, shop_folder):
    assert collect_sorted(approx_customer_id_overlap(spark, shop_folder)) == [
        (5, 5, 7, 3, 2, 2)
    ]


def test_overlap_is_accurate_beyond_sketch_capacity(spark):
    ledger_df, customers_df = (
        spark.range(*bounds).toDF("id_cliente")
        for bounds in ((0, 1_000_000), (700_000, 1_500_000))
    )
    expected = (1_000_000, 800_000, 1_500_000, 300_000, 700_000, 500_000)
    assert tuple(estimate_id_overlap(ledger_df, customers_df).first()) == pytest.approx(
        expected, rel=0.02
    )


def test_finds_hot_keys_when_cardinality_exceeds_counter_capacity(spark, shop):
    # Customer -1 has a third of the rows, -2 has 1%, -3 has 0.4%, and all others have one row.
    customer_expr = "if(id % 3 = 0, -1, if(id % 300 IN (1, 2, 4), -2, if(id % 750 IN (5, 7, 8), -3, id)))"
    ledger_df = spark.range(300_000, numPartitions=6).selectExpr(
        f"{customer_expr} AS id_cliente"
    )

    hot_keys_df = find_hot_keys(shop.swap(transacoes=ledger_df)).where(
        "table_name = 'transacoes'"
    )
    assert collect_sorted(
        hot_keys_df, "dominant_id", "estimated_rows", "total_rows"
    ) == [
        (-2, pytest.approx(3000, abs=600), 300_000),
        (-1, pytest.approx(100_000, abs=600), 300_000),
    ]
