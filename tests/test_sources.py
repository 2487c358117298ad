"""Tests for alternative source layouts and missing inputs."""

import shutil
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from starmill.reports.queries import customer_summary, payables_aging
from starmill.sources.operational import CODE_LISTS
from starmill.warehouse import model
from starmill.warehouse.landing import open_sources
from starmill.warehouse.loading import load_table, load_tables
from starmill.warehouse.store import TableNotLoadedError
from tests.support import collect_sorted, write_sources

CODE_DIMENSIONS = [model.DIM_CATEGORY, model.DIM_PAYMENT_FORM, model.DIM_TITLE_STATUS]


def test_separate_code_tables_produce_same_dimensions(
    spark, shop, shop_star, warehouse, tmp_path
):
    source_dir = shutil.copytree(
        shop.folder, tmp_path / "separate", ignore=shutil.ignore_patterns("dominio*")
    )
    for name in CODE_LISTS:
        with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
            open_sources(spark, str(source_dir)).code_list(name)
        shop.code_list(name).write.parquet(f"{source_dir}/{name}.parquet")

    load_tables(CODE_DIMENSIONS, open_sources(spark, str(source_dir)), warehouse)
    assert all(
        collect_sorted(warehouse.read(table)) == collect_sorted(shop_star.read(table))
        for table in CODE_DIMENSIONS
    )
    overridden_sources = open_sources(
        spark, str(source_dir), categoria=f"{source_dir}/forma_pagamento.parquet"
    )
    assert collect_sorted(overridden_sources.code_list("categoria")) == [
        (1, "Dinheiro"),
        (5, "Boleto"),
    ]


def test_reading_fact_table_raises_if_never_loaded(spark, shop, shop_dimensions):
    load_table(model.FACT_SALES, shop, shop_dimensions)
    with pytest.raises(TableNotLoadedError, match="FatoRecebimentos"):
        customer_summary(spark, shop_dimensions.folder)


def test_payables_aging_assigns_open_bills_to_expected_buckets(spark, tmp_path):
    def make_bill(bill_id, issue_date, due_date, payment_date, payment_method_id):
        return (
            bill_id,
            "doc",
            issue_date,
            due_date,
            payment_date,
            1,
            2**bill_id,
            payment_method_id,
            None,
            None,
        )

    bills = [
        make_bill(0, "2025-06-30", "2025-06-30", None, 1),
        make_bill(1, "2025-01-01", "2025-05-31", "2025-07-01", 1),
        make_bill(2, "2025-01-01", "2025-05-30", None, 1),
        make_bill(3, "2025-01-01", "2025-04-01", None, None),
        make_bill(4, "2025-01-01", "2025-03-31", None, 404),
        make_bill(5, "2025-01-01", "2025-02-01", "2025-06-30", 1),
        make_bill(6, "2025-07-01", "2025-08-01", None, 1),
    ]
    source_dir = write_sources(
        tmp_path, {"conta_pagar": bills, "dominio": [(1, "forma_pagamento", "Pix")]}
    )
    assert collect_sorted(payables_aging(spark, source_dir, date(2025, 6, 30))) == [
        (None, None, 2, 91, *map(Decimal, (0, 0, 0, 8, 16))),
        (1, None, 3, 31, *map(Decimal, (1, 2, 4, 0, 0))),
    ]
