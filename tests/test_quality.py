from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from starmill.ledger import reconciliation
from starmill.quality import constraints, control_totals, keys, values
from starmill.warehouse import model
from tests.support import settings, collect_sorted


def insert_unvalidated_rows(warehouse, table, condition, **overrides):
    """Append copies of the matching rows with column overrides, bypassing load validation."""
    stored_table = warehouse.open(table)
    df = (
        stored_table.rows.read()
        .where(condition)
        .withColumns({name: F.lit(value) for name, value in overrides.items()})
    )
    stored_table.commit(
        "append", replace(stored_table, rows=stored_table.rows.plus(df))
    )


def test_validation_detects_duplicates_and_orphans_and_counts_each_row_once(
    spark, star_copy, tmp_path
):
    insert_unvalidated_rows(
        star_copy, model.DIM_TITLE_STATUS, "SituacaoTituloID = 1", Descricao="copy"
    )
    insert_unvalidated_rows(
        star_copy,
        model.FACT_SALES,
        "ItemID = 2",
        VendasKey=99,
        ClienteKey=404,
        DateKey=19991231,
    )
    insert_unvalidated_rows(
        star_copy,
        model.FACT_RECEIVABLES,
        "RecebimentoID = 1",
        RecebimentoKey=99,
        RecebimentoID=None,
    )

    summary_df = constraints.validate(star_copy, str(tmp_path / "violations"))
    assert collect_sorted(
        summary_df.where(
            "table_name IN ('DimSituacaoTitulo', 'FatoRecebimentos', 'FatoVendas')"
        )
    ) == [
        ("DimSituacaoTitulo", 3, 2, 0, 0, 0),
        ("FatoRecebimentos", 9, 0, 0, 1, 0),
        ("FatoVendas", 13, 2, 1, 0, 1),
    ]
    violations_df = spark.read.parquet(str(tmp_path / "violations")).where(
        "table_name = 'FatoVendas' AND key = 99"
    )
    assert collect_sorted(violations_df, "inline(broken)") == [
        ("foreign_key", "ClienteKey"),
        ("foreign_key", "DateKey"),
        ("unique", "ItemID"),
    ]


@pytest.mark.parametrize("orphan", [6, 63, 65, -1, -(2**63)])
def test_single_orphan_is_detected_regardless_of_key_value(star_copy, orphan):
    insert_unvalidated_rows(
        star_copy,
        model.FACT_SALES,
        "ItemID = 2",
        VendasKey=63,
        ItemID=-1,
        ClienteKey=orphan,
    )
    violations_df = constraints.violations(star_copy).where(
        "table_name = 'FatoVendas' AND key = 63"
    )
    assert collect_sorted(violations_df, "inline(broken)") == [
        ("foreign_key", "ClienteKey")
    ]


def test_control_totals_fail_on_one_cent_mismatch(shop, shop_star):
    modified_df = shop["conta_pagar"].withColumn(
        "valor_original", F.expr("valor_original + if(id = 9, 0.01, 0)")
    )
    with pytest.raises(control_totals.ReconciliationError) as exc_info:
        control_totals.reconcile_control_totals(
            shop.swap(conta_pagar=modified_df), shop_star
        )
    assert collect_sorted(exc_info.value.months, "table_name", "month_key") == [
        ("FatoPagamentos", 202403)
    ]


def test_calendar_range_is_inclusive(shop):
    out_of_range_df = values.find_out_of_range_dates(
        shop, date(2020, 12, 31), date(2026, 1, 15)
    )
    assert collect_sorted(out_of_range_df) == [
        ("parcela", "vencimento", 6, 20270101, "after")
    ]


def test_duplicates_in_skewed_group_are_numbered_across_partitions(spark):
    dedup_exprs = (
        f"if(id % 3 = 0, 0, id) AS {column}" for column in keys.LINE_DEDUP_COLUMNS
    )
    lines_df = spark.range(9000).selectExpr("id", *dedup_exprs)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        duplicates_df = keys.find_duplicate_lines(lines_df)
        assert collect_sorted(
            duplicates_df, "ItemID", "original_id", "copy_number"
        ) == [(3 * n, 0, n) for n in range(1, 3000)]
    assert keys.find_duplicate_lines(
        lines_df.join(duplicates_df, F.expr("id = ItemID"), "anti")
    ).isEmpty()


def test_reconciliation_reports_unmatched_ids_and_adds_placeholders_idempotently(
    spark, shop, tmp_path
):
    ledger_df = shop["transacoes"]
    run_date = date(2024, 5, 6)
    reconciliation.reconcile(ledger_df, shop["clientes"], run_date, str(tmp_path))

    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "unmatched_ids")), "id_cliente"
    ) == [(-8,), (8,)]
    assert spark.read.parquet(str(tmp_path / "lost_transactions")).count() == 4
    customers_df = spark.read.parquet(str(tmp_path / "register"))
    assert collect_sorted(
        customers_df.where("is_placeholder"), "id_cliente", "data_cadastro"
    ) == [(-8, run_date), (8, run_date)]
    assert collect_sorted(
        reconciliation.add_placeholder_customers(
            ledger_df, customers_df, date(2030, 1, 1)
        )
    ) == collect_sorted(customers_df)
