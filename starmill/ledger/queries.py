"""Ledger job entry points for a source directory containing `transacoes` and `clientes`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmill.defaults import AS_OF
from starmill.ledger import diagnosis, duplicates, reconciliation
from starmill.operators.numbering import number_by_id
from starmill.sources.csv_files import read_csv, write_csv
from starmill.warehouse.landing import open_sources
from starmill.workspace import materialize, new_temp_path


def _read_ledger_and_register(
    spark: SparkSession, source: str
) -> tuple[DataFrame, DataFrame]:
    sources = open_sources(spark, source)
    return sources["transacoes"], sources["clientes"]


def join_diagnosis(spark: SparkSession, source: str) -> DataFrame:
    """Count exactly how many rows an inner join of transactions and customers would keep, drop and duplicate."""
    return diagnosis.compute_join_counts(*_read_ledger_and_register(spark, source))


def approx_customer_id_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Cheaply estimate how many customer IDs appear in both systems and how many in only one."""
    return diagnosis.estimate_id_overlap(*_read_ledger_and_register(spark, source))


def unmatched_customer_ids(spark: SparkSession, source: str) -> DataFrame:
    """Return a numbered list of IDs missing from the customer table, with a transaction summary for each."""
    unmatched_df = materialize(
        diagnosis.unmatched_ids(*_read_ledger_and_register(spark, source))
    )
    numbered_df = number_by_id(unmatched_df, "id_cliente", "list_position")
    return numbered_df.select(
        "id_cliente",
        "list_position",
        "transaction_rows",
        "amount",
        "first_seen",
        "last_seen",
    )


def lost_transactions(spark: SparkSession, source: str) -> DataFrame:
    """Return the transactions an inner join with customers would drop, with the reason for each."""
    return diagnosis.find_unmatched_transactions(
        *_read_ledger_and_register(spark, source)
    )


def reconcile_transactions(
    spark: SparkSession, source: str, reports: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Join transactions to customers after adding placeholders dated `as_of` for missing customers."""
    output_dir = reports or new_temp_path(spark, "reconciliation")
    return reconciliation.reconcile(
        *_read_ledger_and_register(spark, source), as_of, output_dir
    )


def monthly_category_totals(
    spark: SparkSession, source: str, lake: str | None = None
) -> DataFrame:
    """Write the reconciled totals by month and category as sorted CSV, and read them back."""
    output_dir = f"{lake or new_temp_path(spark, 'lake')}/monthly_category_totals"
    totals = reconciliation.compute_monthly_totals(
        *_read_ledger_and_register(spark, source)
    )
    write_csv(totals.orderBy("Ano", "Mes", "Categoria_Transacao"), output_dir)
    return read_csv(
        spark, output_dir, reconciliation.MONTHLY_TOTALS_SCHEMA, free_text=True
    )


def link_duplicate_customers(spark: SparkSession, source: str) -> DataFrame:
    """Group customer IDs that belong to the same person, matching transitively on email and phone."""
    return duplicates.group_duplicate_customers(open_sources(spark, source)["clientes"])
