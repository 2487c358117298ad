"""Load entry points. Each updates one table from a source folder and returns the stored result.

If `warehouse` is omitted, the load targets a new warehouse in the shared working folder.
"""

from pyspark.sql import DataFrame, SparkSession

from starmill.warehouse import model
from starmill.warehouse.calendar import extend_calendar
from starmill.warehouse.facts import BILL_REQUIRED_COLUMNS
from starmill.warehouse.landing import open_sources
from starmill.warehouse.loading import (
    load_table,
    load_warehouse,
    quarantine_invalid_rows,
)
from starmill.warehouse.model import Table
from starmill.warehouse.store import Warehouse


def _load_and_read_dimension(
    dimension: Table, spark: SparkSession, source: str, warehouse: str | None
) -> DataFrame:
    target = Warehouse.at(spark, warehouse)
    load_table(dimension, open_sources(spark, source), target)
    return target.read(dimension)


def load_dim_category(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Load all product categories, including unused ones, with sequential surrogate keys."""
    return _load_and_read_dimension(model.DIM_CATEGORY, spark, source, warehouse)


def load_dim_payment_form(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Load all payment forms, including unused ones, with sequential surrogate keys."""
    return _load_and_read_dimension(model.DIM_PAYMENT_FORM, spark, source, warehouse)


def load_dim_title_status(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Load the statuses for receivables and payables, with sequential surrogate keys."""
    return _load_and_read_dimension(model.DIM_TITLE_STATUS, spark, source, warehouse)


def load_dim_customer(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Load registered buyers with exactly one person type. Later runs also add ids below the watermark."""
    return _load_and_read_dimension(model.DIM_CUSTOMER, spark, source, warehouse)


def load_dim_seller(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Load individuals with at least one sale. Later runs also add ids below the watermark."""
    return _load_and_read_dimension(model.DIM_SELLER, spark, source, warehouse)


def load_dim_supplier(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Load all product suppliers. Those with no matching company are kept without a name."""
    return _load_and_read_dimension(model.DIM_SUPPLIER, spark, source, warehouse)


def load_dim_product(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Load all products, loading categories and suppliers first so that their keys can be looked up."""
    return load_warehouse(spark, source, warehouse, model.DIM_PRODUCT).read(
        model.DIM_PRODUCT
    )


def load_dim_invoice(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Load all invoice headers with date keys and gapless surrogate keys."""
    return _load_and_read_dimension(model.DIM_INVOICE, spark, source, warehouse)


def load_dim_instalment(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Load all instalments, using the sentinel date key where the due date is missing."""
    return _load_and_read_dimension(model.DIM_INSTALMENT, spark, source, warehouse)


def build_dim_calendar(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Build a daily calendar over the sources' full date range, so that no date key is orphaned."""
    target = Warehouse.at(spark, warehouse)
    extend_calendar(open_sources(spark, source), target)
    return target.read(model.DIM_CALENDAR)


def load_fact_sales(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Load invoice lines with their five dimension keys, total cost and gross margin."""
    return load_warehouse(spark, source, warehouse, model.FACT_SALES).read(
        model.FACT_SALES
    )


def load_fact_receivables(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Load receivables with their dimension keys and, once paid, the amount received and days overdue."""
    return load_warehouse(spark, source, warehouse, model.FACT_RECEIVABLES).read(
        model.FACT_RECEIVABLES
    )


def load_fact_payables(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Load payables with their dimension keys and, once paid, the amount paid and days overdue."""
    return load_warehouse(spark, source, warehouse, model.FACT_PAYABLES).read(
        model.FACT_PAYABLES
    )


def rejected_sales(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Quarantine invalid invoice lines and return each with its first failed check."""
    rejected_df = quarantine_invalid_rows(
        model.FACT_SALES, open_sources(spark, source), Warehouse.at(spark, warehouse)
    )
    return rejected_df.selectExpr(
        "id AS ItemID", "reason", "missing_id", "valor_venda_real AS ValorVendaReal"
    )


def rejected_receivables(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Quarantine invalid receivables and return each with its first failed check."""
    rejected_df = quarantine_invalid_rows(
        model.FACT_RECEIVABLES,
        open_sources(spark, source),
        Warehouse.at(spark, warehouse),
    )
    return rejected_df.selectExpr(
        "id AS RecebimentoID", "reason", "missing_id", "valor_original AS ValorOriginal"
    )


def rejected_payables(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Quarantine invalid payables and return each with the required columns that are null."""
    rejected_df = quarantine_invalid_rows(
        model.FACT_PAYABLES, open_sources(spark, source), Warehouse.at(spark, warehouse)
    )
    null_checks_sql = ", ".join(
        f"if({column} IS NULL, '{column}', NULL)" for column in BILL_REQUIRED_COLUMNS
    )
    return rejected_df.selectExpr(
        "id AS PagamentoID",
        f"concat_ws(',', {null_checks_sql}) AS null_columns",
        "valor_original AS ValorOriginal",
    )
