"""Build the candidate rows for each dimension from the sources, before surrogate keys are assigned."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.functions.dates import SENTINEL_DATE, date_key, to_date_key
from starmill.operators.joins import lookup_join
from starmill.sources.operational import (
    CATEGORIES,
    PAYMENT_FORMS,
    TITLE_STATUSES,
    Sources,
)
from starmill.warehouse import members
from starmill.warehouse.model import DIM_CATEGORY, DIM_CUSTOMER, DIM_SUPPLIER, Table
from starmill.warehouse.rejections import Check, first_rejection
from starmill.warehouse.store import Warehouse


def with_surrogate_keys(
    rows: DataFrame, warehouse: Warehouse, **dimensions: Table
) -> DataFrame:
    """Look up each dimension's surrogate key by the source id in the named column. Unmatched ids get null."""
    result_df = rows
    for id_column, dimension in dimensions.items():
        result_df = lookup_join(
            result_df,
            id_column,
            warehouse.keys(dimension),
            dimension.source_id,
            sample_from=rows,
        )
    return result_df


def with_source_ids(
    rows: DataFrame, warehouse: Warehouse, *dimensions: Table
) -> DataFrame:
    """Add each dimension's source id, looked up by its surrogate key."""
    result_df = rows
    for dimension in dimensions:
        result_df = lookup_join(
            result_df,
            dimension.key,
            warehouse.keys(dimension),
            dimension.key,
            sample_from=rows,
        )
    return result_df


def categories(sources: Sources, _: Warehouse) -> DataFrame:
    return sources.code_list(CATEGORIES).toDF("CategoriaID", "Descricao")


def payment_forms(sources: Sources, _: Warehouse) -> DataFrame:
    return sources.code_list(PAYMENT_FORMS).toDF("FormaPagamentoID", "Descricao")


def title_statuses(sources: Sources, _: Warehouse) -> DataFrame:
    return sources.code_list(TITLE_STATUSES).toDF("SituacaoTituloID", "Descricao")


def customers(sources: Sources, _: Warehouse) -> DataFrame:
    """Build customer candidates. Buyers who are both natural and legal persons are quarantined to avoid duplicates."""
    is_natural_and_legal = F.col("is_natural") & F.col("is_legal")
    return (
        members.get_buyers(sources)
        .where(members.is_eligible_customer() | is_natural_and_legal)
        .select(
            *members.customer_columns(),
            first_rejection(DIM_CUSTOMER, Check("both_kinds", is_natural_and_legal))
        )
    )


def sellers(sources: Sources, _: Warehouse) -> DataFrame:
    return members.sellers(sources).selectExpr("id AS VendedorID", "nome AS Nome")


def suppliers(sources: Sources, _: Warehouse) -> DataFrame:
    return members.suppliers(sources).selectExpr(
        "id AS FornecedorID", "razao_social AS Nome"
    )


def products(sources: Sources, warehouse: Warehouse) -> DataFrame:
    """Build product candidates. A product with an unknown category or supplier is kept with a null foreign key."""
    products_df = with_surrogate_keys(
        sources["produto"],
        warehouse,
        id_categoria=DIM_CATEGORY,
        id_fornecedor=DIM_SUPPLIER,
    )
    return products_df.selectExpr(
        "id AS ProdutoID",
        "nome AS Nome",
        "CategoriaKey",
        "FornecedorKey",
        "valor_custo AS ValorCusto",
        "valor_venda AS ValorVenda",
    )


def invoices(sources: Sources, _: Warehouse) -> DataFrame:
    invoices_df = sources["nota_fiscal"].withColumn("DateKey", date_key("data_venda"))
    return invoices_df.selectExpr(
        "id AS NotaFiscalID", "numero_nf AS NumeroNF", "valor AS ValorTotal", "DateKey"
    )


def instalments(sources: Sources, _: Warehouse) -> DataFrame:
    """Build instalment candidates. A null due date maps to the calendar's sentinel date."""
    due_date_key = F.coalesce(date_key("vencimento"), F.lit(to_date_key(SENTINEL_DATE)))
    instalments_df = sources["parcela"].withColumn("DateKey", due_date_key)
    return instalments_df.selectExpr(
        "id AS ParcelaID",
        "id_nota_fiscal AS NotaFiscalID",
        "numero AS NumeroParcela",
        "valor AS ValorParcela",
        "vencimento AS Vencimento",
        "DateKey",
    )
