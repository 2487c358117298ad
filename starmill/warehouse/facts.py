"""Build the candidate rows for each fact table: dimension keys, date keys, measures and a rejection column.

Keys that depend only on the invoice are looked up once per invoice, so line items need two large
joins and receivables need one, and neither is ever shuffled by customer.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.dates import date_key
from starmill.functions.money import to_money
from starmill.operators.bounds import Bounds, KeyProfile, prune_by_id_range
from starmill.operators.joins import lookup_join
from starmill.operators.skew import columns_fit_broadcast, fits_broadcast
from starmill.sources.operational import Sources
from starmill.warehouse.dimensions import with_surrogate_keys
from starmill.warehouse.model import (
    DIM_CUSTOMER,
    DIM_INSTALMENT,
    DIM_INVOICE,
    DIM_PAYMENT_FORM,
    DIM_PRODUCT,
    DIM_SELLER,
    DIM_TITLE_STATUS,
    FACT_PAYABLES,
    FACT_RECEIVABLES,
    FACT_SALES,
    Table,
)
from starmill.warehouse.rejections import (
    first_rejection,
    require_dimension_key,
    require_not_null,
)
from starmill.warehouse.store import Warehouse

# Source columns that must be non-null for a row to be loaded into its fact table.
LINE_REQUIRED_COLUMNS = ("quantidade", "valor_unitario", "valor_venda_real")
TITLE_REQUIRED_COLUMNS = ("vencimento", "valor_original", "valor_atual")
BILL_REQUIRED_COLUMNS = ("emissao", *TITLE_REQUIRED_COLUMNS)


def line_cost() -> Column:
    """Return unit cost times quantity at full precision."""
    return F.col("valor_custo") * F.col("quantidade")


def sale_measures() -> list[Column]:
    """Return a line item's amount, cost and margin. The margin is computed from the full-precision cost."""
    amount = F.col("valor_venda_real")
    cost = line_cost()
    return [
        amount.alias("ValorVendaReal"),
        to_money(cost).alias("ValorCustoTotal"),
        to_money(amount - cost).alias("MargemBruta"),
    ]


def settlement_measures(
    settled_date_column: str, settled_amount_alias: str
) -> list[Column]:
    """Return the measures of a receivable or payable. Settled amount and days late are null until it is settled."""
    return [
        F.col("valor_original").alias("ValorOriginal"),
        F.col("valor_atual").alias("ValorAtual"),
        F.when(F.isnotnull(settled_date_column), F.col("valor_atual")).alias(
            settled_amount_alias
        ),
        F.datediff(settled_date_column, "vencimento").alias("DiasEmAtraso"),
    ]


def sales(sources: Sources, warehouse: Warehouse) -> DataFrame:
    line_items_df = sources["item_nota_fiscal"]
    profile = KeyProfile(line_items_df, "id_nota_fiscal", other_keys=["id_produto"])
    dimensions = {
        "id_forma_pagto": DIM_PAYMENT_FORM,
        "id_vendedor": DIM_SELLER,
        "id_cliente": DIM_CUSTOMER,
    }
    invoices_df = _invoices_of(line_items_df, sources, warehouse, profile, **dimensions)
    enriched_df = _with_product_key_and_cost(line_items_df, sources, warehouse, profile)
    return lookup_join(
        enriched_df, "id_nota_fiscal", invoices_df, "id", hot_keys=profile.hot_keys
    ).select(
        F.col("id").alias("ItemID"),
        date_key("data_venda").alias("DateKey"),
        "ProdutoKey",
        "ClienteKey",
        "VendedorKey",
        "FormaPagamentoKey",
        "NotaFiscalKey",
        F.col("numero_nf").alias("NumeroNF"),
        F.col("quantidade").alias("Quantidade"),
        F.col("valor_unitario").alias("ValorUnitario"),
        *sale_measures(),
        first_rejection(
            FACT_SALES,
            require_dimension_key("product", DIM_PRODUCT, "id_produto"),
            require_dimension_key("invoice", DIM_INVOICE, "id_nota_fiscal"),
            require_dimension_key("customer", DIM_CUSTOMER, "id_cliente"),
            require_dimension_key("seller", DIM_SELLER, "id_vendedor"),
            require_dimension_key("payment_form", DIM_PAYMENT_FORM, "id_forma_pagto"),
            require_not_null(["data_venda", *LINE_REQUIRED_COLUMNS]),
        ),
    )


def receivables(sources: Sources, warehouse: Warehouse) -> DataFrame:
    receivables_df = sources["conta_receber"]
    receivables_profile = KeyProfile(receivables_df, "id_parcela")
    instalments_df = prune_by_id_range(
        warehouse.read(DIM_INSTALMENT),
        "ParcelaID",
        receivables_df,
        "id_parcela",
        receivables_profile,
    ).selectExpr("ParcelaID", "ParcelaKey", "NotaFiscalID AS id_nota_fiscal")
    instalments_profile = KeyProfile(instalments_df, "id_nota_fiscal")
    invoices_df = _invoices_of(
        instalments_df, sources, warehouse, instalments_profile, id_cliente=DIM_CUSTOMER
    )
    instalment_lookup_df = lookup_join(
        instalments_df,
        "id_nota_fiscal",
        invoices_df,
        "id",
        hot_keys=instalments_profile.hot_keys,
    )
    instalment_lookup_df = _nullify_resolved_ids(
        instalment_lookup_df, id_nota_fiscal=DIM_INVOICE
    )
    enriched_df = _with_code_keys(receivables_df, warehouse)
    return lookup_join(
        enriched_df,
        "id_parcela",
        instalment_lookup_df,
        "ParcelaID",
        hot_keys=receivables_profile.hot_keys,
    ).select(
        F.col("id").alias("RecebimentoID"),
        "ParcelaKey",
        "ClienteKey",
        "FormaPagamentoKey",
        "SituacaoTituloKey",
        "NotaFiscalKey",
        date_key("vencimento").alias("DataVencimentoKey"),
        date_key("data_recebimento").alias("DataRecebimentoKey"),
        *settlement_measures("data_recebimento", "ValorRecebido"),
        first_rejection(
            FACT_RECEIVABLES,
            require_dimension_key("instalment", DIM_INSTALMENT, "id_parcela"),
            require_dimension_key("invoice", DIM_INVOICE, "id_nota_fiscal"),
            require_dimension_key("customer", DIM_CUSTOMER, "id_cliente"),
            require_not_null(TITLE_REQUIRED_COLUMNS),
        ),
    )


def payables(sources: Sources, warehouse: Warehouse) -> DataFrame:
    return build_payable_candidates(sources["conta_pagar"], warehouse)


def build_payable_candidates(
    payables_df: DataFrame, warehouse: Warehouse, *extra_columns: Column
) -> DataFrame:
    """Build fact candidates from the given payables, passing through any extra columns."""
    return _with_code_keys(payables_df, warehouse).select(
        F.col("id").alias("PagamentoID"),
        F.col("documento").alias("Documento"),
        "FormaPagamentoKey",
        "SituacaoTituloKey",
        date_key("emissao").alias("DataEmissaoKey"),
        date_key("vencimento").alias("DataVencimentoKey"),
        date_key("data_pagamento").alias("DataPagamentoKey"),
        *settlement_measures("data_pagamento", "ValorPago"),
        *extra_columns,
        first_rejection(FACT_PAYABLES, require_not_null(BILL_REQUIRED_COLUMNS)),
    )


def _with_code_keys(df: DataFrame, warehouse: Warehouse) -> DataFrame:
    return with_surrogate_keys(
        df, warehouse, id_forma_pagamento=DIM_PAYMENT_FORM, id_situacao=DIM_TITLE_STATUS
    )


def _with_product_key_and_cost(
    line_items_df: DataFrame,
    sources: Sources,
    warehouse: Warehouse,
    profile: KeyProfile,
) -> DataFrame:
    """Add the product key and unit cost where the product exists in both the source and the dimension."""
    costs_df = sources["produto"].select("id", "valor_custo")
    keys_df = warehouse.keys(DIM_PRODUCT).withColumnRenamed(DIM_PRODUCT.source_id, "id")
    products_df = costs_df.join(keys_df, "id")
    # Spark estimates a join's size as the product of its inputs, so without a hint it would shuffle the line items.
    if columns_fit_broadcast(costs_df, keys_df):
        return lookup_join(line_items_df, "id_produto", F.broadcast(products_df), "id")
    return lookup_join(
        line_items_df, "id_produto", products_df, "id", hot_keys=profile.hot_keys
    )


def _nullify_resolved_ids(rows: DataFrame, **dimensions: Table) -> DataFrame:
    """Null out source ids whose surrogate key was found, to reduce shuffle size. Only rejections need these ids."""
    return rows.withColumns(
        {
            name: F.when(F.isnull(table.key), F.col(name))
            for name, table in dimensions.items()
        }
    )


def _invoices_of(
    rows: DataFrame,
    sources: Sources,
    warehouse: Warehouse,
    profile: KeyProfile | None = None,
    **dimensions: Table
) -> DataFrame:
    """Return the stored invoices that `rows` may reference, with the invoice key and the given dimensions' keys.

    The result is already partitioned for a `lookup_join` on id, so it is reshuffled only to salt a hot invoice key.
    """
    invoices_df = sources["nota_fiscal"]
    keys_df = warehouse.keys(DIM_INVOICE)
    if not fits_broadcast(invoices_df):
        id_bounds = profile.bounds() if profile else Bounds.of(rows, "id_nota_fiscal")
        invoices_df = invoices_df.where(id_bounds.covers("id"))
        keys_df = keys_df.where(id_bounds.covers(DIM_INVOICE.source_id))
    enriched_df = _nullify_resolved_ids(
        with_surrogate_keys(invoices_df, warehouse, **dimensions), **dimensions
    )
    return lookup_join(enriched_df, "id", keys_df, DIM_INVOICE.source_id, "inner")
