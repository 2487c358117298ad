"""Data marts of valid sales, receivables and payables, keyed by source id, for reports and models.

`WarehouseMart` reads from the stored star schema. `SourceMart` applies the load rules directly to
the sources, so ad hoc analyses can skip surrogate key generation and writes.

Spark does not eliminate joins whose columns are unused, so callers specify the dimension attributes they
need. In both marts, a code missing from its code list is null, and reading a table that was never loaded fails the job.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.functions.dates import strict_key_to_date
from starmill.operators.joins import lookup_join
from starmill.sources.operational import (
    CATEGORIES,
    PAYMENT_FORMS,
    TITLE_STATUSES,
    Sources,
)
from starmill.warehouse import facts, members, model
from starmill.warehouse.dimensions import with_source_ids
from starmill.warehouse.landing import open_sources
from starmill.warehouse.store import Warehouse

# Maps each code attribute to its source column and code list.
_CODE_LOOKUPS = {
    "CategoriaID": ("id_categoria", CATEGORIES),
    "FormaPagamentoID": ("id_forma_pagamento", PAYMENT_FORMS),
    "SituacaoTituloID": ("id_situacao", TITLE_STATUSES),
}


class Mart(Protocol):
    def sales(self, *attributes: str) -> DataFrame:
        """Return ItemID, DataVenda, the measures and `invoice`, a numeric invoice identifier.

        Available attributes: ClienteID, VendedorID, ProdutoID and CategoriaID.
        """

    def receivables(self, *attributes: str) -> DataFrame:
        """Return RecebimentoID, DataVencimento, DataRecebimento and the measures.

        Available attributes: ClienteID, Tipo_Pessoa, FormaPagamentoID, NumeroParcela and DataVenda.
        """

    def payables(self, *attributes: str) -> DataFrame:
        """Return PagamentoID, DataVencimento, DataPagamento and the measures.

        Available attributes: FormaPagamentoID, SituacaoTituloID and DataEmissao.
        """

    def customers(self) -> DataFrame:
        """Return ClienteID, Nome and Tipo_Pessoa."""

    def sellers(self) -> DataFrame:
        """Return VendedorID and Nome."""

    def products(self) -> DataFrame:
        """Return ProdutoID, Nome and supplier_name."""


def open_mart(spark: SparkSession, folder: str) -> Mart:
    """Open a mart over a folder that contains either a loaded warehouse or the source tables."""
    warehouse = Warehouse(spark, folder)
    return (
        WarehouseMart(warehouse)
        if warehouse.exists(*model.FACTS)
        else SourceMart(open_sources(spark, folder))
    )


@dataclass(frozen=True)
class SourceMart:
    sources: Sources

    def sales(self, *attributes: str) -> DataFrame:
        sources = self.sources
        dated_invoices_df = sources["nota_fiscal"].where("data_venda IS NOT NULL")
        invoices_df = self._of_customers(dated_invoices_df, "semi")
        invoices_df = lookup_join(
            invoices_df,
            "id_forma_pagto",
            sources.code_list(PAYMENT_FORMS),
            "id",
            "semi",
        )
        invoices_df = lookup_join(
            invoices_df,
            "id_vendedor",
            sources["pessoa_fisica"],
            "id",
            "semi",
            sample_from=dated_invoices_df,
        )
        products_df = self._with_codes(sources["produto"], attributes)
        line_items_df = _drop_null_rows(
            sources["item_nota_fiscal"], facts.LINE_REQUIRED_COLUMNS
        )
        enriched_df = lookup_join(
            line_items_df,
            "id_produto",
            products_df,
            "id",
            "inner",
            sample_from=line_items_df,
        )
        column_mapping = {
            "id": "ItemID",
            "id_nota_fiscal": "invoice",
            "data_venda": "DataVenda",
            "id_cliente": "ClienteID",
            "id_vendedor": "VendedorID",
            "id_produto": "ProdutoID",
        }
        return (
            lookup_join(
                enriched_df,
                "id_nota_fiscal",
                invoices_df,
                "id",
                "inner",
                sample_from=line_items_df,
            )
            .withColumnsRenamed(column_mapping)
            .select(
                "ItemID", "invoice", "DataVenda", *facts.sale_measures(), *attributes
            )
        )

    def receivables(self, *attributes: str) -> DataFrame:
        receivables_df = _drop_null_rows(
            self.sources["conta_receber"], facts.TITLE_REQUIRED_COLUMNS
        )
        instalments_df = self.sources["parcela"].select(
            "id", "id_nota_fiscal", "numero"
        )
        invoices_df = self._of_customers(
            self.sources["nota_fiscal"],
            "inner" if "Tipo_Pessoa" in attributes else "semi",
        )
        instalment_lookup_df = lookup_join(
            instalments_df,
            "id_nota_fiscal",
            invoices_df,
            "id",
            "inner",
            sample_from=instalments_df,
        )
        column_mapping = {
            "id": "RecebimentoID",
            "id_cliente": "ClienteID",
            "numero": "NumeroParcela",
            "data_venda": "DataVenda",
        }
        return (
            lookup_join(
                self._with_codes(receivables_df, attributes),
                "id_parcela",
                instalment_lookup_df,
                "id",
                "inner",
                sample_from=receivables_df,
            )
            .withColumnsRenamed(column_mapping)
            .select(
                "RecebimentoID",
                F.col("vencimento").alias("DataVencimento"),
                F.col("data_recebimento").alias("DataRecebimento"),
                *facts.settlement_measures("data_recebimento", "ValorRecebido"),
                *attributes,
            )
        )

    def payables(self, *attributes: str) -> DataFrame:
        payables_df = _drop_null_rows(
            self.sources["conta_pagar"], facts.BILL_REQUIRED_COLUMNS
        ).withColumnRenamed("emissao", "DataEmissao")
        return self._with_codes(payables_df, attributes).select(
            F.col("id").alias("PagamentoID"),
            F.col("vencimento").alias("DataVencimento"),
            F.col("data_pagamento").alias("DataPagamento"),
            *facts.settlement_measures("data_pagamento", "ValorPago"),
            *attributes,
        )

    def customers(self) -> DataFrame:
        return members.customers(self.sources).select(*members.customer_columns())

    def sellers(self) -> DataFrame:
        return members.sellers(self.sources).selectExpr(
            "id AS VendedorID", "nome AS Nome"
        )

    def products(self) -> DataFrame:
        products_df = self.sources["produto"]
        enriched_df = lookup_join(
            products_df,
            "id_fornecedor",
            self.sources["pessoa_juridica"],
            "id",
            sample_from=products_df,
        )
        return enriched_df.selectExpr(
            "id AS ProdutoID", "nome AS Nome", "razao_social AS supplier_name"
        )

    def _with_codes(self, rows: DataFrame, attributes: Sequence[str]) -> DataFrame:
        for attribute in (
            attribute for attribute in attributes if attribute in _CODE_LOOKUPS
        ):
            source_column, code_list_name = _CODE_LOOKUPS[attribute]
            rows = lookup_join(
                rows,
                source_column,
                self.sources.code_list(code_list_name).selectExpr(
                    "id", f"id AS {attribute}"
                ),
                "id",
            )
        return rows

    def _of_customers(self, invoices_df: DataFrame, how: str) -> DataFrame:
        eligible_df = (
            members.consolidate_persons(self.sources)
            .where(members.is_eligible_customer())
            .select(*members.customer_columns())
        )
        return lookup_join(
            invoices_df,
            "id_cliente",
            eligible_df,
            "ClienteID",
            how,
            sample_from=invoices_df,
        )


@dataclass(frozen=True)
class WarehouseMart:
    warehouse: Warehouse

    def sales(self, *attributes: str) -> DataFrame:
        read = self._read
        dimensions = {
            "ProdutoKey": with_source_ids(
                read(model.DIM_PRODUCT), self.warehouse, model.DIM_CATEGORY
            ),
            "VendedorKey": read(model.DIM_SELLER),
            "ClienteKey": read(model.DIM_CUSTOMER),
        }
        line_items_df = _with_dates(
            read(model.FACT_SALES), DataVenda="DateKey"
        ).withColumnRenamed("NotaFiscalKey", "invoice")
        return _with_dimension_attributes(line_items_df, dimensions, attributes).select(
            "ItemID",
            "invoice",
            "DataVenda",
            "ValorVendaReal",
            "ValorCustoTotal",
            "MargemBruta",
            *attributes,
        )

    def receivables(self, *attributes: str) -> DataFrame:
        read = self._read
        dimensions = {
            "FormaPagamentoKey": read(model.DIM_PAYMENT_FORM),
            "ClienteKey": read(model.DIM_CUSTOMER),
            "NotaFiscalKey": _with_dates(read(model.DIM_INVOICE), DataVenda="DateKey"),
            "ParcelaKey": read(model.DIM_INSTALMENT),
        }
        date_columns = {
            "DataVencimento": "DataVencimentoKey",
            "DataRecebimento": "DataRecebimentoKey",
        }
        return _with_dimension_attributes(
            _with_dates(read(model.FACT_RECEIVABLES), **date_columns),
            dimensions,
            attributes,
        ).select(
            "RecebimentoID",
            *date_columns,
            "ValorOriginal",
            "ValorAtual",
            "ValorRecebido",
            "DiasEmAtraso",
            *attributes,
        )

    def payables(self, *attributes: str) -> DataFrame:
        dimensions = {
            table.key: self._read(table)
            for table in (model.DIM_PAYMENT_FORM, model.DIM_TITLE_STATUS)
        }
        date_columns = {
            "DataVencimento": "DataVencimentoKey",
            "DataPagamento": "DataPagamentoKey",
        }
        payables_df = _with_dates(
            self._read(model.FACT_PAYABLES),
            **date_columns,
            DataEmissao="DataEmissaoKey",
        )
        return _with_dimension_attributes(payables_df, dimensions, attributes).select(
            "PagamentoID",
            *date_columns,
            "ValorOriginal",
            "ValorAtual",
            "ValorPago",
            "DiasEmAtraso",
            *attributes,
        )

    def customers(self) -> DataFrame:
        return self._read(model.DIM_CUSTOMER).drop("ClienteKey")

    def sellers(self) -> DataFrame:
        return self._read(model.DIM_SELLER).drop("VendedorKey")

    def products(self) -> DataFrame:
        suppliers_df = self._read(model.DIM_SUPPLIER).withColumnRenamed(
            "Nome", "supplier_name"
        )
        enriched_df = _with_dimension_attributes(
            self._read(model.DIM_PRODUCT),
            {"FornecedorKey": suppliers_df},
            ["supplier_name"],
        )
        return enriched_df.select("ProdutoID", "Nome", "supplier_name")

    def _read(self, table: model.Table) -> DataFrame:
        return self.warehouse.loaded(table).read()


def _drop_null_rows(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return rows.where(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def _with_dates(rows: DataFrame, **date_columns: str) -> DataFrame:
    return rows.withColumns(
        {
            name: strict_key_to_date(F.col(key_column))
            for name, key_column in date_columns.items()
        }
    )


def _with_dimension_attributes(
    rows: DataFrame, dimensions: Mapping[str, DataFrame], attributes: Sequence[str]
) -> DataFrame:
    """Add the requested attributes, joining by key only to the `dimensions` that contain at least one of them."""
    result_df = rows
    for join_key, dimension_df in dimensions.items():
        selected_columns = [name for name in attributes if name in dimension_df.columns]
        if selected_columns:
            result_df = lookup_join(
                result_df,
                join_key,
                dimension_df.select(join_key, *selected_columns),
                join_key,
                sample_from=rows,
            )
    return result_df
