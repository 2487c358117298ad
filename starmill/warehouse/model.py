"""Star schema definitions: ten dimension tables, three fact tables and their constraints.

These definitions drive loading, validation and DDL generation for a relational copy.
"""

from collections.abc import Iterable
from dataclasses import dataclass, field

from starmill.functions.money import MONEY_TYPE, QUANTITY_TYPE
from starmill.sources.schemas import SOURCE_SCHEMAS, Schema

# Columns that a quarantine table adds to the source columns: the first failed check and the unmatched id.
REJECTION_COLUMNS = {"reason": "string", "missing_id": "bigint"}


@dataclass(frozen=True)
class Field:
    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    parent: "Table | None" = None


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition. Both `key` and `source_id`, the natural key from the source, are unique.

    If they are the same column, the table has no surrogate key; derived tables have neither.
    `amount` is the column summed for control totals. `dated_by` is the date or date key column
    used to partition the table by month. For tables loaded from versioned events, `version`
    names the audit column that stores each row's latest version.
    """

    name: str
    key: str | None
    source_id: str | None
    fields: tuple[Field, ...] = field(repr=False)
    amount: str | None = None
    quarantine: Schema = field(default_factory=dict, repr=False)
    dated_by: str | None = None
    version: str | None = None

    @property
    def schema(self) -> Schema:
        return {column.name: column.type for column in self.fields}

    @property
    def has_surrogate_key(self) -> bool:
        return self.key != self.source_id

    @property
    def parents(self) -> list["Table"]:
        return list(
            dict.fromkeys(column.parent for column in self.fields if column.parent)
        )

    @property
    def date_keys(self) -> list[str]:
        return [column.name for column in self.fields if column.parent is DIM_CALENDAR]

    def max_length(self, name: str) -> int | None:
        return next(column.max_length for column in self.fields if column.name == name)


def define_working_table(
    name: str, schema: Schema, id_column: str | None = None, **options
) -> Table:
    """Define a working table outside the star schema, with no surrogate key or constraints."""
    fields = tuple(Field(column, data_type) for column, data_type in schema.items())
    return Table(name, id_column, id_column, fields, **options)


def build_quarantine_schema(source: str, without: str | None = None) -> Schema:
    """Return the quarantine schema for a source table, optionally excluding the column `without`."""
    return {
        name: dtype for name, dtype in SOURCE_SCHEMAS[source].items() if name != without
    } | REJECTION_COLUMNS


def _define_star_table(
    name: str, key: str, source_id: str, *fields: Field, **options
) -> Table:
    key_fields = (
        Field(key, "bigint", required=True),
        Field(source_id, "bigint", required=True),
    )
    return Table(name, key, source_id, key_fields + fields, **options)


def _text(name: str, max_length: int, required: bool = True) -> Field:
    return Field(name, "string", required, max_length)


def _foreign_key_field(dimension: Table, required: bool = True) -> Field:
    return Field(dimension.key, "bigint", required, parent=dimension)


def _date_key_field(name: str, required: bool = True) -> Field:
    return Field(name, "int", required, parent=DIM_CALENDAR)


DIM_CALENDAR = Table(
    "DimTempo",
    "DateKey",
    "DateKey",
    (
        Field("DateKey", "int", required=True),
        Field("Data", "date", required=True),
        Field("Dia", "int", required=True),
        Field("Mes", "int", required=True),
        Field("Ano", "int", required=True),
        _text("NomeMes", 20),
        _text("NomeDiaSemana", 20),
        Field("Trimestre", "int", required=True),
        Field("SeFimSemana", "boolean", required=True),
    ),
)
DIM_CATEGORY = _define_star_table(
    "DimCategoria", "CategoriaKey", "CategoriaID", _text("Descricao", 100)
)
DIM_PAYMENT_FORM = _define_star_table(
    "DimFormaPagamento",
    "FormaPagamentoKey",
    "FormaPagamentoID",
    _text("Descricao", 100),
)
DIM_TITLE_STATUS = _define_star_table(
    "DimSituacaoTitulo",
    "SituacaoTituloKey",
    "SituacaoTituloID",
    _text("Descricao", 100),
)
DIM_CUSTOMER = _define_star_table(
    "DimCliente",
    "ClienteKey",
    "ClienteID",
    _text("Nome", 200),
    _text("Tipo_Pessoa", 50, required=False),
    quarantine={
        "id": "bigint",
        "nome": "string",
        "razao_social": "string",
        **REJECTION_COLUMNS,
    },
)
DIM_SELLER = _define_star_table(
    "DimVendedor", "VendedorKey", "VendedorID", _text("Nome", 200)
)
DIM_SUPPLIER = _define_star_table(
    "DimFornecedor", "FornecedorKey", "FornecedorID", _text("Nome", 200)
)
DIM_PRODUCT = _define_star_table(
    "DimProduto",
    "ProdutoKey",
    "ProdutoID",
    _text("Nome", 200),
    _foreign_key_field(DIM_CATEGORY, required=False),
    _foreign_key_field(DIM_SUPPLIER, required=False),
    Field("ValorCusto", MONEY_TYPE),
    Field("ValorVenda", MONEY_TYPE),
)
DIM_INVOICE = _define_star_table(
    "DimNotaFiscal",
    "NotaFiscalKey",
    "NotaFiscalID",
    _text("NumeroNF", 50),
    Field("ValorTotal", MONEY_TYPE),
    _date_key_field("DateKey", required=False),
    amount="ValorTotal",
)
DIM_INSTALMENT = _define_star_table(
    "DimParcela",
    "ParcelaKey",
    "ParcelaID",
    Field("NotaFiscalID", "bigint", required=True),
    Field("NumeroParcela", "int", required=True),
    Field("ValorParcela", MONEY_TYPE, required=True),
    Field("Vencimento", "date", required=True),
    _date_key_field("DateKey", required=False),
    amount="ValorParcela",
)

FACT_SALES = _define_star_table(
    "FatoVendas",
    "VendasKey",
    "ItemID",
    _date_key_field("DateKey"),
    _foreign_key_field(DIM_PRODUCT),
    _foreign_key_field(DIM_CUSTOMER),
    _foreign_key_field(DIM_SELLER),
    _foreign_key_field(DIM_PAYMENT_FORM),
    _foreign_key_field(DIM_INVOICE),
    _text("NumeroNF", 50, required=False),
    Field("Quantidade", QUANTITY_TYPE, required=True),
    Field("ValorUnitario", QUANTITY_TYPE, required=True),
    Field("ValorVendaReal", MONEY_TYPE, required=True),
    Field("ValorCustoTotal", MONEY_TYPE),
    Field("MargemBruta", MONEY_TYPE),
    amount="ValorVendaReal",
    quarantine=build_quarantine_schema("item_nota_fiscal"),
    dated_by="DateKey",
)
FACT_RECEIVABLES = _define_star_table(
    "FatoRecebimentos",
    "RecebimentoKey",
    "RecebimentoID",
    _foreign_key_field(DIM_INSTALMENT),
    _foreign_key_field(DIM_CUSTOMER),
    _foreign_key_field(DIM_PAYMENT_FORM, required=False),
    _foreign_key_field(DIM_TITLE_STATUS, required=False),
    _foreign_key_field(DIM_INVOICE, required=False),
    _date_key_field("DataVencimentoKey"),
    _date_key_field("DataRecebimentoKey", required=False),
    Field("ValorOriginal", MONEY_TYPE, required=True),
    Field("ValorAtual", MONEY_TYPE, required=True),
    Field("ValorRecebido", MONEY_TYPE),
    Field("DiasEmAtraso", "int"),
    amount="ValorOriginal",
    quarantine=build_quarantine_schema("conta_receber"),
    dated_by="DataVencimentoKey",
)
FACT_PAYABLES = _define_star_table(
    "FatoPagamentos",
    "FatoPagamentosKey",
    "PagamentoID",
    _text("Documento", 100, required=False),
    _foreign_key_field(DIM_PAYMENT_FORM, required=False),
    _foreign_key_field(DIM_TITLE_STATUS, required=False),
    _date_key_field("DataEmissaoKey"),
    _date_key_field("DataVencimentoKey"),
    _date_key_field("DataPagamentoKey", required=False),
    Field("ValorOriginal", MONEY_TYPE, required=True),
    Field("ValorAtual", MONEY_TYPE, required=True),
    Field("ValorPago", MONEY_TYPE),
    Field("DiasEmAtraso", "int"),
    amount="ValorOriginal",
    # The free-text description is most of a bill's size, and including it would force every load to read it.
    quarantine=build_quarantine_schema("conta_pagar", without="descricao"),
    dated_by="DataVencimentoKey",
    version="last_version",
)

# In dependency order: every table comes after the tables it references.
DIMENSIONS = (
    DIM_CALENDAR,
    DIM_CATEGORY,
    DIM_SUPPLIER,
    DIM_PRODUCT,
    DIM_PAYMENT_FORM,
    DIM_TITLE_STATUS,
    DIM_CUSTOMER,
    DIM_SELLER,
    DIM_INVOICE,
    DIM_INSTALMENT,
)
FACTS = (FACT_SALES, FACT_RECEIVABLES, FACT_PAYABLES)
TABLES = DIMENSIONS + FACTS


def get_referenced_dimensions(tables: Iterable[Table]) -> list[Table]:
    """Return the dimensions that the tables reference, directly or transitively, in load order."""
    referenced = {parent for table in tables for parent in table.parents}
    for dimension in reversed(DIMENSIONS):
        if dimension in referenced:
            referenced.update(dimension.parents)
    return [dimension for dimension in DIMENSIONS if dimension in referenced]
