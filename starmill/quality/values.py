"""Checks for null, oversized and out-of-range source values that violate the warehouse schema."""

from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.dates import SENTINEL_DATE, date_key
from starmill.functions.money import to_money
from starmill.functions.text import utf16_length
from starmill.operators.joins import lookup_join, union_all
from starmill.sources.operational import Sources
from starmill.warehouse import model
from starmill.warehouse.calendar import DATE_COLUMNS
from starmill.warehouse.facts import (
    BILL_REQUIRED_COLUMNS,
    LINE_REQUIRED_COLUMNS,
    TITLE_REQUIRED_COLUMNS,
    line_cost,
)

# The source columns that feed a required warehouse column.
REQUIRED_COLUMNS = {
    "dominio": ("descricao",),
    "pessoa_fisica": ("nome",),
    "pessoa_juridica": ("razao_social",),
    "produto": ("nome",),
    "nota_fiscal": (
        "numero_nf",
        "data_venda",
        "id_cliente",
        "id_vendedor",
        "id_forma_pagto",
    ),
    "item_nota_fiscal": ("id_nota_fiscal", "id_produto", *LINE_REQUIRED_COLUMNS),
    "parcela": ("id_nota_fiscal", "numero", "valor", "vencimento"),
    "conta_receber": ("id_parcela", *TITLE_REQUIRED_COLUMNS),
    "conta_pagar": BILL_REQUIRED_COLUMNS,
}

# Maps each source string column to the maximum length of its target warehouse column.
TEXT_LIMITS = {
    ("dominio", "descricao"): model.DIM_CATEGORY.max_length("Descricao"),
    ("pessoa_fisica", "nome"): model.DIM_CUSTOMER.max_length("Nome"),
    ("pessoa_juridica", "razao_social"): model.DIM_CUSTOMER.max_length("Nome"),
    ("produto", "nome"): model.DIM_PRODUCT.max_length("Nome"),
    ("nota_fiscal", "numero_nf"): model.DIM_INVOICE.max_length("NumeroNF"),
    ("conta_pagar", "documento"): model.FACT_PAYABLES.max_length("Documento"),
}
MONEY_INTEGER_DIGITS = 16


def count_nulls(sources: Sources) -> DataFrame:
    """Return the row count, null count and lowest id with a null for each required column."""

    def build_counts_expr(table: str, column: str) -> str:
        return (
            f"struct('{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,"
            f" count_if({column} IS NULL) AS null_rows, min(if({column} IS NULL, id, NULL)) AS first_id)"
        )

    count_dfs = (
        sources[table].agg(
            F.array(
                *(F.expr(build_counts_expr(table, column)) for column in columns)
            ).alias("counts")
        )
        for table, columns in REQUIRED_COLUMNS.items()
    )
    return union_all(count_dfs).select(F.inline("counts"))


def find_out_of_range_dates(
    sources: Sources, start_date: date, end_date: date
) -> DataFrame:
    """Return source dates before `start_date` or after `end_date`, excluding the sentinel date."""

    def is_out_of_range(column: str) -> Column:
        date_value = F.col(column)
        return ~date_value.between(start_date, end_date) & (date_value != SENTINEL_DATE)

    dates_df = union_all(
        sources[table]
        .where(reduce(or_, map(is_out_of_range, columns)))
        .unpivot("id", list(columns), "column_name", "day")
        .withColumn("table_name", F.lit(table))
        for table, columns in DATE_COLUMNS.items()
    )
    side_expr = F.when(F.col("day") < start_date, "before").otherwise("after")
    return dates_df.where(is_out_of_range("day")).select(
        "table_name",
        "column_name",
        "id",
        date_key("day").alias("DateKey"),
        side_expr.alias("side"),
    )


def find_oversized_values(sources: Sources) -> DataFrame:
    """Find strings over their length limit in UTF-16 code units, and line costs that overflow the money type."""
    oversized_text_dfs = (
        sources[table]
        .withColumn("actual_size", utf16_length(column))
        .where(f"actual_size > {max_length}")
        .selectExpr(
            "lista AS table_name" if table == "dominio" else f"'{table}' AS table_name",
            f"'{column}' AS column_name",
            "id",
            "actual_size",
            f"{max_length} AS allowed_size",
        )
        for (table, column), max_length in TEXT_LIMITS.items()
    )
    # Unit costs already fit the money type, so a line cost can overflow only when abs(quantity) > 1.
    lines_df = sources["item_nota_fiscal"].where("quantidade > 1 OR quantidade < -1")
    cost_overflows_df = (
        lookup_join(
            lines_df,
            "id_produto",
            sources["produto"],
            "id",
            "inner",
            sample_from=lines_df,
        )
        .withColumn("cost", line_cost())
        .where(F.isnotnull("cost") & to_money(F.col("cost")).isNull())
        .selectExpr(
            "'item_nota_fiscal' AS table_name",
            "'ValorCustoTotal' AS column_name",
            "id",
            "length(string(floor(abs(round(cost, 2))))) AS actual_size",
            f"{MONEY_INTEGER_DIGITS} AS allowed_size",
        )
    )
    return union_all([*oversized_text_dfs, cost_overflows_df])
