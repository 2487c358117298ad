"""Membership rules for the customer, seller and supplier dimensions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.operators.joins import union_all
from starmill.sources.operational import Sources

# The values of Tipo_Pessoa.
NATURAL_PERSON = "Pessoa Física"
LEGAL_PERSON = "Pessoa Jurídica"


def consolidate_persons(sources: Sources) -> DataFrame:
    """Return one row per id across the three person tables, with flags for the tables that contain it."""
    return _union_person_tables(sources).groupBy("id").agg(*_person_aggregates())


def is_eligible_customer() -> Column:
    """Return a predicate for `consolidate_persons` rows that are registered and either natural or legal, but not both."""
    return F.expr("is_registered AND is_natural <> is_legal")


def customer_columns() -> list[Column]:
    """Return the customer dimension's columns, derived from `consolidate_persons` rows."""
    is_natural = F.col("is_natural")
    return [
        F.col("id").alias("ClienteID"),
        F.when(is_natural, F.col("nome"))
        .otherwise(F.col("razao_social"))
        .alias("Nome"),
        F.when(is_natural, NATURAL_PERSON).otherwise(LEGAL_PERSON).alias("Tipo_Pessoa"),
    ]


def count_references(df: DataFrame, id_column: str) -> DataFrame:
    """Return (id, source_rows) for each non-null id in `id_column`. Pre-aggregating avoids join skew from hot keys."""
    non_null_df = df.where(F.isnotnull(id_column))
    return non_null_df.groupBy(F.col(id_column).alias("id")).agg(
        F.count("*").alias("source_rows")
    )


def get_buyers(sources: Sources) -> DataFrame:
    """Return the `consolidate_persons` rows for ids referenced as an invoice's customer.

    Persons are filtered before grouping, so a small batch of invoices shuffles only its own buyers.
    """
    buyers_df = _union_person_tables(sources).join(
        count_references(sources["nota_fiscal"], "id_cliente"), "id"
    )
    return buyers_df.groupBy("id", "source_rows").agg(*_person_aggregates())


def customers(sources: Sources) -> DataFrame:
    return get_buyers(sources).where(is_eligible_customer())


def sellers(sources: Sources) -> DataFrame:
    """Return the natural persons referenced as an invoice's seller."""
    return count_references(sources["nota_fiscal"], "id_vendedor").join(
        sources["pessoa_fisica"], "id"
    )


def suppliers(sources: Sources) -> DataFrame:
    """Return every supplier id referenced by a product, with its legal name if available."""
    return count_references(sources["produto"], "id_fornecedor").join(
        sources["pessoa_juridica"], "id", "left"
    )


def _union_person_tables(sources: Sources) -> DataFrame:
    return union_all(
        [
            sources["pessoa"].selectExpr("id", "1 AS in_register"),
            sources["pessoa_fisica"].selectExpr("id", "nome", "1 AS in_natural"),
            sources["pessoa_juridica"].selectExpr(
                "id", "razao_social", "1 AS in_legal"
            ),
        ]
    )


def _person_aggregates() -> list[Column]:
    return [
        F.expr("count(in_register) > 0 AS is_registered"),
        F.expr("count(in_natural) > 0 AS is_natural"),
        F.expr("count(in_legal) > 0 AS is_legal"),
        F.max("nome").alias("nome"),
        F.max("razao_social").alias("razao_social"),
    ]
