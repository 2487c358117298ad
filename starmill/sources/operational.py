"""Access to the operational source tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.operators.joins import union_all
from starmill.sources.schemas import SOURCE_SCHEMAS, to_ddl

# The three code lists in the `dominio` lookup table.
CATEGORIES = "categoria"
PAYMENT_FORMS = "forma_pagamento"
TITLE_STATUSES = "situacao_titulo"
CODE_LISTS = (CATEGORIES, PAYMENT_FORMS, TITLE_STATUSES)
# A source may also store each code list in a separate table.
CODE_SCHEMA = {"id": "bigint", "descricao": "string"}


@dataclass(frozen=True)
class Sources:
    """A directory of source tables, each stored as a Parquet file or directory named `<name>.parquet`.

    A table must not change while a job reads it, so snapshot live databases with `plans.extract`.
    Any table can be overridden with a DataFrame, such as a micro-batch or quarantined rows.
    """

    spark: SparkSession
    folder: str
    swapped: Mapping[str, DataFrame] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        if name in self.swapped:
            return self.swapped[name]
        return self.spark.read.schema(to_ddl(SOURCE_SCHEMAS[name])).parquet(
            self.path(name)
        )

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def code_list(self, name: str) -> DataFrame:
        """Return the (id, descricao) rows of one code list in `dominio`."""
        return self["dominio"].where(F.col("lista") == name).select("id", "descricao")

    def with_code_tables(self, **paths: str) -> "Sources":
        """Return a copy with `dominio` replaced by the union of three separate code tables.

        Each code list is read from the Parquet path passed under its name, falling back to the source table
        of that name. A missing table fails the job.
        """

        def read_code_table(name: str) -> DataFrame:
            if name in self.swapped and name not in paths:
                return self.swapped[name]
            return self.spark.read.schema(to_ddl(CODE_SCHEMA)).parquet(
                paths.get(name, self.path(name))
            )

        if unknown_names := set(paths) - set(CODE_LISTS):
            raise ValueError(f"No such code list: {', '.join(sorted(unknown_names))}")
        code_list_dfs = (
            read_code_table(name).select("id", F.lit(name).alias("lista"), "descricao")
            for name in CODE_LISTS
        )
        return self.swap(dominio=union_all(code_list_dfs))

    def swap(self, **tables: DataFrame) -> "Sources":
        """Return a copy with the named tables overridden."""
        return replace(self, swapped={**self.swapped, **tables})

    def where(self, name: str, condition: Column) -> "Sources":
        """Return a copy with a filter applied to one table."""
        return self.swap(**{name: self[name].where(condition)})
