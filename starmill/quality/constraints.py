"""Validation of the warehouse against its declared constraints, which Parquet does not enforce."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.operators.joins import lookup_join, union_all
from starmill.warehouse.model import TABLES, Table
from starmill.warehouse.rejections import (
    LENGTH,
    REQUIRED,
    violated_constraints,
    build_value_constraints,
)
from starmill.warehouse.store import Warehouse
from starmill.warehouse.totals import table_totals
from starmill.workspace import materialize

UNIQUE = "unique"
FOREIGN_KEY = "foreign_key"

_VIOLATION_COUNT_COLUMNS = {
    UNIQUE: "repeated_rows",
    FOREIGN_KEY: "orphan_rows",
    REQUIRED: "null_rows",
    LENGTH: "long_rows",
}

# Columns with a unique constraint. Rows store an index into this list instead of the table and column names.
_UNIQUE_COLUMNS = [
    (table, column)
    for table in TABLES
    for column in dict.fromkeys((table.key, table.source_id))
]


def violations(warehouse: Warehouse) -> DataFrame:
    """Return the `table_name`, `key` and violated constraints (`broken`) of each invalid warehouse row.

    A first pass over the key columns finds which constraints fail. Invalid values are computed and
    joined back only for those constraints, so the rows of a valid fact table are never shuffled.
    """
    table_dfs = {table: warehouse.read(table) for table in reversed(TABLES)}
    key_values_df = _extract_key_values(table_dfs)
    failures = _find_failing_constraints(key_values_df)
    candidates_df = key_values_df.where(
        F.col("unique_column").isin([column_index for _, column_index in failures])
    )
    invalid_keys_df = (
        materialize(_find_invalid_key_values(candidates_df)) if failures else None
    )

    def find_table_violations(table: Table, df: DataFrame) -> DataFrame:
        constraints = build_value_constraints(table)
        for kind, column, column_index in _get_key_constraints(table):
            if (kind, column_index) in failures:
                flag_column = f"_{kind}_{column}"
                invalid_values_df = invalid_keys_df.where(
                    f"kind = '{kind}' AND unique_column = {column_index}"
                )
                flagged_df = invalid_values_df.selectExpr(
                    "value", f"true AS {flag_column}"
                )
                df = lookup_join(
                    df, column, flagged_df, "value", sample_from=table_dfs[table]
                )
                constraints[kind, column] = F.col(flag_column)
        return df.where(reduce(or_, constraints.values())).select(
            F.expr(f"'{table.name}' AS table_name"),
            F.expr(f"bigint({table.key}) AS key"),
            violated_constraints(constraints).alias("broken"),
        )

    return union_all(
        find_table_violations(table, df) for table, df in table_dfs.items()
    )


def validate(warehouse: Warehouse, violations_folder: str) -> DataFrame:
    """Write the violations to a new folder and return their counts by table and constraint type."""
    violations_df = violations(warehouse)
    violations_df.write.parquet(violations_folder)
    counts_df = (
        warehouse.spark.read.schema(violations_df.schema)
        .parquet(violations_folder)
        .groupBy("table_name")
        .agg(
            *(
                F.count_if(F.array_contains("broken.constraint", kind)).alias(name)
                for kind, name in _VIOLATION_COUNT_COLUMNS.items()
            )
        )
    )
    return (
        table_totals(warehouse)
        .select("table_name", "row_count")
        .join(counts_df, "table_name", "left")
        .fillna(0)
    )


def _get_key_constraints(table: Table) -> list[tuple[str, str, int]]:
    """Return (kind, column, index into `_UNIQUE_COLUMNS`) for each unique and foreign key constraint.

    For a foreign key, the index identifies the referenced column.
    """
    unique_keys = [
        (UNIQUE, column, index)
        for index, (owner, column) in enumerate(_UNIQUE_COLUMNS)
        if owner is table
    ]
    foreign_keys = [
        (
            FOREIGN_KEY,
            field.name,
            _UNIQUE_COLUMNS.index((field.parent, field.parent.key)),
        )
        for field in table.fields
        if field.parent
    ]
    return unique_keys + foreign_keys


def _extract_key_values(table_dfs: dict[Table, DataFrame]) -> DataFrame:
    """Unpivot all non-null key values, setting `holds` to 1 for unique columns and 0 for foreign keys."""

    def unpivot_keys(table: Table, df: DataFrame) -> DataFrame:
        stack_args = [
            f"{column_index}, bigint({column}), {int(kind == UNIQUE)}"
            for kind, column, column_index in _get_key_constraints(table)
        ]
        return df.selectExpr(
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (unique_column, value, holds)"
        )

    return union_all(unpivot_keys(table, df) for table, df in table_dfs.items()).where(
        "value IS NOT NULL"
    )


def _find_failing_constraints(key_values_df: DataFrame) -> set[tuple[str, int]]:
    """Return the (kind, unique column index) pairs with at least one violation.

    Keys are dense, so they are aggregated into 64-bit bitmaps. With a duplicate, the unique column
    sets fewer bits than it has rows. An orphan foreign key sets a bit that the unique column does not.
    """
    bitmaps_df = key_values_df.groupBy("unique_column", F.shiftright("value", 6)).agg(
        F.sum("holds").alias("holders"),
        F.expr("bit_or(shiftleft(bigint(holds), int(value & 63))) AS held"),
        F.expr("bit_or(shiftleft(1L, int(value & 63))) AS named"),
    )
    kinds_expr = f"array(if(holders > bit_count(held), '{UNIQUE}', NULL), if(named <> held, '{FOREIGN_KEY}', NULL))"
    failures_df = bitmaps_df.selectExpr(
        f"explode({kinds_expr}) AS kind", "unique_column"
    ).where("kind IS NOT NULL")
    return set(map(tuple, failures_df.distinct().collect()))


def _find_invalid_key_values(key_values_df: DataFrame) -> DataFrame:
    """Return the duplicate values of unique columns and the foreign key values with no parent row."""
    return (
        key_values_df.groupBy("unique_column", "value")
        .agg(F.sum("holds").alias("holders"))
        .where("holders <> 1")
        .selectExpr(
            f"if(holders = 0, '{FOREIGN_KEY}', '{UNIQUE}') AS kind",
            "unique_column",
            "value",
        )
    )
