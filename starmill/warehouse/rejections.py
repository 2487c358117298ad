"""Row-level validation checks that flag invalid rows during a load."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmill.functions.text import utf16_length
from starmill.warehouse.model import REJECTION_COLUMNS, Table

# Column holding a candidate row's quarantine record; null if the row is accepted.
REJECTION_COLUMN = "_rejection"

# Row-level constraint types.
REQUIRED = "required"
LENGTH = "length"


@dataclass(frozen=True)
class Check:
    reason: str
    fails: Column
    missing_id: str | None = None


def require_dimension_key(reason: str, dimension: Table, id_column: str) -> Check:
    """Return a check that fails when the dimension lookup on `id_column` found no key."""
    return Check(reason, F.isnull(dimension.key), id_column)


def require_not_null(columns: Sequence[str]) -> Check:
    return Check("null_value", reduce(or_, map(F.isnull, columns)))


def first_rejection(table: Table, *checks: Check) -> Column:
    """Build the quarantine record for the first failed check: source values, reason and missing id."""
    source_columns = [
        name for name in table.quarantine if name not in REJECTION_COLUMNS
    ]
    reason = missing_id = F.lit(None)
    for check in reversed(checks):
        reason = F.when(check.fails, check.reason).otherwise(reason)
        missing_id = F.when(
            check.fails, check.missing_id and F.col(check.missing_id)
        ).otherwise(missing_id)
    record = F.struct(
        *source_columns,
        reason.alias("reason"),
        missing_id.cast("bigint").alias("missing_id"),
    )
    return F.when(reason.isNotNull(), record).alias(REJECTION_COLUMN)


def build_value_constraints(table: Table) -> dict[tuple[str, str], Column]:
    """Return the not-null and max-length violation conditions, keyed by (constraint type, column)."""
    null_checks = {
        (REQUIRED, field.name): F.isnull(field.name)
        for field in table.fields
        if field.required
    }
    length_checks = {
        (LENGTH, field.name): utf16_length(field.name) > field.max_length
        for field in table.fields
        if field.max_length
    }
    return null_checks | length_checks


def violated_constraints(constraints: dict[tuple[str, str], Column]) -> Column:
    """Return an array column with a (constraint, column_name) struct for each constraint the row violates."""
    violations = [
        F.when(
            is_violated,
            F.expr(
                f"struct('{constraint_type}' AS constraint, '{column}' AS column_name)"
            ),
        )
        for (constraint_type, column), is_violated in constraints.items()
    ]
    return F.array_compact(F.array(*violations))
