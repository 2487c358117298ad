"""Exact decimal arithmetic for monetary amounts, which are never converted to floating point."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"
QUANTITY_TYPE = "decimal(18,4)"
TOTAL_TYPE = "decimal(38,2)"


def to_money(amount: Column) -> Column:
    """Cast an amount to `MONEY_TYPE`, rounding to cents half away from zero. Return null on overflow."""
    return amount.try_cast(MONEY_TYPE)


def coalesce_amount(amount: Column | str) -> Column:
    """Cast an amount to `TOTAL_TYPE`, replacing null with zero."""
    return F.coalesce(amount, F.lit(0)).cast(TOTAL_TYPE)


def sum_amount(amount: Column | str) -> Column:
    """Return the exact sum of a group's amounts, or zero if there are no non-null values."""
    return coalesce_amount(F.sum(amount))
