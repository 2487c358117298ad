"""Lookback and lookahead windows over a customer's daily history.

The input should be aggregated to one row per customer and day. This bounds each window partition
by the number of calendar days, however skewed sales are towards one customer, and avoids a
quadratic self-join on each customer's sales.
"""

from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Timeline:
    """Window expressions for rows that are unique by the key `owner` and the date column `day`."""

    owner: str
    day: str

    @property
    def window(self) -> WindowSpec:
        return Window.partitionBy(self.owner).orderBy(F.unix_date(self.day))

    def days_to_next(self) -> Column:
        return F.datediff(F.lead(self.day).over(self.window), self.day)

    def days_since_previous(self) -> Column:
        return F.datediff(self.day, F.lag(self.day).over(self.window))

    def days_since_first(self) -> Column:
        return F.datediff(self.day, F.min(self.day).over(self.window))

    def returns_within(self, days: int) -> Column:
        """Return whether the same `owner` has another row 1 to `days` days later. Never null."""
        return F.coalesce(self.days_to_next() <= days, F.lit(False))

    def sum_through(self, value: Column | str, offset: int = 0) -> Column:
        """Return the cumulative sum of `value` through `offset` days from the current row, or zero if empty."""
        frame = self.window.rangeBetween(Window.unboundedPreceding, offset)
        return F.coalesce(F.sum(value).over(frame), F.lit(0))

    def sum_between(self, value: Column | str, start: int, end: int) -> Column:
        """Sum an exact numeric `value` from `start` to `end` days relative to the current row, inclusive.

        Spark recomputes a sliding frame for every row but updates an expanding frame incrementally,
        so subtracting two cumulative sums costs the same for any window length.
        """
        return self.sum_through(value, end) - self.sum_through(value, start - 1)
