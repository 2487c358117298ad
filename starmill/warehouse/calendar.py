"""The calendar dimension, extended as needed to cover every date key in the warehouse."""

import threading
from collections.abc import Callable, Iterable, Sequence
from contextlib import suppress
from dataclasses import replace
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.functions.dates import (
    SENTINEL_DATE,
    date_key,
    to_date_key,
    key_to_date,
    strict_key_to_date,
)
from starmill.operators.bounds import Bounds
from starmill.operators.joins import union_all
from starmill.sources.operational import Sources
from starmill.warehouse.model import DIM_CALENDAR
from starmill.warehouse.store import LoadReport, Warehouse
from starmill.workspace import cached

# The source columns that are converted to date keys.
DATE_COLUMNS = {
    "nota_fiscal": ("data_venda",),
    "parcela": ("vencimento",),
    "conta_receber": ("vencimento", "data_recebimento"),
    "conta_pagar": ("emissao", "vencimento", "data_pagamento"),
}

MONTH_NAMES = {
    "pt": "Janeiro Fevereiro Março Abril Maio Junho Julho Agosto Setembro Outubro Novembro Dezembro",
    "en": "January February March April May June July August September October November December",
}
WEEKDAY_NAMES = {
    "pt": "Segunda-feira Terça-feira Quarta-feira Quinta-feira Sexta-feira Sábado Domingo",
    "en": "Monday Tuesday Wednesday Thursday Friday Saturday Sunday",
}
SATURDAY = 5

# A single due date of 9999-12-31 extends the calendar to three million days.
_DAYS_PER_TASK = 250_000
# Serializes calendar access across concurrent loads, so that each sees the dates the others have added.
_calendar_lock = threading.RLock()


def build_calendar_attributes(dates_df: DataFrame, language: str = "pt") -> DataFrame:
    """Derive the calendar dimension's columns from the date column `Data`."""
    return dates_df.select(
        date_key("Data").alias("DateKey"),
        "Data",
        F.dayofmonth("Data").alias("Dia"),
        F.month("Data").alias("Mes"),
        F.year("Data").alias("Ano"),
        F.split(F.lit(MONTH_NAMES[language]), " ")[F.month("Data") - 1].alias(
            "NomeMes"
        ),
        F.split(F.lit(WEEKDAY_NAMES[language]), " ")[F.weekday("Data")].alias(
            "NomeDiaSemana"
        ),
        F.quarter("Data").alias("Trimestre"),
        (F.weekday("Data") >= SATURDAY).alias("SeFimSemana"),
    )


def extend_calendar(
    sources: Sources,
    warehouse: Warehouse,
    table_names: Iterable[str] = tuple(DATE_COLUMNS),
    language: str = "pt",
) -> LoadReport:
    """Insert the sentinel date and every date from the source tables' earliest to latest, where missing."""
    date_bounds = F.min(F.array_min("days")), F.max(F.array_max("days"))
    with _calendar_lock:
        dates_df = _scan_source_dates(
            sources, table_names, warehouse.open(DIM_CALENDAR).gapless
        )
        first_day, last_day, *key_range = dates_df.select(
            *map(F.unix_date, date_bounds), *map(date_key, date_bounds)
        ).first()
        epoch_days = range(0) if first_day is None else range(first_day, last_day + 1)
        return add_days(
            warehouse,
            _generate_days_with_sentinel(sources.spark, epoch_days),
            language,
            key_range if epoch_days else (),
        )


def date_key_range_exprs(columns: Iterable[str]) -> list[str]:
    """Return SQL aggregates for the min and max date key across the columns, excluding the sentinel date."""
    key_exprs = ", ".join(
        [
            "int(NULL)",
            *(f"nullif({column}, {to_date_key(SENTINEL_DATE)})" for column in columns),
        ]
    )
    return [f"{bound}(array_{bound}(array({key_exprs})))" for bound in ("min", "max")]


def ensure_date_keys(
    warehouse: Warehouse,
    df: DataFrame,
    columns: Iterable[str],
    key_range: Sequence[int | None],
) -> None:
    """Insert any dates that the given date key columns reference but the stored calendar is missing.

    If the calendar is known to cover `key_range` (see `date_key_range_exprs`), neither it nor `df` is scanned.
    """
    with _calendar_lock:
        calendar = warehouse.open(DIM_CALENDAR)
    if calendar.gapless and all(
        calendar.gapless[0] <= key <= calendar.gapless[1]
        for key in filter(None, key_range)
    ):
        return
    keys_df = df.select(F.explode(F.array(*columns)).alias("DateKey")).where(
        "DateKey IS NOT NULL"
    )
    with cached(
        keys_df.distinct().join(calendar.read(), "DateKey", "anti")
    ) as missing_df:
        if missing_df.count():
            add_days(
                warehouse,
                missing_df.select(strict_key_to_date(F.col("DateKey")).alias("Data")),
            )


def add_days(
    warehouse: Warehouse,
    dates_df: DataFrame,
    language: str = "pt",
    contiguous_range: Sequence[int] = (),
) -> LoadReport:
    """Insert the dates in the column `Data` that are missing from the calendar. Existing rows never change.

    The dates must be distinct. If they include the sentinel date and a contiguous date range,
    `contiguous_range` may give that range's first and last key.
    """
    while True:
        # If another application commits first, retry against the updated calendar.
        with _calendar_lock, suppress(FileExistsError):
            stored_table = warehouse.open(DIM_CALENDAR)
            updated_table = replace(
                stored_table,
                gapless=_merge_periods(stored_table.gapless, contiguous_range),
            )
            missing_df = build_calendar_attributes(dates_df, language).join(
                stored_table.read().select("DateKey"), "DateKey", "anti"
            )
            missing_bounds = Bounds.of(missing_df, "DateKey")
            if missing_bounds.count:
                data_files = stored_table.rows.plus(stored_table.as_new(missing_df))
                updated_table = replace(
                    updated_table,
                    rows=data_files,
                    max_id=max(missing_bounds.high, stored_table.max_id or 0),
                )
            return stored_table.commit(
                "append",
                updated_table,
                found=missing_bounds.count,
                inserted=missing_bounds.count,
            )


def _scan_source_dates(
    sources: Sources, table_names: Iterable[str], contiguous_range: Sequence[int]
) -> DataFrame:
    """Return the source tables' dates in the array column `days`.

    Rows entirely within `contiguous_range` are represented by its first date. They cannot add new
    dates, so the scans skip them using Parquet statistics.
    """
    source_dfs = {name: sources[name] for name in table_names}

    def select_dates_where_any(predicate: Callable[[str], Column]) -> DataFrame:
        return union_all(
            df.where(reduce(or_, map(predicate, DATE_COLUMNS[name]))).select(
                F.array(*DATE_COLUMNS[name]).alias("days")
            )
            for name, df in source_dfs.items()
        )

    if (
        not contiguous_range
        or contiguous_range[0] < to_date_key(date.min)
        or contiguous_range[1] > to_date_key(date.max)
    ):
        return select_dates_where_any(lambda _: F.lit(True))
    start_date, end_date = (key_to_date(F.lit(key)) for key in contiguous_range)
    out_of_range_df = select_dates_where_any(
        lambda column: ~F.col(column).between(start_date, end_date)
    )
    if (
        select_dates_where_any(
            lambda column: F.col(column).between(start_date, end_date)
        ).head()
        is None
    ):
        return out_of_range_df
    return out_of_range_df.union(
        sources.spark.range(1, numPartitions=1).select(F.array(start_date))
    )


def _generate_days_with_sentinel(spark: SparkSession, epoch_days: range) -> DataFrame:
    sentinel_day = (SENTINEL_DATE - date(1970, 1, 1)).days
    day_ranges = (
        [epoch_days]
        if sentinel_day in epoch_days
        else [epoch_days, range(sentinel_day, sentinel_day + 1)]
    )
    days_df = union_all(
        spark.range(days.start, days.stop, 1, len(days) // _DAYS_PER_TASK + 1)
        for days in day_ranges
    )
    return days_df.selectExpr("date_from_unix_date(int(id)) AS Data")


def _merge_periods(old_range: Sequence[int], new_range: Sequence[int]) -> Sequence[int]:
    """Merge two date key ranges if they overlap. Otherwise return `new_range`, or `old_range` if it is empty."""
    if (
        old_range
        and new_range
        and old_range[0] <= new_range[1]
        and new_range[0] <= old_range[1]
    ):
        return min(old_range[0], new_range[0]), max(old_range[1], new_range[1])
    return new_range or old_range
