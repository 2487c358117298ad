"""Incrementally refresh a published slice after new facts arrive, avoiding a full export."""

import json
from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.functions.dates import (
    date_literal,
    add_days_clamped,
    key_to_date,
    month_number,
    to_month_number,
)
from starmill.operators.joins import lookup_join
from starmill.slices.catalog import REPURCHASE, Lake, Slice
from starmill.sources.filesystem import StoragePath
from starmill.warehouse.model import DIM_CUSTOMER
from starmill.warehouse.store import Warehouse
from starmill.workspace import materialize


def find_affected_months(
    dates_df: DataFrame, horizon: int, start_date: date = date.min
) -> list[int]:
    """Return the month numbers that cover each input date and the `horizon` days before it.

    `dates_df` has a single date column. Months that end before `start_date` are excluded.
    """
    date_col = F.col(dates_df.columns[0])
    lower_bound = date_literal(start_date)
    lookback_start = F.greatest(F.date_sub(date_col, horizon), lower_bound)
    months_df = dates_df.where(date_col >= lower_bound).select(
        F.explode(F.sequence(month_number(lookback_start), month_number(date_col)))
    )
    return sorted(month for (month,) in months_df.distinct().collect())


def find_stale_months(
    slice_def: Slice,
    warehouse: Warehouse,
    published_run: int,
    start_date: date = date.min,
    before: date | None = None,
) -> list[int]:
    """Return the slice months affected by fact rows inserted or updated after `published_run`.

    If `before` is set, only months preceding its month are returned, and partitions beyond their horizon are pruned.
    """
    months_to_scan = (
        range(to_month_number(add_days_clamped(before, slice_def.horizon)) + 1)
        if before
        else None
    )
    changed_df = (
        warehouse.open(slice_def.fact)
        .read(audit=True, months=months_to_scan)
        .where(f"inserted_run > {published_run} OR updated_run > {published_run}")
    )
    months = find_affected_months(
        changed_df.select(key_to_date(F.col(slice_def.day_key)).alias("day")),
        slice_def.horizon,
        start_date,
    )
    return [month for month in months if not before or month < to_month_number(before)]


def republish_months(
    slice_def: Slice, warehouse: Warehouse, lake: Lake, months: list[int]
) -> None:
    """Recompute and overwrite the partitions for `months`, using the facts in those months and their horizons."""
    if months:
        lake[slice_def].replace_months(slice_def.derive_months(warehouse, months))


def count_rows_before(slice_def: Slice, warehouse: Warehouse, cutoff_date: date) -> int:
    """Count a slice's rows in the months preceding the month of `cutoff_date`.

    If counting requires computing labels, monthly counts are cached in the fact table's directory,
    and later calls recompute only the months that subsequent runs may have changed.
    """
    fact_table = warehouse.loaded(slice_def.fact)
    cutoff_month = to_month_number(cutoff_date)
    if slice_def.labels_each_fact_row:
        return fact_table.read(months=range(cutoff_month)).count()

    cache_folder = f"{fact_table.folder}/counts/{slice_def.name}/{cutoff_date:%Y-%m}"
    if latest_file := StoragePath(warehouse.spark, cache_folder).last_name("*.json"):
        cached_run, cached_counts = json.loads(
            StoragePath(warehouse.spark, f"{cache_folder}/{latest_file}").read_text()
        )
        stale_months = find_stale_months(
            slice_def, warehouse, cached_run, before=cutoff_date
        )
        counts = dict(cached_counts) | dict.fromkeys(stale_months, 0)
        slice_df = slice_def.derive_months(warehouse, stale_months)
    else:
        counts = {}
        slice_df = slice_def.derive(warehouse, last=cutoff_date)
    counts.update(
        slice_df.groupBy(month_number(slice_def.day).alias("month"))
        .count()
        .where(F.col("month") < cutoff_month)
        .collect()
    )
    with suppress(FileExistsError):
        cache_entry = json.dumps([fact_table.run, sorted(counts.items())])
        StoragePath(
            warehouse.spark, f"{cache_folder}/{fact_table.run:010d}.json"
        ).create_text(cache_entry)
    return sum(counts.values())


def refresh_repurchase(
    warehouse: Warehouse, lake: Lake, published_run: int, start_date: date = date.min
) -> DataFrame:
    """Refresh the published repurchase slice with the sales fact changes made after `published_run`.

    Returns one row per customer and day that is new or whose line count or label changed.
    """
    stale_months = find_stale_months(REPURCHASE, warehouse, published_run, start_date)

    def summarize_published_days(prefix: str) -> DataFrame:
        grouped = (
            lake[REPURCHASE]
            .read_months(stale_months)
            .groupBy("ClienteKey", "DataVenda")
        )
        return grouped.agg(
            F.count("*").alias(f"{prefix}_lines"),
            F.max(REPURCHASE.target).alias(f"{prefix}_label"),
        )

    previous_df = materialize(summarize_published_days("old"))
    republish_months(REPURCHASE, warehouse, lake, stale_months)
    changed_df = (
        summarize_published_days("new")
        .join(previous_df, ["ClienteKey", "DataVenda"], "left")
        .where("NOT (old_lines <=> new_lines AND old_label <=> new_label)")
    )
    return lookup_join(
        changed_df, "ClienteKey", warehouse.keys(DIM_CUSTOMER), "ClienteKey"
    ).selectExpr(
        "ClienteID",
        "DataVenda",
        "coalesce(old_lines, 0) AS old_lines",
        "new_lines",
        "old_label",
        "new_label",
    )
