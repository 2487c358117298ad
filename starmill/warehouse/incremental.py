"""Atomically append or merge a batch of candidate rows into a stored table.

Candidates have all table columns except the surrogate key and are unique by source id. For a table
with a quarantine they also have `rejections.REJECTION_COLUMN`. The optional `origin` holds the
source rows they were built from; when given, only that id range of the table is read.

Any missing dates that a batch's date keys reference are added to the calendar before the commit.
"""

import uuid
from collections.abc import Collection, Sequence
from contextlib import ExitStack, nullcontext
from dataclasses import replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.operators.bounds import Bounds
from starmill.operators.id_sets import filter_by_ids
from starmill.operators.numbering import number_by_id
from starmill.operators.skew import fits_broadcast
from starmill.threads import run_concurrently
from starmill.warehouse.calendar import ensure_date_keys, date_key_range_exprs
from starmill.warehouse.model import Table
from starmill.warehouse.rejections import (
    REJECTION_COLUMN,
    violated_constraints,
    build_value_constraints,
)
from starmill.warehouse.store import FileSet, LoadReport, StoredTable
from starmill.workspace import cached, reused

_OUTCOME_COLUMN = "_outcome"
_OUTCOMES = ("inserted", "updated", "unchanged", "skipped")
# Rebalance rejected rows when they are below this fraction of a batch, to avoid one small file per partition.
_SCATTERED_SHARE = 0.2


class BatchRejectedError(Exception):
    """Raised when a strict load finds constraint violations. No rows are loaded."""

    def __init__(self, report: LoadReport, violations: DataFrame, folder: str):
        super().__init__(
            f"{report.table_name}: {report.skipped} of {report.found} rows are bad, see {folder}"
        )
        self.report = report
        self.violations = violations


def above_watermark(target: StoredTable, id_column: str) -> Column:
    """Return a predicate for ids above the highest stored source id. It is always true for an empty table."""
    return F.lit(True) if target.max_id is None else F.col(id_column) > target.max_id


def filter_new_candidates(
    target: StoredTable, candidates_df: DataFrame, origin: DataFrame | None = None
) -> DataFrame:
    """Return the candidates whose source id is not in the target table."""
    source_id = target.table.source_id
    return filter_by_ids(
        candidates_df,
        source_id,
        _read_stored_in_id_range(target, origin),
        source_id,
        "anti",
    )


def filter_new_source_rows(
    target: StoredTable, source_df: DataFrame, exit_stack: ExitStack | None = None
) -> DataFrame:
    """Return source rows whose `id` is not in the target. Filtering early keeps loaded rows out of later joins."""
    return filter_by_ids(
        source_df,
        "id",
        _read_stored_in_id_range(target, source_df),
        target.table.source_id,
        "anti",
        exit_stack,
    )


def append(
    target: StoredTable, candidates_df: DataFrame, cache: bool = True
) -> LoadReport:
    """Append new candidates, continuing the surrogate key sequence in source id order.

    Disable `cache` when the candidates are cheaper to recompute than to cache.
    """
    outcome = F.when(_is_rejected(candidates_df), "skipped").otherwise("inserted")
    return _commit_batch(
        target, "append", candidates_df.withColumn(_OUTCOME_COLUMN, outcome), cache
    )


def append_strict(target: StoredTable, candidates_df: DataFrame) -> LoadReport:
    """Like `append`, but reject the whole batch if any row violates a constraint.

    The rejection is logged, the violations are written under the table's folder, and `BatchRejectedError` is raised.
    """
    table = target.table
    candidate_columns = candidates_df.columns
    constraints = {
        rule: is_violated
        for rule, is_violated in build_value_constraints(table).items()
        if rule[1] in candidate_columns
    }
    is_invalid = reduce(or_, constraints.values(), _is_rejected(candidates_df))
    with reused(candidates_df) as batch_df:
        total_count, invalid_count = batch_df.agg(
            F.count("*"), F.count_if(is_invalid)
        ).first()
        if not invalid_count:
            return append(target, batch_df, cache=False)
        violations_df = batch_df.where(is_invalid).select(
            table.source_id, F.inline_outer(violated_constraints(constraints))
        )
        folder = f"{target.folder}/refused/{target.run + 1:010d}-{uuid.uuid4().hex}"
        violations_df.write.parquet(folder)
    report = target.commit("refused", target, found=total_count, skipped=invalid_count)
    raise BatchRejectedError(
        report,
        candidates_df.sparkSession.read.schema(violations_df.schema).parquet(folder),
        folder,
    )


def merge(
    target: StoredTable, candidates_df: DataFrame, origin: DataFrame | None = None
) -> LoadReport:
    """Insert new candidates and update changed rows, preserving their surrogate keys.

    If the candidates have the table's version column, a row is updated only by a higher version; a
    null stored version counts as 1. Otherwise the stored version is left unchanged. A rejected
    candidate never deletes an existing row.
    """
    table = target.table
    existing_df = _read_stored_in_id_range(target, origin)
    value_columns = [
        name for name in table.schema if name not in (table.key, table.source_id)
    ]
    preserved_columns = [table.key] if table.has_surrogate_key else []
    if table.version in candidates_df.columns:
        stored_value = F.coalesce(table.version, F.lit(1))
        is_changed = F.col(table.version) > F.col("_stored")
    else:
        preserved_columns += [table.version] if table.version else []
        stored_value = F.struct(*value_columns)
        is_changed = ~F.struct(*value_columns).eqNullSafe(F.col("_stored"))
    joined_df = candidates_df.join(
        existing_df.select(
            table.source_id,
            *preserved_columns,
            "inserted_run",
            stored_value.alias("_stored"),
        ),
        table.source_id,
        "left",
    )
    is_new = F.isnull("inserted_run")
    outcome = (
        F.when(_is_rejected(candidates_df), "skipped")
        .when(is_new, "inserted")
        .when(is_changed, "updated")
        .otherwise("unchanged")
    )
    batch_df = joined_df.withColumn(_OUTCOME_COLUMN, outcome).drop("_stored")
    if REJECTION_COLUMN in candidates_df.columns:
        # Quarantine only new ids, so an id is never in both the table and its quarantine.
        batch_df = batch_df.withColumn(
            REJECTION_COLUMN, F.when(is_new, F.col(REJECTION_COLUMN))
        )
    return _commit_batch(target, "merge", batch_df, cache=True)


def upsert_by_keys(
    target: StoredTable,
    df: DataFrame,
    keys: Sequence[str],
    range_key: str,
    months: Collection[int] | None = None,
) -> LoadReport:
    """Upsert derived rows, replacing existing rows that match on `keys`.

    Matching is limited to `months` and to the input's range of `range_key`, which must be one of `keys`.
    """
    with cached(df):
        bounds = Bounds.of(df, range_key)
        if not bounds.count:
            return target.commit("put", target)
        file_set = target.rows.replacing(
            df.select(*keys), target.as_new(df), bounds.covers(range_key), months
        )
    return target.commit(
        "put", replace(target, rows=file_set), found=bounds.count, inserted=bounds.count
    )


def overwrite(target: StoredTable, df: DataFrame) -> LoadReport:
    """Replace all rows in the target table with `df`."""
    file_set = target.rows.only(target.as_new(df))
    row_count = file_set.read().count()
    return target.commit(
        "overwrite",
        replace(target, rows=file_set, gapless=()),
        found=row_count,
        inserted=row_count,
    )


def _read_stored_in_id_range(
    target: StoredTable, origin: DataFrame | None
) -> DataFrame:
    existing_df = target.read(audit=True)
    if origin is None or target.max_id is None or fits_broadcast(existing_df):
        return existing_df
    # Ids above the watermark cannot be in the table yet, so an in-order batch reads no existing rows.
    overlap_bounds = Bounds.of(origin.where(~above_watermark(target, "id")), "id")
    return existing_df.where(overlap_bounds.covers(target.table.source_id))


def _is_rejected(candidates_df: DataFrame) -> Column:
    return (
        F.isnotnull(REJECTION_COLUMN)
        if REJECTION_COLUMN in candidates_df.columns
        else F.lit(False)
    )


def _commit_batch(
    target: StoredTable, action: str, classified_df: DataFrame, cache: bool
) -> LoadReport:
    table = target.table
    with (
        reused(classified_df) if cache else nullcontext(classified_df)
    ) as batch_df, ExitStack() as exit_stack:
        counts, batch_bounds, insert_bounds, date_range = _compute_batch_stats(
            batch_df, table
        )
        write_tasks = {}
        if counts["inserted"] or counts["updated"]:
            write_tasks["rows"] = lambda: _write_rows(
                target,
                batch_df,
                batch_bounds,
                insert_bounds,
                counts["updated"],
                exit_stack,
            )
        if counts["skipped"] or (counts["inserted"] and target.rejected.folders):
            write_tasks["rejected"] = lambda: _write_quarantine(
                target, batch_df, batch_bounds, counts["skipped"]
            )
        if "rows" in write_tasks and table.date_keys:
            accepted_df = batch_df.where(
                F.col(_OUTCOME_COLUMN).isin("inserted", "updated")
            )
            write_tasks["days"] = lambda: ensure_date_keys(
                target.warehouse, accepted_df, table.date_keys, date_range
            )
        write_results = run_concurrently(batch_df.sparkSession, write_tasks)
        write_results.pop("days", None)
    updated_target = replace(
        target,
        **write_results,
        max_id=max(
            (high for high in (target.max_id, insert_bounds.high) if high is not None),
            default=None,
        ),
        max_key=target.max_key + insert_bounds.count if table.has_surrogate_key else 0,
    )
    return target.commit(action, updated_target, found=batch_bounds.count, **counts)


def _compute_batch_stats(
    batch_df: DataFrame, table: Table
) -> tuple[dict[str, int], Bounds, Bounds, Sequence[int | None]]:
    """Compute outcome counts, id bounds of all rows and of inserted rows, and the date range in a single pass."""
    inserted_id_expr = f"if({_OUTCOME_COLUMN} = 'inserted', {table.source_id}, NULL)"
    (
        min_id,
        max_id,
        min_inserted_id,
        max_inserted_id,
        min_date_key,
        max_date_key,
        *counts,
    ) = batch_df.selectExpr(
        *(
            f"{agg_func}({id_expr})"
            for id_expr in (table.source_id, inserted_id_expr)
            for agg_func in ("min", "max")
        ),
        *date_key_range_exprs(
            name for name in table.date_keys if name in batch_df.columns
        ),
        *(f"count_if({_OUTCOME_COLUMN} = '{outcome}')" for outcome in _OUTCOMES),
    ).first()
    outcome_counts = dict(zip(_OUTCOMES, counts))
    batch_bounds = Bounds(sum(counts), min_id, max_id)
    insert_bounds = Bounds(outcome_counts["inserted"], min_inserted_id, max_inserted_id)
    return outcome_counts, batch_bounds, insert_bounds, (min_date_key, max_date_key)


def _write_rows(
    target: StoredTable,
    batch_df: DataFrame,
    batch_bounds: Bounds,
    insert_bounds: Bounds,
    updated_count: int,
    exit_stack: ExitStack,
) -> FileSet:
    table = target.table
    inserts_df = batch_df.where(F.col(_OUTCOME_COLUMN) == "inserted")
    if table.has_surrogate_key:
        inserts_df = number_by_id(
            inserts_df.drop(table.key),
            table.source_id,
            table.key,
            target.max_key,
            insert_bounds,
            exit_stack,
        )
        if not table.dated_by:
            # Sort so id range scans can skip data using Parquet statistics. Date-partitioned rows are sorted on write.
            inserts_df = inserts_df.sortWithinPartitions(table.source_id)
    inserts_df = target.as_new(inserts_df)
    if not updated_count:
        return target.rows.plus(inserts_df)
    updates_df = batch_df.where(F.col(_OUTCOME_COLUMN) == "updated").withColumn(
        "updated_run", F.lit(target.run + 1)
    )
    return target.rows.replacing(
        updates_df.select(table.source_id),
        inserts_df.unionByName(updates_df),
        batch_bounds.covers(table.source_id),
    )


def _write_quarantine(
    target: StoredTable, batch_df: DataFrame, batch_bounds: Bounds, skipped_count: int
) -> FileSet:
    """Upsert the batch's rejections into the quarantine by id, and remove ids that are no longer rejected."""
    rejected_df = batch_df.where(F.isnotnull(REJECTION_COLUMN)).select(
        f"{REJECTION_COLUMN}.*"
    )
    if skipped_count < batch_bounds.count * _SCATTERED_SHARE:
        rejected_df = rejected_df.hint("rebalance")
    # An in-order batch has ids above all previously quarantined ones, so no per-id comparison is needed.
    if (
        target.rejected.folders
        and target.rejected.read().where(batch_bounds.covers("id")).isEmpty()
    ):
        return target.rejected.plus(rejected_df) if skipped_count else target.rejected
    batch_ids_df = batch_df.select(F.col(target.table.source_id).alias("id"))
    return target.rejected.replacing(
        batch_ids_df, rejected_df if skipped_count else None, batch_bounds.covers("id")
    )
