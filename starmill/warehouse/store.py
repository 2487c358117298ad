"""Parquet storage for warehouse tables, with atomic commits.

A load writes new folders that are not yet visible to readers, then commits by creating one small log
file with the table's active folders and the load report. Rows, quarantine, watermark and report
become visible atomically, and a concurrent writer committing the same run fails.
Data files are immutable, so a DataFrame is a snapshot of the table at the time it was opened.

    <warehouse>/<table>/rows/load=<id>/*.parquet, or for a partitioned table .../month=<yyyymm>/*.parquet
    <warehouse>/<table>/quarantine/load=<id>/*.parquet
    <warehouse>/<table>/log/<run>.json
"""

import json
import logging
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starmill.operators.id_sets import filter_by_ids
from starmill.sources.filesystem import StoragePath
from starmill.sources.schemas import Schema, conform_to_schema, to_ddl, create_empty_df
from starmill.warehouse.model import TABLES, Table
from starmill.workspace import new_temp_path

log = logging.getLogger(__name__)

# Stored with every row: the table run that inserted it and the last run that updated it, if any.
AUDIT_COLUMNS = {"inserted_run": "int", "updated_run": "int"}

# Marker file for a warehouse whose restore has started but not completed.
RESTORING_MARKER = "_RESTORING"

# Partitioned tables are sorted by id, which Parquet's delta encodings store in a few bits. Dimensions keep
# the default encoding, because Spark uses their file size to decide whether to broadcast them.
_DATED_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
}

REPORT_SCHEMA = {
    "table_name": "string",
    "run": "int",
    "action": "string",
    "last_id": "bigint",
    "max_key": "bigint",
    "found": "bigint",
    "inserted": "bigint",
    "updated": "bigint",
    "unchanged": "bigint",
    "skipped": "bigint",
}


class TableNotLoadedError(LookupError):
    """Raised when a required table has no committed load or is still being restored."""


@dataclass(frozen=True)
class LoadReport:
    """Metrics for one run. `last_id` is the watermark before the run, `max_key` the highest key after it."""

    table_name: str
    run: int
    action: str
    last_id: int
    max_key: int
    found: int = 0
    inserted: int = 0
    updated: int = 0
    unchanged: int = 0
    skipped: int = 0


@dataclass(frozen=True)
class FileSet:
    """Parquet files under `root`. `folders` maps each folder to the relative paths of its superseded files.

    If `dated_by` is set, each folder is partitioned by that column's month and files are sorted by `sorted_by`.
    """

    spark: SparkSession
    root: str
    schema: Schema
    folders: Mapping[str, Sequence[str]] = field(default_factory=dict)
    dated_by: str | None = None
    sorted_by: Sequence[str] = ()

    def read(self, months: Collection[int] | None = None) -> DataFrame:
        """Read all rows, or prune to the partitions in `months`, given as `dates.month_number` values."""
        return (
            self._scan(months).drop("load", "month")
            if self.folders
            else create_empty_df(self.spark, self.schema)
        )

    def plus(self, df: DataFrame, observation: Observation | None = None) -> "FileSet":
        """Append `df` as a new folder. Its rows are not visible until the returned file set is committed.

        `observation` receives the row count as the metric 'rows'.
        """
        df = conform_to_schema(df, self.schema)
        if self.dated_by:
            column = self.dated_by
            month = (
                f"year({column}) * 100 + month({column})"
                if self.schema[column] == "date"
                else f"{column} div 100"
            )
            # Rebalance so that a small partition becomes one file and a large one is split across tasks.
            df = df.selectExpr("*", f"int({month}) AS month").hint("rebalance", "month")
        if observation is not None:
            # Observe after the last shuffle, where retried tasks are not double-counted.
            df = df.observe(observation, F.count("*").alias("rows"))
        return self._with_folder(df)

    def only(self, df: DataFrame, observation: Observation | None = None) -> "FileSet":
        """Like `plus`, but overwrite all existing rows instead of appending."""
        return replace(self, folders={}).plus(df, observation)

    def copy_of(self, source: "FileSet") -> "FileSet":
        """Overwrite from a file set with the same layout. It is already partitioned, so no shuffle is needed."""
        return replace(self, folders={})._with_folder(source._scan(None).drop("load"))

    def replacing(
        self,
        delete_keys_df: DataFrame,
        new_df: DataFrame | None,
        predicate: Column,
        months: Collection[int] | None = None,
    ) -> "FileSet":
        """Return a file set without the rows matching `delete_keys_df` on its columns, plus `new_df` if given.

        Only files with matching rows are rewritten. All such rows must satisfy `predicate`,
        which enables data skipping via Parquet statistics, just as `months` enables partition pruning.
        """
        files = (
            self._files_with(delete_keys_df, predicate, months) if self.folders else []
        )
        if not files:
            return self if new_df is None else self.plus(new_df)
        folders = {
            folder: list(superseded) for folder, superseded in self.folders.items()
        }
        for folder, name in files:
            folders[folder].append(name)
        for folder in {folder for folder, _ in files}:
            if len(folders[folder]) == self._files_in(folder):
                del folders[folder]
        affected_df = (
            self._scan(months)
            .where(self._file_is_among([name for _, name in files]))
            .drop("load", "month")
        )
        retained_df = _filter_by_keys(affected_df, delete_keys_df, "anti")
        output_df = (
            retained_df
            if new_df is None
            else retained_df.unionByName(conform_to_schema(new_df, self.schema))
        )
        return replace(self, folders=folders).plus(output_df)

    def unused_folders(self) -> list[str]:
        """Return the folders under `root` that this file set does not reference."""
        names = StoragePath(self.spark, self.root).names("*")
        return [f"{self.root}/{name}" for name in names if name not in self.folders]

    def file_count(self) -> int:
        return sum(
            self._files_in(folder) - len(superseded)
            for folder, superseded in self.folders.items()
        )

    def _with_folder(self, df: DataFrame) -> "FileSet":
        name = f"load={uuid.uuid4().hex}"
        writer = df.write
        if self.dated_by:
            sorted_df = df.sortWithinPartitions("month", *self.sorted_by)
            writer = sorted_df.write.partitionBy("month").options(
                **_DATED_PARQUET_OPTIONS
            )
        writer.parquet(f"{self.root}/{name}")
        return replace(self, folders={**self.folders, name: []})

    def _scan(self, months: Collection[int] | None) -> DataFrame:
        schema = {
            **self.schema,
            "load": "string",
            **({"month": "int"} if self.dated_by else {}),
        }
        reader = self.spark.read.schema(to_ddl(schema)).option("basePath", self.root)
        df = reader.parquet(*(f"{self.root}/{name}" for name in self.folders))
        if months is not None:
            month_number = F.expr("month div 100 * 12 + month % 100 - 1")
            is_range = isinstance(months, range)
            df = df.where(
                month_number.between(months.start, months.stop - 1)
                if is_range
                else month_number.isin(*months)
            )
        superseded = [name for names in self.folders.values() for name in names]
        return df.where(~self._file_is_among(superseded)) if superseded else df

    def _file_is_among(self, names: Sequence[str]) -> Column:
        """Build a file path filter. Spark applies it to the file listing, so excluded files are never opened."""
        names_sql = ", ".join(f"'{name}'" for name in names)
        return F.expr(
            f"substring_index(_metadata.file_path, '/', {-2 if self.dated_by else -1}) IN ({names_sql})"
        )

    def _files_in(self, folder: str) -> int:
        return StoragePath(self.spark, f"{self.root}/{folder}").count(
            "*/*.parquet" if self.dated_by else "*.parquet"
        )

    def _files_with(
        self, keys_df: DataFrame, predicate: Column, months: Collection[int] | None
    ) -> list[list[str]]:
        candidates_df = (
            self._scan(months)
            .where(predicate)
            .select(*keys_df.columns, "_metadata.file_path")
        )
        paths_df = (
            _filter_by_keys(candidates_df, keys_df, "semi")
            .select("file_path")
            .distinct()
        )
        return [
            path[path.rindex("load=") :].split("/", 1) for (path,) in paths_df.collect()
        ]


@dataclass(frozen=True)
class StoredTable:
    """A snapshot of a table as of run number `run`; run 0 is the empty table.

    `max_id` and `max_key` are the highest stored source id and surrogate key. They are computed
    at write time, so frequent loads do not have to scan the table for them.
    For the same reason, the calendar stores `gapless`: the first and last key of a fully covered date range.
    """

    warehouse: "Warehouse"
    table: Table
    rows: FileSet
    rejected: FileSet
    run: int = 0
    max_id: int | None = None
    max_key: int = 0
    gapless: Sequence[int] = ()

    @property
    def folder(self) -> str:
        return f"{self.warehouse.folder}/{self.table.name}"

    def read(
        self, audit: bool = False, months: Collection[int] | None = None
    ) -> DataFrame:
        df = self.rows.read(months)
        return (
            df
            if audit
            else df.drop(
                *(name for name in self.rows.schema if name not in self.table.schema)
            )
        )

    def as_new(self, df: DataFrame) -> DataFrame:
        """Add audit columns that mark the rows as inserted by the next run."""
        audit = {"inserted_run": F.lit(self.run + 1), "updated_run": F.lit(None)}
        if self.table.version and self.table.version not in df.columns:
            audit[self.table.version] = F.lit(None)
        return df.withColumns(audit)

    def commit(self, action: str, after: "StoredTable", **counts: int) -> LoadReport:
        """Commit `after` as the next run. Fails if another writer has already committed that run."""
        report = LoadReport(
            self.table.name,
            self.run + 1,
            action,
            self.max_id or 0,
            after.max_key,
            **counts,
        )
        if self.warehouse.before_commit:
            self.warehouse.before_commit(after, report)
        entry = {
            **asdict(report),
            "max_id": after.max_id,
            "gapless": after.gapless,
            "rows": after.rows.folders,
            "rejected": after.rejected.folders,
        }
        entry_file = StoragePath(
            self.warehouse.spark, f"{self.folder}/log/{report.run:010d}.json"
        )
        entry_file.create_text(json.dumps(entry))
        log.info("%s", report)
        return report


@dataclass(frozen=True)
class Warehouse:
    """A collection of tables stored under one folder.

    The `before_commit` hook receives each run's snapshot and report after the data is written but
    before it is visible. It can audit them and abort the run by raising. During a restore, only the
    instance with `is_restorer` set can open tables.
    """

    spark: SparkSession
    folder: str
    before_commit: Callable[[StoredTable, LoadReport], None] | None = None
    is_restorer: bool = False

    @classmethod
    def at(cls, spark: SparkSession, folder: str | None = None) -> "Warehouse":
        """Return the warehouse in `folder`, or a new, empty one in the shared working folder."""
        return cls(spark, folder or new_temp_path(spark, "warehouse"))

    def open(self, table: Table) -> StoredTable:
        """Return the table's latest committed snapshot."""
        if (
            not self.is_restorer
            and StoragePath(self.spark, f"{self.folder}/{RESTORING_MARKER}").exists()
        ):
            raise TableNotLoadedError(
                f"The restore of {self.folder} has not ended. If it was stopped, start it again."
            )
        folder = f"{self.folder}/{table.name}"
        schema = {
            **table.schema,
            **AUDIT_COLUMNS,
            **({table.version: "int"} if table.version else {}),
        }
        sort_columns = [table.source_id or table.fields[0].name]
        rows = FileSet(
            self.spark,
            f"{folder}/rows",
            schema,
            dated_by=table.dated_by,
            sorted_by=sort_columns,
        )
        rejected = FileSet(self.spark, f"{folder}/quarantine", table.quarantine)
        latest_log_file = StoragePath(self.spark, f"{folder}/log").last_name("*.json")
        if latest_log_file is None:
            return StoredTable(self, table, rows, rejected)
        entry = json.loads(
            StoragePath(self.spark, f"{folder}/log/{latest_log_file}").read_text()
        )
        rows = replace(rows, folders=entry["rows"])
        rejected = replace(rejected, folders=entry["rejected"])
        stats = entry["max_id"], entry["max_key"], entry.get("gapless", ())
        return StoredTable(self, table, rows, rejected, entry["run"], *stats)

    def read(self, table: Table, audit: bool = False) -> DataFrame:
        return self.open(table).read(audit)

    def loaded(self, table: Table) -> StoredTable:
        """Like `open`, but raise if the table was never loaded instead of treating it as empty."""
        snapshot = self.open(table)
        if not snapshot.run:
            raise TableNotLoadedError(
                f"{table.name} has never been loaded in {self.folder}"
            )
        return snapshot

    def keys(self, dimension: Table) -> DataFrame:
        """Return a dimension's mapping from source id to surrogate key."""
        return self.read(dimension).select(dimension.source_id, dimension.key)

    def quarantine(self, table: Table) -> DataFrame:
        """Return the rejected source rows that have not been loaded since, with their rejection reasons."""
        return self.open(table).rejected.read()

    def exists(self, *tables: Table) -> bool:
        """Return whether any of `tables` has a committed run. Checks all tables if none are given."""
        names = ",".join(table.name for table in tables) or "*"
        return StoragePath(self.spark, self.folder).count(f"{{{names}}}/log/*.json") > 0

    def load_log(self) -> DataFrame:
        """Return one load report per committed run, across all tables."""
        folders = (
            f"{self.folder}/{name}/log"
            for name in StoragePath(self.spark, self.folder).names("*")
        )
        log_folders = [
            folder for folder in folders if StoragePath(self.spark, folder).exists()
        ]
        if not log_folders:
            return create_empty_df(self.spark, REPORT_SCHEMA)
        return self.spark.read.schema(to_ddl(REPORT_SCHEMA)).json(
            log_folders, pathGlobFilter="*.json"
        )

    def register_views(self) -> None:
        """Register each loaded table's current snapshot as a temp view with the table's name."""
        for snapshot in map(self.open, reversed(TABLES)):
            if snapshot.run:
                snapshot.read().createOrReplaceTempView(snapshot.table.name)
            else:
                self.spark.catalog.dropTempView(snapshot.table.name)


def _filter_by_keys(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Filter `df` with a 'semi' or 'anti' join on all columns of `keys_df`."""
    (column, data_type), *other_columns = keys_df.dtypes
    if data_type == "bigint" and not other_columns:
        return filter_by_ids(df, column, keys_df, column, how)
    return df.join(keys_df, keys_df.columns, how)
