"""Create dated warehouse backups and restore them to a location with no existing warehouse."""

from dataclasses import replace
from datetime import date
from functools import partial

from starmill.sources.filesystem import StoragePath
from starmill.threads import run_concurrently
from starmill.warehouse.model import TABLES
from starmill.warehouse.store import RESTORING_MARKER, FileSet, StoredTable, Warehouse

_COMPLETE_MARKER = "_COMPLETE"
_RESTORED_MARKER = "_RESTORED"


def back_up(warehouse: Warehouse, backup_root: str, backup_date: date) -> str:
    """Copy all committed tables to `<backup_root>/<yyyy-mm-dd>` and return that path.

    The backup shares no files with the warehouse. A completed backup for that date is left unchanged;
    an interrupted one is redone.
    """
    backup_path = f"{backup_root}/{backup_date.isoformat()}"
    marker = StoragePath(warehouse.spark, f"{backup_path}/{_COMPLETE_MARKER}")
    if not marker.exists():
        _copy_tables(warehouse, Warehouse(warehouse.spark, backup_path))
        marker.create_text(warehouse.folder)
    return backup_path


def restore(backup_path: str, target: Warehouse) -> bool:
    """Restore a backup, including watermarks and keys. Does nothing and returns False if `target` exists.

    No table can be opened until all are restored. An interrupted restore is completed by the next call.
    """
    marker = StoragePath(target.spark, f"{target.folder}/{RESTORING_MARKER}")
    if not marker.exists() and target.exists():
        return False
    if not StoragePath(target.spark, f"{backup_path}/{_COMPLETE_MARKER}").exists():
        raise FileNotFoundError(f"No complete backup in {backup_path}")
    backup_uri = StoragePath(target.spark, backup_path).uri()
    if not marker.exists():
        marker.create_text(backup_uri)
    if marker.read_text() != backup_uri:
        raise FileExistsError(
            f"{target.folder} is being restored from {marker.read_text()}"
        )
    _copy_tables(
        Warehouse(target.spark, backup_path), replace(target, is_restorer=True)
    )
    marker.rename(f"{target.folder}/{_RESTORED_MARKER}")
    return True


def _copy_tables(source: Warehouse, target: Warehouse) -> None:
    # Open fact tables first and commit them last, so the copy never has facts without their
    # dimension rows, even if loads run concurrently or the copy is interrupted.
    source_tables = [
        stored_table
        for stored_table in map(source.open, reversed(TABLES))
        if stored_table.run
    ][::-1]
    target_tables = {
        stored_table.table.name: target.open(stored_table.table)
        for stored_table in source_tables
    }
    copy_jobs = {
        stored_table.table.name: partial(
            _write_table_copy, stored_table, target_tables[stored_table.table.name]
        )
        for stored_table in source_tables
    }
    for name, copied_table in run_concurrently(source.spark, copy_jobs).items():
        # Continue from the source table's run number, because the copied rows reference its runs.
        replace(
            target_tables[name], run=max(target_tables[name].run, copied_table.run)
        ).commit("copy", copied_table)


def _write_table_copy(original: StoredTable, place: StoredTable) -> StoredTable:
    def copy_files(source_files: FileSet, target_files: FileSet) -> FileSet:
        return (
            target_files.copy_of(source_files) if source_files.folders else source_files
        )

    return replace(
        original,
        rows=copy_files(original.rows, place.rows),
        rejected=copy_files(original.rejected, place.rejected),
    )
