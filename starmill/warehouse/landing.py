"""The landing area: copies of live source tables, stored in the same format as warehouse tables."""

from pyspark.sql import SparkSession

from starmill.sources.filesystem import StoragePath
from starmill.sources.operational import CODE_LISTS, CODE_SCHEMA, Sources
from starmill.sources.schemas import SOURCE_SCHEMAS
from starmill.warehouse.model import define_working_table
from starmill.warehouse.store import Warehouse

LANDING_TABLES = {
    name: define_working_table(name, schema, next(iter(schema)))
    for name, schema in (
        SOURCE_SCHEMAS | dict.fromkeys(CODE_LISTS, CODE_SCHEMA)
    ).items()
}
_SOURCE_GLOB = (
    "{"
    + ",".join(
        [*LANDING_TABLES, *(f"{name}.parquet" for name in ("dominio", *CODE_LISTS))]
    )
    + "}"
)


def open_sources(spark: SparkSession, folder: str, **code_tables: str) -> Sources:
    """Open the source tables in a landing area or a folder of plain Parquet tables.

    Accessing a table that is missing or has never been landed fails. Code lists are read from separate
    tables if `code_tables` specifies them, or if the folder has such tables and no `dominio`.
    """
    landing = Warehouse(spark, folder)
    entry_names = set(StoragePath(spark, folder).names(_SOURCE_GLOB))
    landed_tables = [
        landing.open(table)
        for name, table in LANDING_TABLES.items()
        if name in entry_names
    ]
    sources = Sources(
        spark,
        folder,
        {stored.table.name: stored.read() for stored in landed_tables if stored.run},
    )
    table_names = {name.removesuffix(".parquet") for name in entry_names}
    use_code_tables = code_tables or (
        "dominio" not in table_names and table_names.intersection(CODE_LISTS)
    )
    return sources.with_code_tables(**code_tables) if use_code_tables else sources
