"""Helpers for building small tables and comparing results."""

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from starmill.sources.schemas import SOURCE_SCHEMAS, Schema

# Maps each Spark type to its Arrow type and a parser for test literals.
_TYPES = {
    "bigint": (pa.int64(), int),
    "int": (pa.int32(), int),
    "string": (pa.string(), str),
    "date": (pa.date32(), lambda value: date.fromisoformat(str(value))),
    "timestamp_ntz": (
        pa.timestamp("us"),
        lambda value: datetime.fromisoformat(str(value)),
    ),
    "decimal(18,2)": (pa.decimal128(18, 2), lambda value: Decimal(str(value))),
    "decimal(18,4)": (pa.decimal128(18, 4), lambda value: Decimal(str(value))),
}
_SPARK_NAMES = {
    "integer": "int",
    "hugeint": "bigint",
    "varchar": "string",
    "timestamp": "timestamp_ntz",
}


def create_arrow_table(schema: Schema, rows: Sequence[Sequence]) -> pa.Table:
    """Build an Arrow table from rows. Dates and decimals may be given as strings or numbers."""
    columns = {}
    for index, (name, dtype) in enumerate(schema.items()):
        arrow_type, parse = _TYPES[dtype]
        columns[name] = pa.array(
            [None if row[index] is None else parse(row[index]) for row in rows],
            arrow_type,
        )
    return pa.table(columns)


def write_parquet_file(path: Path, schema: Schema, rows: Sequence[Sequence]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(schema, rows), path)


def write_sources(directory: Path, tables: dict[str, Sequence[Sequence]]) -> str:
    """Write all source tables to a directory. Tables missing from `tables` are written empty."""
    for name, schema in SOURCE_SCHEMAS.items():
        write_parquet_file(directory / f"{name}.parquet", schema, tables.get(name, []))
    return str(directory)


def create_df(
    spark: SparkSession, schema: Schema, rows: Sequence[Sequence]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows))


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect all columns, or the given SQL expressions, as tuples sorted with nulls first."""
    rows = (df.selectExpr(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def to_multiset(rows: Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset, rounding floats to nine significant digits."""
    return Counter(
        tuple(float(f"{cell:.9g}") if isinstance(cell, float) else cell for cell in row)
        for row in rows
    )


def run_duckdb_query(
    source_dir: str, query: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query over the source tables and return its (column name, Spark type) pairs and rows."""
    with duckdb.connect() as connection:
        for name in SOURCE_SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{source_dir}/{name}.parquet'")
        result = connection.sql(query)
        dtypes = (
            _SPARK_NAMES.get(dtype, dtype)
            for dtype in (str(dtype).lower() for dtype in result.types)
        )
        return list(zip(result.columns, dtypes)), result.fetchall()


def assert_matches_duckdb(df: DataFrame, source_dir: str, query: str) -> None:
    """Assert that column names, types and rows match the DuckDB query result.

    The two engines widen decimal sums differently, so decimal types are compared by scale only.
    """

    def strip_precision(columns: list[tuple[str, str]]) -> list[tuple[str, str]]:
        return [(name, re.sub(r"\(\d+,", "(", dtype)) for name, dtype in columns]

    expected_columns, expected_rows = run_duckdb_query(source_dir, query)
    assert strip_precision(df.dtypes) == strip_precision(expected_columns)
    assert to_multiset(df.collect()) == to_multiset(expected_rows)


def get_scanned_months(df: DataFrame, table: str) -> list[int]:
    """Return the month partition (yyyymm) of each file that the plan scans from a warehouse table."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    paths = set()
    for scan in (leaves.apply(index) for index in range(leaves.size())):
        if scan.nodeName().startswith("Scan parquet"):
            partitions = scan.selectedPartitions().filePartitionIterator()
            while partitions.hasNext():
                file_listing = partitions.next().files().mkString()
                paths.update(
                    re.findall(
                        rf"/{table}/rows/load=\w+/month=(\d+)/([\w.-]+)", file_listing
                    )
                )
    return sorted(int(month) for month, _ in paths)


def list_data_files(directory: str | Path) -> set[str]:
    """Return the relative paths of all Parquet files under a directory. A rewritten file gets a new name."""
    return {
        str(path.relative_to(directory)) for path in Path(directory).rglob("*.parquet")
    }


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan, including AQE changes."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, changed: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def recorded_scans(spark: SparkSession) -> Iterator[list[tuple[str, int]]]:
    """Record (description, row count) for each file or cache scan that reads rows within the block.

    The yielded list is only populated when the block exits.
    """
    store = spark._jsparkSession.sharedState().statusStore()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_last_execution_id() -> int:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = store.executionsList()
        return executions.last().executionId() if executions.nonEmpty() else -1

    scans = []
    scans_by_metric_id = {}
    previous_execution_id = get_last_execution_id()
    yield scans
    for execution_id in range(previous_execution_id + 1, get_last_execution_id() + 1):
        values = dict(
            re.findall(
                r"^(\d+) -> ([\d,]+)$",
                store.executionMetrics(execution_id).mkString("\n"),
                re.M,
            )
        )
        for node in as_java(store.planGraph(execution_id).allNodes()):
            for metric in as_java(node.metrics()) if "Scan" in node.name() else ():
                row_count = int(
                    values.get(str(metric.accumulatorId()), "0").replace(",", "")
                )
                if row_count and metric.name() == "number of output rows":
                    scans_by_metric_id[metric.accumulatorId()] = node.desc(), row_count
    scans.extend(scans_by_metric_id.values())


def get_scanned_row_counts(
    scans: Iterable[tuple[str, int]], substring: str
) -> list[int]:
    """Return row counts of the `recorded_scans` whose description contains `substring`, e.g. a table path or column."""
    return [row_count for description, row_count in scans if substring in description]
