"""Working folders, caching and materialization of intermediate results, resilient to executor loss."""

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from starmill.sources.filesystem import StoragePath

MOST_CACHED_BYTES = 4 << 30

_COALESCE_CACHED_CONF = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_settings_lock = threading.Lock()
_local_folders: dict[str, str] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a single-process session may leave it unset."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    with _settings_lock:
        if context.applicationId not in _local_folders:
            _local_folders[context.applicationId] = Path(
                tempfile.mkdtemp(prefix="starmill-")
            ).as_uri()
            StoragePath(spark, _local_folders[context.applicationId]).remove_on_exit()
    return _local_folders[context.applicationId]


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/starmill/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write an intermediate result to the shared folder and read it back.

    This truncates lineage, survives executor loss and gives the optimizer size statistics.
    The files are removed when the application ends.
    """
    return _write_and_read_back(rows, new_temp_path(rows.sparkSession, "intermediate"))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a scoped version of `materialize` whose files are removed when the context exits."""
    folders = []

    def materialize_scratch(rows: DataFrame) -> DataFrame:
        folder = new_temp_path(spark, "scratch")
        folders.append(folder)
        return _write_and_read_back(rows, folder)

    try:
        yield materialize_scratch
    finally:
        for folder in folders:
            StoragePath(spark, folder).remove()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action, limiting peak disk usage to that of the largest step."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within the context. Lineage is preserved, so lost partitions are recomputed."""
    # Without this setting, even a ten-row batch is cached, and then written, as one part per
    # shuffle partition. Spark reads it when `persist` plans the cache, so it is restored right after.
    conf = rows.sparkSession.conf
    with _settings_lock:
        previous_value = conf.get(_COALESCE_CACHED_CONF)
        conf.set(_COALESCE_CACHED_CONF, "true")
        try:
            rows.persist()
        finally:
            conf.set(_COALESCE_CACHED_CONF, previous_value)
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def reused(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse, or materialize it in the shared folder if its inputs are large."""
    if estimate_input_bytes(rows) <= MOST_CACHED_BYTES:
        with cached(rows):
            yield rows
    else:
        with scratch_tables(rows.sparkSession) as materialize_scratch:
            yield materialize_scratch(rows)


def estimate_input_bytes(rows: DataFrame) -> int:
    """Return the optimizer's estimate of the total size of the DataFrame's inputs."""
    leaf_nodes = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        leaf_nodes.apply(index).stats().sizeInBytes()
        for index in range(leaf_nodes.size())
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _write_and_read_back(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    StoragePath(rows.sparkSession, folder).remove_on_exit()
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
