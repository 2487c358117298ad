"""Helpers for running this package's Python code on executors in size-limited batches."""

import io
import zipfile
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

import starmill
from starmill.llm.words import SLICE_BYTES, iter_text_slices
from starmill.sources.filesystem import StoragePath
from starmill.workspace import new_temp_path

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_shipped: set[str] = set()


def prepare_executors(spark: SparkSession) -> None:
    """Ship the package to executors once per application, and limit the Arrow batch size if not already set."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "8m")
    sc = spark.sparkContext
    if sc.applicationId in _shipped:
        return
    package_dir = Path(starmill.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    location = f"{new_temp_path(spark, 'package')}.zip"
    archive_path = StoragePath(spark, location)
    archive_path.create(buffer.getvalue())
    archive_path.remove_on_exit()
    sc.addPyFile(archive_path.uri())
    _shipped.add(sc.applicationId)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies `func` to batches of whole texts sized to fit in the CPU cache."""
    prepare_executors(SparkSession.active())

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[row_slice])
                for row_slice in iter_text_slices(texts, slice_bytes)
            ]
        )

    return F.arrow_udf(apply_in_slices, return_type)
