"""Read and write CSV datasets: UTF-8, comma-delimited, with a header and RFC 4180 quoting.

Nulls are written as empty fields and empty strings as `""`, so the two are distinguishable
without a reserved null marker.
"""

import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.sources.filesystem import StoragePath
from starmill.sources.schemas import Schema, to_ddl

CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # If unset, this defaults to the NUL character, which the parser then drops when adjacent to a quote.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, folder: str) -> None:
    """Write one CSV file per partition, overwriting any previous export. Fails if `folder` has other content."""
    output_path = StoragePath(df.sparkSession, folder)
    if output_path.is_file() or output_path.count("*") > output_path.count(
        "{part-*.csv,_SUCCESS,_temporary,.*.crc}"
    ):
        raise FileExistsError(f"{folder} holds something other than a CSV export")
    df.write.options(**CSV_OPTIONS, lineSep="\n").csv(folder, mode="overwrite")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: Schema,
    free_text: bool = False,
    lenient: Collection[str] = (),
) -> DataFrame:
    """Read CSV with an explicit schema. A header or type mismatch fails the job.

    With `free_text`, values may contain line breaks; each file is then unsplittable and read by one task.
    Unparseable values in the `lenient` columns become null.
    """
    reader = spark.read.schema(
        to_ddl({**schema, **dict.fromkeys(lenient, "string")})
    ).options(
        **CSV_OPTIONS,
        enforceSchema=False,
        mode="FAILFAST",
        # Disable column pruning so the full header is validated regardless of which columns a query selects.
        columnPruning=False,
        # Spark reads any value equal to this marker as null. The default would also turn `""` into null.
        nullValue=uuid.uuid4().hex,
    )
    if free_text:
        # An explicit line separator prevents the parser from normalizing line breaks inside values.
        reader = reader.options(multiLine=True, lineSep="\n")
    return reader.csv(path).withColumns(
        {name: F.col(name).try_cast(schema[name]) for name in lenient}
    )
