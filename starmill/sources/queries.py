"""Entry points for exporting and re-importing source tables."""

from pyspark.sql import DataFrame, SparkSession

from starmill.sources.csv_files import read_csv, write_csv
from starmill.sources.schemas import SOURCE_SCHEMAS
from starmill.warehouse.landing import open_sources
from starmill.workspace import new_temp_path


def payables_csv_round_trip(
    spark: SparkSession, source: str, csv: str | None = None
) -> DataFrame:
    """Write all payables to CSV and read them back, preserving free text, dates and decimal precision."""
    output_path = f"{csv or new_temp_path(spark, 'csv')}/conta_pagar"
    write_csv(open_sources(spark, source)["conta_pagar"], output_path)
    return read_csv(spark, output_path, SOURCE_SCHEMAS["conta_pagar"], free_text=True)
