"""Ingest external receivables CSV files that may contain invalid due date keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.functions.dates import text_key_to_date
from starmill.functions.money import MONEY_TYPE
from starmill.operators.joins import union_all
from starmill.sources.csv_files import read_csv
from starmill.sources.lake import MonthlyDataset
from starmill.sources.schemas import to_ddl

# Read the due date key as a string so that malformed values cannot fail the job.
TITLE_CSV_SCHEMA = {"id": "bigint", "due_key": "string", "valor_original": MONEY_TYPE}
_TITLE_SCHEMA = {
    "RecebimentoID": "bigint",
    "raw_key": "string",
    "ValorOriginal": MONEY_TYPE,
}


def ingest_titles(
    spark: SparkSession, csv_path: str, lake_folder: str, quarantine_folder: str
) -> DataFrame:
    """Load receivables partitioned by due month, quarantining rows whose key is not a valid yyyymmdd date.

    Overwrites the monthly partitions present in the file; `quarantine_folder` must not exist yet.
    Returns the stored lake and quarantine rows, with `outcome` set to 'loaded' or 'quarantined'.
    """
    receivables_df = read_csv(spark, csv_path, TITLE_CSV_SCHEMA).toDF(*_TITLE_SCHEMA)
    due_date = text_key_to_date(F.col("raw_key"))
    dataset = MonthlyDataset(
        spark,
        lake_folder,
        {**_TITLE_SCHEMA, "DataVencimento": "date"},
        "DataVencimento",
    )
    receivables_df.where(due_date.isNull()).write.parquet(quarantine_folder)
    dataset.replace_months(receivables_df.withColumn("DataVencimento", due_date))
    quarantined_df = spark.read.schema(to_ddl(_TITLE_SCHEMA)).parquet(quarantine_folder)
    return union_all(
        [
            dataset.read().withColumn("outcome", F.lit("loaded")),
            quarantined_df.withColumn("outcome", F.lit("quarantined")),
        ]
    )
