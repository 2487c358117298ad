"""Read the corpus tables, stored as `<name>.parquet` in a source directory. Extra columns are allowed.

documents (doc_id, text, source)    labels (doc_id, quality, toxic)    weights (source, weight)
pages (page_id, url, html)          embeddings (vec_id, embedding)
"""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source.rstrip('/')}/{name}.parquet")
