"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the source directory.
Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.llm.defaults import (
    QUALITY_HOLDOUT,
    get_default_tokenizer_path,
    get_pseudonym_key,
)
from starmill.llm.jaccard import drop_near_duplicates
from starmill.llm.labelled import is_in_fold
from starmill.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from starmill.llm.packing import pack
from starmill.llm.pii import pseudonymize_text
from starmill.llm.quality import filter_by_quality, train_quality
from starmill.llm.tables import read_table
from starmill.llm.tokens import tokenize_into_pieces
from starmill.workspace import materialize, scratch_tables, short_lived_shuffles


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, which always rejects null and blank text."""
    train_labels = read_table(spark, sf_dir, "labels").where(
        ~is_in_fold(*QUALITY_HOLDOUT)
    )
    return filter_by_quality(docs, train_quality(docs, train_labels))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest doc_id.

    Documents with no words are kept. Rows with a null doc_id are dropped.
    """
    return drop_near_duplicates(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII in the text and update `n_chars` if present. No rows are dropped."""
    masked_df = docs.withColumn(
        "text", pseudonymize_text(F.col("text"), get_pseudonym_key(spark))["text"]
    )
    if "n_chars" not in docs.columns:
        return masked_df
    return masked_df.withColumn(
        "n_chars",
        F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match source weights that cycle through 1, 2 and 3.

    Each document appears zero to three times. Documents with no words are dropped.
    """
    return apply_mix(docs, plan_mix(docs, assign_cyclic_weights(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and pack the resulting pieces, with their token IDs, into training sequences."""
    return pack(tokenize_into_pieces(docs, get_default_tokenizer_path())).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("pii", replace_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with short_lived_shuffles(spark), scratch_tables(spark) as checkpoint:
        for _, stage in intermediate_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
