"""Job entry points that apply each corpus operator to a full table in a source folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.llm.defaults import (
    QUALITY_HOLDOUT,
    TOXICITY_HOLDOUT,
    get_default_tokenizer_path,
    get_pseudonym_key,
)
from starmill.llm.extraction import extract_main_text
from starmill.llm.jaccard import drop_near_duplicates, find_jaccard_components
from starmill.llm.labelled import is_in_fold
from starmill.llm.linking import Similarity
from starmill.llm.minhash import MinHash
from starmill.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from starmill.llm.neighbours import VectorIndex
from starmill.llm.packing import assemble_sequences, pack
from starmill.llm.pii import pseudonymize
from starmill.llm.quality import QUALITY_THRESHOLD, score_quality, train_quality
from starmill.llm.sharding import assign_shards, write_shards
from starmill.llm.tables import read_table
from starmill.llm.tokens import MAX_SEQUENCE_LENGTH, tokenize_into_pieces
from starmill.llm.toxicity import TOXICITY_THRESHOLD, score_toxicity, train_toxicity


def fingerprint_documents(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's MinHash fingerprint and the smallest id among its near duplicates."""
    docs = read_table(spark, source, "documents")
    minhash = MinHash()
    fingerprints = docs.select(
        "doc_id", F.lower(F.hex(minhash.signature("text"))).alias("fingerprint")
    )
    return fingerprints.join(
        minhash.classes(docs)
        .groupBy("doc_id")
        .agg(F.min("class_id").alias("class_id")),
        "doc_id",
    )


def pseudonymize_documents(spark: SparkSession, source: str) -> DataFrame:
    """Replace the PII in each document with format-preserving pseudonyms and list their spans."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    return pseudonymize(docs, get_pseudonym_key(spark)).withColumn(
        "n_pii", F.size("pii")
    )


def plan_sequences(
    spark: SparkSession,
    source: str,
    tokenizer_file: str | None = None,
    capacity: int = MAX_SEQUENCE_LENGTH,
) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its token ids."""
    pieces = tokenize_into_pieces(
        read_table(spark, source, "documents"),
        tokenizer_file or get_default_tokenizer_path(),
        capacity,
    )
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity)


def build_sequences(
    spark: SparkSession,
    source: str,
    tokenizer_file: str | None = None,
    capacity: int = MAX_SEQUENCE_LENGTH,
) -> DataFrame:
    """Pack the documents into training sequences and return each sequence's token ids and document boundaries."""
    pieces = tokenize_into_pieces(
        read_table(spark, source, "documents"),
        tokenizer_file or get_default_tokenizer_path(),
        capacity,
    )
    return assemble_sequences(pack(pieces, capacity))


def plan_source_mix(
    spark: SparkSession, source: str, share: float = 1.0, most_repeats: int = 3
) -> DataFrame:
    """Compute how many words to sample from each document, with source weights cycling through 1, 2 and 3."""
    docs = read_table(spark, source, "documents")
    return plan_mix(docs, assign_cyclic_weights(docs), share, most_repeats)


def mix_documents(
    spark: SparkSession, source: str, share: float = 1.0, most_repeats: int = 3
) -> DataFrame:
    """Upsample and downsample documents to match the source weights in the folder's `weights` table."""
    docs = read_table(spark, source, "documents")
    return apply_mix(
        docs, plan_mix(docs, read_table(spark, source, "weights"), share, most_repeats)
    )


def group_similar_documents(
    spark: SparkSession, source: str, width: int = 5, percent: int = 80
) -> DataFrame:
    """Label each document with its connected component's smallest id, by exact Jaccard similarity of word shingles."""
    return find_jaccard_components(
        read_table(spark, source, "documents"), Similarity(width, percent)
    )


def deduplicate_documents(
    spark: SparkSession, source: str, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return drop_near_duplicates(
        read_table(spark, source, "documents"), Similarity(width, percent)
    )


def shard_documents(spark: SparkSession, source: str, shards: int = 64) -> DataFrame:
    """Assign each document to a shard. Most assignments are stable when the number of shards changes."""
    return assign_shards(read_table(spark, source, "documents"), shards)


def write_document_shards(
    spark: SparkSession, source: str, folder: str, shards: int = 64
) -> DataFrame:
    """Write the documents to one subfolder per shard and return a summary of each shard's contents."""
    return write_shards(read_table(spark, source, "documents"), folder, shards)


def classify_quality(
    spark: SparkSession, source: str, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Score every document's quality, holding out a quarter of the documents from training for evaluation."""
    docs = read_table(spark, source, "documents")
    held_out = is_in_fold(*QUALITY_HOLDOUT)
    model = train_quality(docs, read_table(spark, source, "labels").where(~held_out))
    return _to_predictions(score_quality(docs, model), held_out, threshold)


def classify_toxicity(
    spark: SparkSession, source: str, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Score every document's toxicity, holding out a fifth of the documents from training for evaluation."""
    docs = read_table(spark, source, "documents")
    held_out = is_in_fold(*TOXICITY_HOLDOUT)
    model = train_toxicity(docs, read_table(spark, source, "labels").where(~held_out))
    return _to_predictions(score_toxicity(docs, model), held_out, threshold)


def extract_articles(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of every web page."""
    return extract_main_text(read_table(spark, source, "pages"))


def find_nearest_vectors(
    spark: SparkSession, source: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Search all embeddings for the `k` nearest neighbours of each one whose id is a multiple of `query_every`."""
    vectors = read_table(spark, source, "embeddings")
    return VectorIndex.build(vectors).search(
        vectors.where(F.col("vec_id") % query_every == 0), k
    )


def _to_predictions(scored: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
