"""Find verified matches and their connected components within buckets of candidate documents.

The Jaccard join and MinHash both deduplicate shingle sets and assign them to overlapping buckets (the
`cell` column) so that similar sets share a bucket. This module implements the remaining steps for both.

Buckets can be arbitrarily large, so they are split into chunks, and a task only holds a tile of one or
two chunks. For connected components, each chunk is first matched independently. That already connects
a large near-duplicate cluster, so only the members outside it need to be compared across chunks.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.llm.words import Ragged, build_shingle_sets
from starmill.operators.components import connected_components
from starmill.operators.joins import join_back, lookup_join
from starmill.workspace import scratch_tables

CHUNK_SHINGLES = 400_000
# Fixed overhead added to each document's shingle count. This limits the number of tiny documents per chunk.
_DOCUMENT_WEIGHT = 100

# Takes a tile's shingle sets, probe rows and indexed rows, and yields batches of candidate row pairs.
CandidateGenerator = Callable[
    [Ragged, np.ndarray, np.ndarray], Iterator[tuple[np.ndarray, np.ndarray]]
]


@dataclass(frozen=True)
class Similarity:
    """Documents match if their sets of `width`-word shingles have a Jaccard similarity of at least `percent`."""

    width: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "The width must be positive, and the percentage from 1 to 100."
            )

    def reached(
        self,
        overlap: np.ndarray | int,
        size: np.ndarray | int,
        other_size: np.ndarray | int,
    ) -> np.ndarray:
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def links(self, first: np.ndarray, second: np.ndarray) -> bool:
        return bool(
            self.reached(
                len(np.intersect1d(first, second, assume_unique=True)),
                len(first),
                len(second),
            )
        )


def row_id() -> Column:
    """Return a surrogate key that distinguishes different texts with the same doc_id."""
    return F.xxhash64(F.col("doc_id").cast("bigint"), "text").alias("row_id")


def add_row_ids(docs: DataFrame) -> DataFrame:
    """Return (row_id, doc_id, text) for rows with a non-null doc_id."""
    texts = docs.select(F.col("doc_id").cast("bigint"), "text").where(
        F.col("doc_id").isNotNull()
    )
    return texts.select(row_id(), "doc_id", "text")


def summarize_shingle_sets(sets: Ragged, **extra_fields: pa.Array) -> pa.Array:
    """Return one struct per set with `n_shingles`, a 128-bit `digest` and any extra fields."""
    digests = pa.array(
        [xxhash.xxh3_128_digest(sets[row]) for row in range(len(sets))], pa.binary()
    )
    return pa.StructArray.from_arrays(
        [pa.array(sets.sizes), digests, *extra_fields.values()],
        ["n_shingles", "digest", *extra_fields],
    )


def deduplicate_shingle_sets(sets: DataFrame) -> DataFrame:
    """Deduplicate by digest, keeping the row with the smallest doc_id as the representative."""
    other_cols = [name for name in sets.columns if name not in ("digest", "doc_id")]
    return (
        sets.groupBy("digest")
        .agg(F.min(F.struct("doc_id", *other_cols)).alias("first"))
        .select("digest", "first.*")
    )


def assign_representatives(
    sets: DataFrame, distinct_sets: DataFrame, components: DataFrame | None = None
) -> DataFrame:
    """Return (row_id, doc_id, n_shingles, representative) for each row.

    The representative is the smallest doc_id with an identical set, or that document's component if
    `components` is given. Documents with empty sets represent themselves.
    """
    representatives = distinct_sets.select(
        "digest", F.col("doc_id").alias("representative")
    )
    if components is not None:
        representatives = lookup_join(
            representatives, "representative", components, "node"
        ).select(
            "digest", F.coalesce("component", "representative").alias("representative")
        )
    rows = sets.select("row_id", "doc_id", "n_shingles", "digest")
    representative = F.when(F.col("n_shingles") > 0, F.col("representative")).otherwise(
        F.col("doc_id")
    )
    joined = join_back(rows, representatives, ["digest"], sample_from=rows)
    return joined.select(
        "row_id", "doc_id", "n_shingles", representative.alias("representative")
    )


@dataclass(frozen=True)
class BucketSimilarityJoin:
    """Similarity join within buckets. Members are (cell, row_id, doc_id, n_shingles); texts are (row_id, text)."""

    similarity: Similarity
    candidates: CandidateGenerator
    chunk_shingles: int = CHUNK_SHINGLES

    def components(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Return (node, component) for every matched document except the smallest doc_id in each component."""
        bucket_stats = members.groupBy("cell").agg(
            F.count("*").alias("members"),
            self._chunks(F.sum(_member_weight())).alias("chunks"),
            F.min("row_id").alias("head"),
        )
        with scratch_tables(members.sparkSession) as persist:
            joined = persist(
                lookup_join(
                    members,
                    "cell",
                    bucket_stats.where("members > 1"),
                    "cell",
                    "inner",
                    members,
                )
            )
            # Replicate the bucket's smallest row_id to every chunk to connect a cluster that spans chunks.
            chunks = F.when(
                F.col("row_id") == F.col("head"),
                F.sequence(F.lit(0), F.col("chunks") - 1),
            )
            tiles = joined.withColumn(
                "chunk", F.explode(chunks.otherwise(F.array(_assign_chunk("chunks"))))
            )
            tiles = tiles.withColumns(
                {"partner": F.col("chunk"), "label": F.col("doc_id")}
            )
            components = connected_components(
                self._in_tiles(tiles, texts, self._spanning_links), "first", "second"
            )

            split_members = joined.where("chunks > 1").select(*members.columns)
            if split_members.isEmpty():
                return components
            labelled = lookup_join(
                split_members, "doc_id", components, "node"
            ).withColumn("label", F.coalesce("component", "doc_id"))
            new_edges = persist(
                self._in_tiles(
                    self._open_tiles(persist(labelled)), texts, self._spanning_links
                )
            )
            return (
                components
                if new_edges.isEmpty()
                else connected_components(
                    new_edges.union(components), "first", "second"
                )
            )

    def pairs(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Return all matching pairs as (first, second), with the smaller doc_id first."""
        tiles = self._open_tiles(members.withColumn("label", F.col("row_id")))
        return self._in_tiles(tiles, texts, self._all_links).distinct()

    def _open_tiles(self, members: DataFrame) -> DataFrame:
        """Build tiles covering all pairs in each bucket, except those within its highest-weight label."""
        label_weights = members.groupBy("cell", "label").agg(
            F.sum(_member_weight()).alias("weight")
        )
        bucket_stats = label_weights.groupBy("cell").agg(
            F.max(F.struct("weight", "label"))["label"].alias("settled"),
            self._chunks(F.max("weight")).alias("settled_chunks"),
            self._chunks(F.sum("weight") - F.max("weight")).alias("open_chunks"),
        )
        joined = lookup_join(
            members,
            "cell",
            bucket_stats.where("open_chunks > 0"),
            "cell",
            "inner",
            members,
        )
        is_dominant = F.col("label") == F.col("settled")
        chunk = F.when(
            is_dominant, F.col("open_chunks") + _assign_chunk("settled_chunks")
        ).otherwise(_assign_chunk("open_chunks"))
        n_partners = F.col("open_chunks") + F.when(is_dominant, 0).otherwise(
            F.col("settled_chunks")
        )
        return joined.withColumn("chunk", chunk).withColumn(
            "partner", F.explode(F.sequence(F.lit(0), n_partners - 1))
        )

    def _chunks(self, weight: Column) -> Column:
        return F.ceil(weight / self.chunk_shingles)

    def _in_tiles(
        self,
        tiles: DataFrame,
        texts: DataFrame,
        find_edges: Callable[[pa.Table], pa.Table],
    ) -> DataFrame:
        keyed_tiles = tiles.selectExpr(
            "cell",
            "least(chunk, partner) AS low",
            "greatest(chunk, partner) AS high",
            "chunk",
            "row_id",
            "doc_id",
            "label",
        )
        tiles_with_text = lookup_join(
            keyed_tiles, "row_id", texts.select("row_id", "text"), "row_id", "inner"
        )

        def process_tile(tile: pa.Table) -> pa.Table:
            return find_edges(
                tile.sort_by([("chunk", "ascending"), ("row_id", "ascending")])
            )

        return tiles_with_text.groupBy("cell", "low", "high").applyInArrow(
            process_tile, "first bigint, second bigint"
        )

    def _candidate_pairs(
        self, tile: pa.Table, sets: Ragged, labels: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield candidate pairs whose labels still differ. The caller may merge `labels` during iteration."""
        chunk, low, high = (tile[name].to_numpy() for name in ("chunk", "low", "high"))
        for left, right in self.candidates(
            sets, np.flatnonzero(chunk == low), np.flatnonzero(chunk == high)
        ):
            mask = (left < right) & (labels[left] != labels[right])
            for first, second in zip(left[mask].tolist(), right[mask].tolist()):
                if labels[first] != labels[second]:
                    yield first, second

    def _spanning_links(self, tile: pa.Table) -> pa.Table:
        """Return spanning edges, fewer than the tile has rows, that connect the same labels as all matches would."""
        sets = build_shingle_sets(tile["text"], self.similarity.width)
        initial_labels = tile["label"].to_numpy()
        labels = initial_labels.copy()
        for first, second in self._candidate_pairs(tile, sets, labels):
            if self.similarity.links(sets[first], sets[second]):
                smaller, larger = sorted((labels[first], labels[second]))
                labels[labels == larger] = smaller
        is_merged = labels != initial_labels
        return pa.table(
            {"first": labels[is_merged], "second": initial_labels[is_merged]}
        )

    def _all_links(self, tile: pa.Table) -> pa.Table:
        sets = build_shingle_sets(tile["text"], self.similarity.width)
        doc_ids = tile["doc_id"].to_numpy()
        pairs = self._candidate_pairs(tile, sets, doc_ids)
        matches = [
            (first, second)
            for first, second in pairs
            if self.similarity.links(sets[first], sets[second])
        ]
        edges = doc_ids[np.array(matches, np.intp).reshape(-1, 2)]
        return pa.table({"first": edges.min(axis=1), "second": edges.max(axis=1)})


def _member_weight() -> Column:
    return F.col("n_shingles") + _DOCUMENT_WEIGHT


def _assign_chunk(chunk_count_col: str) -> Column:
    """Hash a member to a chunk, salting by bucket so that overlapping buckets connect each other's chunks."""
    return F.pmod(F.xxhash64("cell", "row_id"), F.col(chunk_count_col))
