"""MinHash signatures of full texts, and near-duplicate clustering by locality-sensitive hashing (LSH).

Shingling is defined in `words`. A null, empty or blank text has no shingles: its signature is filled
with the maximum value, and it forms a singleton cluster.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.llm.bloom import apply_bloom_filter
from starmill.llm.executors import make_text_udf
from starmill.llm.linking import (
    CHUNK_SHINGLES,
    BucketSimilarityJoin,
    Similarity,
    summarize_shingle_sets,
    deduplicate_shingle_sets,
    add_row_ids,
    assign_representatives,
)
from starmill.llm.words import Ragged, mix64, build_shingle_sets, hash_shingles
from starmill.operators.joins import lookup_join
from starmill.workspace import materialize, scratch_tables, short_lived_shuffles

_VALUE_BYTES = 4
# Prune a pair without verification if its signature agreement is this many standard errors below the threshold.
_PRUNING_MARGIN = 4


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH for near-duplicate detection.

    The default 21 bands of 6 rows give a collision probability of 0.998 at 80% similarity and 0.99995 at 85%.
    """

    similarity: Similarity = Similarity()
    permutations: int = 128
    band_rows: int = 6
    seed: int = 0

    def signature(self, text: Column | str) -> Column:
        """Return the binary signature: the minimum shingle hash under each permutation, in four bytes each."""

        def compute_signatures(texts: pa.Array) -> pa.Array:
            signatures = self.signatures(
                hash_shingles(texts, self.similarity.width)
            ).astype(">u4", order="C")
            return pa.array([row.tobytes() for row in signatures], pa.binary())

        return make_text_udf(compute_signatures, "binary")(text)

    def likeness(self, left_col: str, right_col: str) -> Column:
        """Estimate Jaccard similarity as the fraction of permutations on which two signature columns agree."""
        positions = F.sequence(
            F.lit(1), F.lit(self.permutations * _VALUE_BYTES), F.lit(_VALUE_BYTES)
        )
        matches = F.filter(
            positions,
            lambda pos: F.substring(left_col, pos, _VALUE_BYTES)
            == F.substring(right_col, pos, _VALUE_BYTES),
        )
        return F.size(matches) / self.permutations

    def classes(
        self, docs: DataFrame, chunk_shingles: int = CHUNK_SHINGLES
    ) -> DataFrame:
        """Cluster near duplicates and return (doc_id, class_id), where class_id is the cluster's smallest doc_id.

        Clusters are the connected components of verified matches that share a band. Duplicate rows each
        produce an output row, rows with a null doc_id are dropped, and other columns are ignored.
        """

        def summarize_batch(batch: pa.Array) -> pa.Array:
            sets = build_shingle_sets(batch, self.similarity.width)
            keys = self.band_keys(self.signatures(sets))
            return summarize_shingle_sets(
                sets,
                bands=Ragged.of_sizes(
                    keys.ravel(), [keys.shape[1]] * len(keys)
                ).to_arrow(),
            )

        texts = add_row_ids(docs)
        summary = make_text_udf(
            summarize_batch, "n_shingles bigint, digest binary, bands array<bigint>"
        )("text")
        with short_lived_shuffles(docs.sparkSession), scratch_tables(
            docs.sparkSession
        ) as persist:
            sets = persist(
                texts.select("row_id", "doc_id", summary.alias("set")).select(
                    "row_id", "doc_id", "set.*"
                )
            )
            distinct_sets = persist(deduplicate_shingle_sets(sets))
            members = persist(
                _build_band_buckets(distinct_sets.where("n_shingles > 0"))
            )
            candidate_texts = apply_bloom_filter(texts, members, "row_id")
            components = BucketSimilarityJoin(
                self.similarity, self._candidates, chunk_shingles
            ).components(members, candidate_texts)
            membership = assign_representatives(sets, distinct_sets, components)
            return materialize(
                membership.select("doc_id", F.col("representative").alias("class_id"))
            )

    def signatures(self, sets: Ragged) -> np.ndarray:
        """Compute one signature row per set.

        For odd `a`, `a * x + b` permutes the 32-bit integers, and its high bits form a universal hash.
        """
        coefficients = np.random.default_rng(self.seed).integers(
            2**32, size=(self.permutations, 2), dtype=np.uint32
        )
        values = sets.values.astype(np.uint32)
        nonempty = np.flatnonzero(sets.sizes)
        starts = sets.offsets[nonempty]
        permuted = np.empty_like(values)
        min_hashes = np.full((self.permutations, len(sets)), 2**32 - 1, np.uint32)
        for row, (a, b) in zip(min_hashes, coefficients):
            np.multiply(values, a | 1, out=permuted)
            permuted += b
            row[nonempty] = np.minimum.reduceat(permuted, starts)
        return np.ascontiguousarray(min_hashes.T)

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each band's index and rows into one key per signature and band."""
        n_bands = self.permutations // self.band_rows
        keys = mix64(np.arange(n_bands))
        for row in range(self.band_rows):
            keys = mix64(keys + signatures[:, row * n_bands : (row + 1) * n_bands])
        return keys

    def _candidates(
        self, sets: Ragged, probe_rows: np.ndarray, indexed_rows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        signatures = self.signatures(sets)
        threshold = self.similarity.percent / 100
        keys = self.band_keys(signatures)
        min_agreement = (
            threshold * self.permutations
            - _PRUNING_MARGIN * (threshold * (1 - threshold) * self.permutations) ** 0.5
        )
        for probe in probe_rows:
            candidates = indexed_rows[indexed_rows > probe]
            candidates = candidates[(keys[candidates] == keys[probe]).any(axis=1)]
            candidates = candidates[
                (signatures[candidates] == signatures[probe]).sum(axis=1)
                >= min_agreement
            ]
            yield np.full(len(candidates), probe), candidates


def _build_band_buckets(sets: DataFrame) -> DataFrame:
    """Bucket sets by the smallest row_id of each shared band, merging bands that have the same smallest row_id."""
    member_cols = ["row_id", "doc_id", "n_shingles"]
    doc_bands = sets.select(*member_cols, F.explode("bands").alias("band"))
    band_stats = doc_bands.groupBy("band").agg(
        F.count("*").alias("holders"), F.min("row_id").alias("cell")
    )
    joined = lookup_join(
        doc_bands,
        "band",
        band_stats.where("holders > 1"),
        "band",
        "inner",
        sample_from=doc_bands,
    )
    return joined.select("cell", *member_cols).distinct()
