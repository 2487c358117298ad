"""Approximate nearest neighbour search by inner product, using an inverted multi-index.

Every vector is indexed. A query probes cells from nearest to farthest until it exhausts its scan budget,
and the scanned entries are reranked by exact inner product. The budget is calibrated as the number of
entries that a sample of the queries needs to reach the target recall against brute-force search.

Cells are concatenated and split into shards of bounded size, so a large cell spans several shards.
Each task holds one shard and one block of the queries routed to it.

Null and zero vectors, vectors with null or non-finite elements, and rows with a null id are dropped.
Rows are deduplicated by id, keeping the lexicographically greatest vector. Shorter vectors are
zero-padded, and columns other than vec_id and embedding are ignored.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmill.llm.executors import prepare_executors
from starmill.llm.multi_index import Codebooks, to_matrix
from starmill.llm.words import mix64, concat_ranges
from starmill.workspace import materialize, get_shuffle_partitions

SAMPLE_VECTORS = 50_000
CALIBRATION_QUERIES = 400
TARGET_RECALL = 0.96
MAX_CENTROIDS = 1024

_ENTRIES_PER_CELL = 24
_QUERIES_PER_TASK = 100
_ELEMENTS_PER_SHARD = 1 << 22
_MIN_SHARD_SIZE = 8192
_ELEMENTS_PER_BLOCK = 1 << 23
_SCORE_BATCH_SIZE = 1 << 21


@dataclass(frozen=True)
class VectorIndex:
    """Sharded index of `entries` (vec_id, embedding, cell, shard). Cell `c` spans `offsets[c]` to `offsets[c + 1]`."""

    codebooks: Codebooks
    offsets: np.ndarray
    shard_entries: int
    entries: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        sample_vectors: int = SAMPLE_VECTORS,
        shard_entries: int | None = None,
    ) -> "VectorIndex":
        """Index all vectors, fitting the codebooks on at most `sample_vectors` of them."""
        prepare_executors(vectors.sparkSession)
        valid_vectors = materialize(_filter_valid_vectors(vectors))
        count, dimensions = valid_vectors.selectExpr(
            "count(*)", "coalesce(max(size(embedding)), 1)"
        ).first()
        sample = (
            valid_vectors.orderBy(F.xxhash64("vec_id"))
            .limit(sample_vectors)
            .toArrow()["embedding"]
        )
        n_centroids = min(isqrt(count // _ENTRIES_PER_CELL) + 2, MAX_CENTROIDS)
        codebooks = Codebooks.fit(
            to_matrix(sample, dimensions) if count else np.zeros((1, 1)), n_centroids
        )

        def assign_cells(embeddings: pa.Array) -> pa.Array:
            return pa.array(
                codebooks.cells(to_matrix(embeddings, dimensions)), pa.int32()
            )

        with_cells = materialize(
            valid_vectors.withColumn(
                "cell", F.arrow_udf(assign_cells, "int")("embedding")
            )
        )
        counts = with_cells.groupBy("cell").count().toArrow()
        cell_sizes = np.zeros(codebooks.cell_count, np.int64)
        cell_sizes[counts["cell"].to_numpy()] = counts["count"].to_numpy()
        offsets = np.concatenate([[0], np.cumsum(cell_sizes)])
        balanced_size = max(
            count // get_shuffle_partitions(vectors.sparkSession), _MIN_SHARD_SIZE
        )
        shard_entries = (
            shard_entries
            or count
            // (count // min(balanced_size, _ELEMENTS_PER_SHARD // dimensions) + 1)
            + 1
        )

        def assign_shards(ids: pa.Array, cells: pa.Array) -> pa.Array:
            offset_in_cell = (mix64(ids.to_numpy()) >> 1).astype(np.int64) % cell_sizes[
                cells.to_numpy()
            ]
            return pa.array(
                (offsets[cells.to_numpy()] + offset_in_cell) // shard_entries
            )

        entries = with_cells.withColumn(
            "shard", F.arrow_udf(assign_shards, "bigint")("vec_id", "cell")
        )
        return cls(codebooks, offsets, shard_entries, entries)

    def search(
        self,
        queries: DataFrame,
        k: int,
        recall: float = TARGET_RECALL,
        measured_queries: int = CALIBRATION_QUERIES,
    ) -> DataFrame:
        """Return (query_id, rank, vec_id, score) for each query's `k` approximate nearest neighbours.

        Self-matches are excluded, and ties go to the smaller id.
        """
        truncated_embedding = F.slice("embedding", 1, self.codebooks.dimensions)
        queries = materialize(
            _filter_valid_vectors(queries).withColumn("embedding", truncated_embedding)
        )
        sample = queries.orderBy(F.xxhash64("vec_id")).limit(measured_queries)
        exact_neighbours = self._probe(
            sample, measured_queries, k, int(self.offsets[-1])
        )
        budget = exact_neighbours.agg(F.ceil(F.percentile("passed", recall))).first()[0]
        return self._probe(queries, queries.count(), k, max(budget or 0, k)).drop(
            "passed"
        )

    def _probe(
        self, queries: DataFrame, query_count: int, k: int, budget: int
    ) -> DataFrame:
        """Return each query's top `k`, probing cells while the entries scanned so far (`passed`) are within `budget`."""
        codebooks = self.codebooks
        offsets = self.offsets
        shard_entries = self.shard_entries

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            cell_sizes = np.diff(offsets).tolist()
            for batch in batches:
                for row, query in enumerate(
                    to_matrix(batch["embedding"], codebooks.dimensions)
                ):
                    probes = _group_probes_by_shard(
                        *_select_probe_cells(
                            codebooks.traverse(query), cell_sizes, budget
                        ),
                        offsets,
                        shard_entries,
                    )
                    repeated = batch.take(np.full(len(probes["shard"]), row))
                    yield pa.record_batch(
                        dict(zip(("query_id", "embedding"), repeated.columns)) | probes
                    )

        def rerank(entries: pa.Table, probes: pa.Table) -> pa.Table:
            return _rerank(entries, probes, codebooks.dimensions, k)

        vector_type = queries.schema["embedding"].dataType.simpleString()
        elements_per_query = (
            codebooks.dimensions + min(shard_entries, budget) // _ENTRIES_PER_CELL
        )
        n_blocks = query_count * elements_per_query // _ELEMENTS_PER_BLOCK + 1
        # Repartition explicitly: cell traversal costs far more than Spark would infer from the queries' size in bytes.
        n_partitions = min(
            query_count // _QUERIES_PER_TASK + 1,
            get_shuffle_partitions(queries.sparkSession),
        )
        probes = (
            queries.repartition(n_partitions, "vec_id")
            .mapInArrow(
                route_queries,
                f"query_id bigint, embedding {vector_type}, shard bigint, cells array<int>, passed array<bigint>",
            )
            .withColumn("block", F.pmod(F.hash("query_id"), F.lit(n_blocks)))
        )
        candidates = (
            self.entries.withColumn(
                "block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
            )
            .groupBy("shard", "block")
            .cogroup(probes.groupBy("shard", "block"))
            .applyInArrow(
                rerank, "query_id bigint, vec_id bigint, score double, passed bigint"
            )
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score", "passed"
        ).where(F.col("rank") <= k)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    return (
        vectors.select(F.col("vec_id").cast("bigint"), "embedding")
        .where(
            F.col("vec_id").isNotNull()
            & is_finite
            & F.exists("embedding", lambda x: x != 0)
        )
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
    )


def _select_probe_cells(
    cells: Iterator[int], cell_sizes: list[int], budget: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-empty cells to probe within the budget, and the number of entries scanned before each."""
    probed_cells, scanned = [], [0]
    for cell in cells:
        if scanned[-1] > budget:
            break
        if cell_sizes[cell]:
            probed_cells.append(cell)
            scanned.append(scanned[-1] + cell_sizes[cell])
    return np.array(probed_cells, np.int32), np.array(scanned[:-1], np.int64)


def _group_probes_by_shard(
    cells: np.ndarray, scanned: np.ndarray, offsets: np.ndarray, shard_entries: int
) -> dict[str, pa.Array]:
    """Group one query's probed cells by shard, listing each cell under every shard it spans."""
    first_shards = offsets[cells] // shard_entries
    shards_per_cell = (offsets[cells + 1] - 1) // shard_entries - first_shards + 1
    shards = concat_ranges(first_shards, shards_per_cell)
    order = np.repeat(np.arange(len(cells)), shards_per_cell)[
        np.argsort(shards, kind="stable")
    ]
    shards, counts = np.unique(shards, return_counts=True)
    list_offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return {
        "shard": pa.array(shards),
        "cells": pa.ListArray.from_arrays(list_offsets, cells[order]),
        "passed": pa.ListArray.from_arrays(list_offsets, scanned[order]),
    }


def _rerank(entries: pa.Table, probes: pa.Table, dimensions: int, k: int) -> pa.Table:
    """Return each query's top `k` entries from the cells it probes in one shard."""
    entries = _limit_duplicate_vectors(
        entries.sort_by([("cell", "ascending"), ("vec_id", "ascending")]), dimensions, k
    )
    ids = entries["vec_id"].to_numpy()
    vectors = to_matrix(entries["embedding"], dimensions)
    cells, starts, cell_idx = np.unique(
        entries["cell"].to_numpy(), return_index=True, return_inverse=True
    )
    cell_slices = [slice(*bounds) for bounds in zip(starts, [*starts[1:], len(ids)])]
    max_norm = np.linalg.norm(vectors, axis=1).max(initial=0)

    results = [(ids[:0], ids[:0], np.zeros(0), ids[:0])]
    for batch in (
        probes.combine_chunks().to_batches(_SCORE_BATCH_SIZE // len(ids) + 1)
        if len(ids)
        else ()
    ):
        query_ids, queries = batch["query_id"].to_numpy(), to_matrix(
            batch["embedding"], dimensions
        )
        scanned = _compute_probe_offsets(batch, cells)
        approx_scores = np.full((len(batch), len(ids)), -np.inf)
        for query_mask, cell_slice in zip(scanned.T >= 0, cell_slices):
            approx_scores[query_mask, cell_slice] = (
                queries[query_mask] @ vectors[cell_slice].T
            )
        approx_scores[query_ids[:, None] == ids] = -np.inf

        # Floating-point rounding in a matrix product depends on row position, so use it only to shortlist candidates.
        cutoff = np.partition(approx_scores, -min(k, len(ids)), axis=1)[
            :, -min(k, len(ids))
        ]
        cutoff -= 1e-12 * max_norm * np.linalg.norm(queries, axis=1)
        query_idx, entry_idx = np.nonzero(
            (approx_scores >= cutoff[:, None]) & (approx_scores > -np.inf)
        )
        scores = sum(
            queries[query_idx, dim] * vectors[entry_idx, dim]
            for dim in range(dimensions)
        )
        top_k = np.lexsort((ids[entry_idx], -scores, query_idx))[
            concat_ranges(0, np.bincount(query_idx)) < k
        ]
        query_idx, entry_idx = query_idx[top_k], entry_idx[top_k]
        results.append(
            (
                query_ids[query_idx],
                ids[entry_idx],
                scores[top_k],
                scanned[query_idx, cell_idx[entry_idx]],
            )
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        ["query_id", "vec_id", "score", "passed"],
    )


def _limit_duplicate_vectors(entries: pa.Table, dimensions: int, k: int) -> pa.Table:
    """Keep the first `k + 1` copies of each vector. Ties go to the smaller id, so later copies cannot be returned."""
    row_bytes = (
        to_matrix(entries["embedding"], dimensions).view(f"V{8 * dimensions}").ravel()
    )
    _, inverse, counts = np.unique(row_bytes, return_inverse=True, return_counts=True)
    return entries.take(
        np.sort(np.argsort(inverse, kind="stable")[concat_ranges(0, counts) <= k])
    )


def _compute_probe_offsets(probes: pa.RecordBatch, cells: np.ndarray) -> np.ndarray:
    """Return the number of entries each query scans before each of the sorted `cells`, or -1 if it is not probed."""
    probed_cells, scanned = (
        probes[name].flatten().to_numpy() for name in ("cells", "passed")
    )
    query_idx = np.repeat(
        np.arange(len(probes)), probes["cells"].value_lengths().to_numpy()
    )
    in_shard = np.isin(probed_cells, cells)
    probe_offsets = np.full((len(probes), len(cells)), -1)
    probe_offsets[
        query_idx[in_shard], np.searchsorted(cells, probed_cells[in_shard])
    ] = scanned[in_shard]
    return probe_offsets
