"""Pack document pieces into training sequences using bounded-space online best-fit bin packing.

Pieces are hash-partitioned into groups of a fixed target size, regardless of source or length. Each group
is packed independently, longest pieces first, so a task holds only its open bins and one batch in memory.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from starmill.llm.executors import prepare_executors
from starmill.llm.tokens import MAX_SEQUENCE_LENGTH
from starmill.workspace import materialize, get_shuffle_partitions

MAX_OPEN_BINS = 8192
PIECES_PER_GROUP = 24_000

_BIN_BITS = 32


class BestFitPacker:
    """Best-fit packer with at most `open_bins` open bins. Bit `n` of the bitset is set if one has `n` tokens free."""

    def __init__(self, capacity: int, open_bins: int):
        self._capacity = capacity
        self._unused_slots = open_bins
        self._bitset = 0
        self._by_free_space: list[list[int]] = [[] for _ in range(capacity)]
        self.bins = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to the best-fitting bin, opening a new one if none fits, and return (bin, offset)."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"A piece must have 1 to {self._capacity} tokens, not {length}."
            )
        if candidate_mask := self._bitset >> length:
            free_space = length + _lowest_set_bit(candidate_mask)
            bin_id = self._take(free_space)
        else:
            if not self._unused_slots and length < self._capacity:
                self._close_fullest()
            bin_id, free_space = self.bins, self._capacity
            self.bins += 1
        if remaining := free_space - length:
            self._by_free_space[remaining].append(bin_id)
            self._bitset |= 1 << remaining
            self._unused_slots -= 1
        return bin_id, self._capacity - free_space

    def _close_fullest(self) -> None:
        self._take(_lowest_set_bit(self._bitset))

    def _take(self, free_space: int) -> int:
        bins = self._by_free_space[free_space]
        if len(bins) == 1:
            self._bitset ^= 1 << free_space
        self._unused_slots += 1
        return bins.pop()


def pack(
    pieces: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    open_bins: int = MAX_OPEN_BINS,
    lane_pieces: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces (doc_id, piece, length, ...), filling sequences contiguously from 0.

    Existing columns with those names are replaced; all others are preserved. Ties in length are
    broken by hash, so the result is deterministic. Duplicate rows are packed separately.
    """
    spark = pieces.sparkSession
    prepare_executors(spark)
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    num_groups = pieces.count() // lane_pieces + 1
    piece_hash = F.xxhash64("doc_id", "piece")
    # `sequence_id` temporarily holds the group id until the piece is assigned to a bin.
    sorted_pieces = (
        pieces.withColumn("sequence_id", F.pmod(piece_hash, F.lit(num_groups)))
        .repartitionById(
            min(num_groups, get_shuffle_partitions(spark)),
            F.col("sequence_id").cast("int"),
        )
        .sortWithinPartitions(
            "sequence_id", F.desc("length"), piece_hash, *pieces.columns
        )
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_group_id, packer = None, None
        for batch in batches:
            group_ids = batch["sequence_id"].to_numpy()
            placements = []
            for group_id, length in zip(
                group_ids.tolist(), batch["length"].to_numpy().tolist()
            ):
                if group_id != current_group_id:
                    current_group_id = group_id
                    packer = BestFitPacker(capacity, open_bins)
                placements.append(packer.place(length))
            bin_ids, offsets = np.array(placements, np.int64).reshape(-1, 2).T
            sequence_ids = pa.array(group_ids << _BIN_BITS | bin_ids)
            packed_batch = batch.drop_columns("sequence_id").append_column(
                "sequence_id", sequence_ids
            )
            yield packed_batch.append_column("offset", pa.array(offsets))

    return sorted_pieces.mapInArrow(
        pack_partition, StructType([*sorted_pieces.schema]).add("offset", LongType())
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return (sequence_id, ids, doc_ids, offsets): each sequence's concatenated binary token ids and piece offsets."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
