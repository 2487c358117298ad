"""Assign documents to shards with Maglev consistent hashing.

Each shard has its own permutation of the slots in a prime-sized lookup table, and shards claim their
next free slot in round-robin order. Slot counts therefore differ by at most one, and adding or removing a
shard remaps few other slots. See Eisenbud et al., "Maglev: A Fast and Reliable Software Network Load
Balancer" (NSDI 2016). Assignment takes one hash and one broadcast join, with no shuffle and no Python on
the executors. The table size is configurable and independent of the corpus size.
"""

import hashlib
from collections.abc import Sequence
from itertools import count, cycle, islice
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_SLOTS = 65_537
MAX_SLOTS = 1 << 23


def build_lookup_table(
    shards: int | Sequence[int], slots: int = TABLE_SLOTS, seed: int = 0
) -> list[int]:
    """Build the slot-to-shard table from a shard count or shard ids. `slots` is rounded up to a prime.

    Keep `slots` and `seed` fixed when resharding, and allow at least 100 slots per shard.
    """
    shard_ids = list(range(shards)) if isinstance(shards, int) else sorted(set(shards))
    if not 0 < len(shard_ids) <= slots <= MAX_SLOTS:
        raise ValueError(
            f"There must be a shard, a slot for each shard, and at most {MAX_SLOTS} slots."
        )
    size = next(
        n
        for n in count(max(slots, 2))
        if all(n % divisor for divisor in range(2, isqrt(n) + 1))
    )
    positions = {
        shard: _hash_shard("offset", seed, shard) % size for shard in shard_ids
    }
    steps = {
        shard: _hash_shard("step", seed, shard) % (size - 1) + 1 for shard in shard_ids
    }

    table: list = [None] * size
    for shard in islice(cycle(shard_ids), size):
        slot, step = positions[shard], steps[shard]
        while table[slot] is not None:
            slot = (slot + step) % size
        table[slot], positions[shard] = shard, slot
    return table


def assign_shards(
    docs: DataFrame,
    shards: int | Sequence[int],
    key: str = "doc_id",
    slots: int = TABLE_SLOTS,
    seed: int = 0,
) -> DataFrame:
    """Add `slot` and `shard` columns by hashing `key`, replacing any existing columns with those names.

    Only the key is hashed, so texts may be null or of any length, and a large source is distributed evenly.
    Rows with the same key go to the same shard, as do all rows with a null key.
    """
    table = build_lookup_table(shards, slots, seed)
    shard_array = F.split(F.lit(",".join(map(str, table))), ",").cast("array<int>")
    lookup_df = docs.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(shard_array).alias("slot", "shard")
    )
    slot = F.pmod(
        F.xxhash64(F.lit(seed), F.col(key).cast("string")), F.lit(len(table))
    ).cast("int")
    df = docs.withColumn("slot", slot).drop("shard")
    return df.join(
        F.broadcast(lookup_df), df["slot"] == lookup_df["slot"], "left"
    ).drop(lookup_df["slot"])


def write_shards(
    docs: DataFrame,
    path: str,
    shards: int | Sequence[int],
    key: str = "doc_id",
    slots: int = TABLE_SLOTS,
    seed: int = 0,
) -> DataFrame:
    """Write Parquet partitioned by `shard` to a new directory and return stats (shard, documents, files, bytes).

    Adaptive query execution splits a shard that is too large for one task into multiple files.
    """
    sharded_df = assign_shards(docs, shards, key, slots, seed)
    sharded_df.hint("rebalance", "shard").sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)
    written_df = docs.sparkSession.read.schema(sharded_df.schema).parquet(path)
    metadata = written_df.metadataColumn("_metadata")
    file_stats = written_df.groupBy(
        "shard", metadata["file_path"], metadata["file_size"].alias("bytes")
    ).count()
    return file_stats.groupBy("shard").agg(
        F.sum("count").alias("documents"),
        F.count("*").alias("files"),
        F.sum("bytes").alias("bytes"),
    )


def _hash_shard(salt: str, seed: int, shard: int) -> int:
    return int.from_bytes(
        hashlib.sha256(f"{salt} {seed} {shard}".encode()).digest()[:8], "big"
    )
