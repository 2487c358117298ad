"""Bloom filter applied before a join to avoid shuffling the text of unmatched rows."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.llm.executors import prepare_executors

# 64 MB. Filters out 99% of unmatched rows with up to 33 million keys, and 50% with up to 250 million.
MAX_WORDS = 1 << 23

_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4


def apply_bloom_filter(
    rows: DataFrame, keys: DataFrame, key: str, max_words: int = MAX_WORDS
) -> DataFrame:
    """Keep the rows whose `key`, a 64-bit hash, may be in `keys`.

    There are no false negatives. The false positive rate grows with the number of keys.
    """
    prepare_executors(rows.sparkSession)
    words = np.zeros(min(keys.count() // _KEYS_PER_WORD + 1, max_words), np.int64)
    word_index = F.pmod(F.shiftright(key, 6 * _BITS_PER_KEY), F.lit(len(words))).cast(
        "int"
    )
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int({key} >> {6 * bit} & 63))"
            for bit in range(_BITS_PER_KEY)
        )
    )
    nonzero_words = (
        keys.groupBy(word_index.alias("place"))
        .agg(F.bit_or(mask).alias("bits"))
        .toArrow()
    )
    words[nonzero_words["place"].to_numpy()] = nonzero_words["bits"].to_numpy()
    broadcast_words = rows.sparkSession.sparkContext.broadcast(words)

    def lookup_words(indices: pa.Array) -> pa.Array:
        return pa.array(broadcast_words.value[indices.to_numpy()])

    return rows.where(
        F.arrow_udf(lookup_words, "bigint")(word_index).bitwiseAND(mask) == mask
    )
