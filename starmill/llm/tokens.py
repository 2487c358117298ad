"""Tokenize documents and split the token ids into pieces that fit in a training sequence."""

import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmill.llm.executors import prepare_executors
from starmill.llm.words import Ragged, concat_ranges, iter_text_slices

MAX_SEQUENCE_LENGTH = 2048
ID_BYTES = 4
REMEMBERED_WORDS = 1_500_000

_SLICE_BYTES = 1 << 23
_ENCODE_BATCH_BYTES = 1 << 16
_WHITESPACE_PROBE = " One two,  three's\n\nfour\t5 é\r\n"


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = MAX_SEQUENCE_LENGTH,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append `eos_id`, and split the result only if it exceeds `capacity` tokens.

    Returns (doc_id, piece, start, length, ids). `ids` is binary, with one little-endian uint32 per token,
    and `start` is the piece's token offset in the document. A null or empty text yields only the EOS token.
    Duplicate rows yield duplicate pieces, a null doc_id stays null, and other columns are ignored.
    """
    prepare_executors(docs.sparkSession)
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _get_encoder(definition.value)
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"], _SLICE_BYTES):
                ids = encoder.encode(batch["text"][text_slice].fill_null(""))
                ids_with_eos = Ragged.of_sizes(
                    np.insert(ids.values, ids.offsets[1:], eos_id), ids.sizes + 1
                )
                yield _pieces(batch["doc_id"][text_slice], ids_with_eos, capacity)
            pa.default_memory_pool().release_unused()

    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    return texts.mapInArrow(
        tokenize_batches,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


class Encoder:
    """Encodes texts with a per-word cache if the tokenizer ignores whitespace, and as whole texts otherwise."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        text_ids, word_ids = (
            self._lists(pa.array(texts))
            for texts in ([_WHITESPACE_PROBE], _WHITESPACE_PROBE.split())
        )
        self._by_word = text_ids.flatten() == word_ids.flatten()
        self._words = pa.array([""])
        self._ids = self._lists(self._words)

    def encode(self, texts: pa.Array) -> Ragged:
        if not self._by_word:
            ids = self._lists(texts)
            return Ragged(ids.values.to_numpy(), ids.offsets.to_numpy())
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.values.dictionary_encode()
        ids = self._of_words(dict_encoded.dictionary).take(dict_encoded.indices)
        return Ragged(
            ids.values.to_numpy(), ids.offsets.to_numpy()[words.offsets.to_numpy()]
        )

    def _of_words(self, unique_words: pa.Array) -> pa.Array:
        """Return token ids per word. The lookup builds its hash table on `unique_words`, not the cache, to keep it small."""
        batch_indices = pc.index_in(self._words, unique_words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(unique_words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        new_words = unique_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        ids = pa.concat_arrays([self._ids, self._lists(new_words)])
        # Frequent words tend to appear early, so cache the first words seen and never evict.
        if len(self._words) < REMEMBERED_WORDS:
            self._words, self._ids = (
                pa.concat_arrays([self._words, new_words])[:REMEMBERED_WORDS],
                ids[:REMEMBERED_WORDS],
            )
        return ids.take(cache_indices)

    def _lists(self, texts: pa.Array) -> pa.Array:
        id_arrays = [pa.array([], pa.list_(pa.uint32()))]
        for text_slice in iter_text_slices(texts, _ENCODE_BATCH_BYTES):
            encodings = self._tokenizer.encode_batch_fast(
                texts[text_slice].to_pylist(), add_special_tokens=False
            )
            id_arrays.append(
                pa.array([encoding.ids for encoding in encodings], id_arrays[0].type)
            )
        return pa.concat_arrays(id_arrays)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    """Return the Python worker's shared encoder. Parallelism is off by default because a task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


def _pieces(doc_ids: pa.Array, ids: Ragged, capacity: int) -> pa.RecordBatch:
    piece_counts = -(-ids.sizes // capacity)
    doc_indices = np.repeat(np.arange(len(ids)), piece_counts)
    piece_indices = concat_ranges(0, piece_counts)
    offsets = np.append(
        ids.offsets[doc_indices] + piece_indices * capacity, ids.offsets[-1]
    )
    buffers = [
        None,
        pa.py_buffer((offsets * ID_BYTES).astype(np.int32)),
        pa.py_buffer(ids.values.astype("<u4")),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": np.diff(offsets),
            "ids": pa.Array.from_buffers(pa.binary(), len(piece_indices), buffers),
        }
    )
