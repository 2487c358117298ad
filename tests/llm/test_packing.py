import os
import random
import struct
import zlib
from collections import defaultdict
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starmill.llm import tokens
from starmill.llm.defaults import get_default_tokenizer_path
from starmill.llm.packing import BestFitPacker, assemble_sequences, pack
from starmill.llm.queries import plan_sequences
from starmill.llm.tables import read_table
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_prose
from tests.support import collect_sorted

TOKENIZER_EDGE_CASES = [
    "It's  1,234.5\r\nΟΔΟΣ İ é ́x",
    "a<|endoftext|>b <|startoftext|>",
    "x y\x1cz\x85",
    "w" * 5000,
]


def expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(get_default_tokenizer_path())
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_idx, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            yield doc_id, piece_idx, start, len(chunk), struct.pack(
                f"<{len(chunk)}I", *chunk
            )


def get_sequence_lengths(packed_df):
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    return list(sequence_lengths.values())


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_full_text_tokenization(name, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 5)
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    encoder = tokens.Encoder(tokenizer_json)
    texts = [*TOKENIZER_EDGE_CASES, *EDGE_CASE_TEXTS[1:]]
    reference_encodings = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    expected = [encoding.ids for encoding in reference_encodings]
    for _ in range(2):
        actual = encoder.encode(pa.array(texts))
        assert [actual[i].tolist() for i in range(len(texts))] == expected


@given(st.lists(st.integers(1, 12)), st.integers(1, 4))
def test_bitset_best_fit_matches_linear_scan_of_open_bins(lengths, max_open_bins):
    packer, free_spaces = BestFitPacker(12, max_open_bins), []
    for length in lengths:
        best_fit_space = min(
            (space for space in free_spaces if space >= length), default=12
        )
        if best_fit_space < 12:
            free_spaces.remove(best_fit_space)
        elif len(free_spaces) == max_open_bins and length < 12:
            free_spaces.remove(min(free_spaces))
        free_spaces += [best_fit_space - length] if best_fit_space > length else []
        assert packer.place(length)[1] == 12 - best_fit_space


def test_edge_case_documents_round_trip_through_packing(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *TOKENIZER_EDGE_CASES,
        "a " * 63,
        "a " * 64,
        generate_prose(rng, 20_000),
        *(generate_prose(rng, 9) for _ in range(200)),
    ]
    rows = [*enumerate(texts), (3, texts[3])]
    pieces = tokens.tokenize_into_pieces(
        create_documents_df(spark, rows), get_default_tokenizer_path(), capacity=64
    )
    packed_df = pack(
        pieces.selectExpr("*", "'stale' AS offset"),
        capacity=64,
        open_bins=8,
        lane_pieces=100,
    ).cache()
    assert collect_sorted(
        packed_df, "doc_id", "piece", "start", "length", "ids"
    ) == sorted(expected_pieces(rows, 64))
    assert max(get_sequence_lengths(packed_df)) <= 64
    sequences = dict(
        collect_sorted(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    for sequence_id, offset, token_bytes in collect_sorted(
        packed_df, "sequence_id", "offset", "ids"
    ):
        assert sequences[sequence_id][4 * offset :].startswith(token_bytes)


def test_empty_input_returns_no_sequences(spark):
    assert (
        pack(
            tokens.tokenize_into_pieces(
                create_documents_df(spark, []), get_default_tokenizer_path()
            )
        ).count()
        == 0
    )


def test_sample_corpus_packing_is_near_optimal(spark, sample_folder):
    rows = collect_sorted(
        read_table(spark, sample_folder, "documents"), "doc_id", "text"
    )
    packed_df = plan_sequences(spark, sample_folder)
    assert collect_sorted(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sorted(
        (*piece, zlib.crc32(token_bytes))
        for *piece, token_bytes in expected_pieces(rows, 2048)
    )
    lengths = get_sequence_lengths(packed_df)
    assert max(lengths) <= 2048 and len(lengths) <= sum(lengths) // 2048 + 2
