"""Zstandard dictionaries for toxic and non-toxic text, and compressed word lengths under each.

Toxic documents consist mostly of non-toxic text, so Zstandard's frequency-based trainer would fill
both dictionaries with the same words. Words are instead selected by how well they separate the classes.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from starmill.llm.words import (
    Ragged,
    hash_spans,
    is_letter_or_digit,
    find_runs,
    to_utf8_bytes,
)

NON_TOXIC_VOCAB_SIZE = 8000
TOXIC_VOCAB_SIZE = 4000
# A word counts as toxic only if documents containing it have at least this many times the baseline odds of toxicity.
MIN_ODDS_RATIO = 8
NUM_LEVELS = 8
NUM_OUTCOMES = 2 * NUM_LEVELS * NUM_LEVELS

# Zstandard leaves short inputs uncompressed unless it saves several bytes, so pad each word with compressible zeros.
_PADDING = bytes(24)
_COMPRESSION_PARAMS = {
    "min_match": 4,
    "search_log": 6,
    "hash_log": 15,
    "chain_log": 17,
    "window_log": 17,
}


@dataclass(frozen=True)
class Vocabulary:
    """The distinct lowercase words in a batch of texts, with each text encoded as word IDs."""

    words: np.ndarray
    texts: Ragged

    @classmethod
    def of(cls, texts: pa.Array) -> "Vocabulary":
        utf8 = to_utf8_bytes(pc.utf8_lower(texts))
        starts, ends = find_runs(is_letter_or_digit(utf8.values))
        encoded = pa.array(hash_spans(utf8.values, starts, ends)).dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        span_indices = np.empty(len(encoded.dictionary), np.intp)
        span_indices[word_ids] = np.arange(len(word_ids))
        data = utf8.values.tobytes()
        words = [
            data[start:end]
            for start, end in zip(
                starts[span_indices].tolist(), ends[span_indices].tolist()
            )
        ]
        return cls(
            np.array(words, object),
            Ragged(word_ids, np.searchsorted(starts, utf8.offsets)),
        )

    def holders(self, row_mask: np.ndarray) -> np.ndarray:
        """Return each word's document frequency among the texts selected by `row_mask`."""
        counts = np.zeros(len(self.words), np.int64)
        for row in np.flatnonzero(row_mask):
            counts[self.texts[row]] += 1
        return counts


@dataclass(frozen=True)
class Dictionaries:
    ordinary: bytes
    toxic: bytes
    surely_toxic: bytes

    @classmethod
    def train(
        cls, words: np.ndarray, toxic_freq: np.ndarray, non_toxic_freq: np.ndarray
    ) -> "Dictionaries":
        """Build the dictionaries from each word's document frequency in toxic and non-toxic text."""
        toxic_prior = (toxic_freq.sum() + 1) / (
            toxic_freq.sum() + non_toxic_freq.sum() + 2
        )
        doc_freq = np.maximum(toxic_freq + non_toxic_freq, 1)
        llr = sum(
            count * np.log(np.maximum(count, 1) / doc_freq / prior)
            for count, prior in (
                (toxic_freq, toxic_prior),
                (non_toxic_freq, 1 - toxic_prior),
            )
        )
        odds_ratio = (
            toxic_freq / toxic_prior / ((non_toxic_freq + 0.01) / (1 - toxic_prior))
        )
        # Correct for multiple comparisons: more candidate words require a higher log-likelihood ratio (LLR).
        min_llr = np.log1p(np.count_nonzero(toxic_freq > 1) / 3)
        toxic_ids = _select_top_indices(
            llr,
            (odds_ratio >= MIN_ODDS_RATIO) & (llr >= min_llr) & (toxic_freq > 1),
            TOXIC_VOCAB_SIZE,
        )
        confident_ids = toxic_ids[
            (llr[toxic_ids] >= 2 * min_llr)
            & (odds_ratio[toxic_ids] >= MIN_ODDS_RATIO**3)
        ]

        # Prioritize non-toxic words that resemble toxic ones, where the two dictionaries must differ most.
        is_non_toxic = non_toxic_freq > 1
        is_non_toxic[toxic_ids] = False
        candidates = words[is_non_toxic]
        scores = non_toxic_freq.astype(float)
        bytes_saved = np.fromiter(
            map(len, candidates), int
        ) - compute_compressed_lengths(
            _build_dictionary_content(words[toxic_ids]), candidates
        )
        scores[is_non_toxic] *= 4.0 ** np.clip(bytes_saved, 0, NUM_LEVELS)
        return cls(
            *(
                _build_dictionary_content(words[ids])
                for ids in (
                    _select_top_indices(scores, is_non_toxic, NON_TOXIC_VOCAB_SIZE),
                    toxic_ids,
                    confident_ids,
                )
            )
        )

    def outcomes(self, words: np.ndarray) -> np.ndarray:
        """Map each word to a code below `NUM_OUTCOMES`, or 0 if the toxic dictionary does not compress it better.

        The code combines the word's compressed length under the toxic dictionary, the bytes saved relative to
        the non-toxic one, and whether the high-confidence toxic dictionary does as well as the full one.
        """
        toxic_lengths = compute_compressed_lengths(self.toxic, words)
        candidate_ids = np.flatnonzero(
            toxic_lengths <= np.fromiter(map(len, words), int)
        )
        gain = (
            compute_compressed_lengths(self.ordinary, words[candidate_ids])
            - toxic_lengths[candidate_ids]
        )
        candidate_ids = candidate_ids[gain > 0]
        gain = gain[gain > 0]
        is_confident = (
            compute_compressed_lengths(self.surely_toxic, words[candidate_ids])
            <= toxic_lengths[candidate_ids]
        )
        outcomes = np.zeros(len(words), np.intp)
        outcomes[candidate_ids] = np.ravel_multi_index(
            (is_confident, toxic_lengths[candidate_ids], gain),
            (2, NUM_LEVELS, NUM_LEVELS),
            mode="clip",
        )
        return outcomes


def compute_compressed_lengths(
    dict_content: bytes, words: Sequence[bytes]
) -> np.ndarray:
    """Return the bytes each space-delimited word adds to a frame when compressed separately with the dictionary."""
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY2, **_COMPRESSION_PARAMS
    )
    dictionary = zstandard.ZstdCompressionDict(
        dict_content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=parameters
    ).compress
    return np.array(
        [len(compress(b" %b %b" % (word, _PADDING))) for word in words], int
    ) - len(compress(_PADDING))


def _select_top_indices(scores: np.ndarray, mask: np.ndarray, top_k: int) -> np.ndarray:
    """Return the `top_k` indices in `mask` by score. The best come last, where match offsets are shortest."""
    candidates = np.flatnonzero(mask)
    return candidates[np.argsort(scores[candidates], kind="stable")][-top_k:]


def _build_dictionary_content(words: np.ndarray) -> bytes:
    # Pad both ends because Zstandard finds no matches in the first and last bytes of a dictionary.
    padding = b"\n" * 8
    return b" ".join([padding, *words, padding])
