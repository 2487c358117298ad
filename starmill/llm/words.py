"""Vectorized NumPy hashing of words and word shingles for batches of texts.

Words are delimited by ASCII whitespace. Null texts are treated as empty.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST_MIX, _SECOND_MIX = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows, where row `i` is `values[offsets[i] : offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def where(self, mask: np.ndarray) -> "Ragged":
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def reduce(
        self, ufunc: np.ufunc, values: np.ndarray, fill_value: float = 0
    ) -> np.ndarray:
        """Reduce each row of `values` with `ufunc`, using this array's offsets. Empty rows get `fill_value`."""
        result = np.full((len(self), *values.shape[1:]), fill_value, values.dtype)
        nonempty_rows = np.flatnonzero(self.sizes)
        result[nonempty_rows] = ufunc.reduceat(values, self.offsets[nonempty_rows])
        return result

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow list array, reinterpreting the values as int64."""
        return pa.ListArray.from_arrays(
            self.offsets.astype(np.int32), self.values.view(np.int64)
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    values = values.astype(np.uint64, copy=False) + _GOLDEN
    values ^= values >> 30
    values *= _FIRST_MIX
    values ^= values >> 27
    values *= _SECOND_MIX
    values ^= values >> 31
    return values


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `sizes`."""
    ends = np.cumsum(sizes, dtype=np.int64)
    return np.repeat(starts - (ends - sizes), sizes) + np.arange(
        ends[-1] if len(ends) else 0
    )


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of whole texts, each within `max_bytes`. An oversized text gets its own slice."""
    ends = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, dtype=np.int64
    )
    start = 0
    while start < len(ends):
        byte_offset = ends[start - 1] if start else 0
        stop = max(
            start + 1, int(np.searchsorted(ends, byte_offset + max_bytes, "right"))
        )
        yield slice(start, stop)
        start = stop


def to_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> Ragged:
    """Return each text's UTF-8 bytes with a trailing space, so words never cross text boundaries."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    empty, space = (pa.scalar(text, pa.large_binary()) for text in (b"", b" "))
    padded = pc.binary_join_element_wise(
        texts.cast(pa.large_binary()).fill_null(empty), empty, space
    )
    _, offsets, data = padded.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(padded) + 1)
    return Ragged(np.frombuffer(data, np.uint8, offsets[-1]), offsets)


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | (data - np.uint8(0x09) < 5)


def is_letter_or_digit(data: np.ndarray) -> np.ndarray:
    """Return a mask of alphanumeric bytes.

    Non-ASCII characters count as letters, except the punctuation and symbols in U+0080-U+00BF and U+2000-U+2FFF.
    """
    mask = (
        ((data | 0x20) - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
        | (data >= 0x80)
    )
    for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
        mask[
            np.flatnonzero(data[:-length] == lead_byte)[:, None] + np.arange(length)
        ] = False
    return mask


def find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each full byte span, reading it in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = mix64(
        uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)

    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, tail_counts)
    offsets = 8 * concat_ranges(1, tail_counts)
    tail_blocks = (
        uint64_view[starts[span_indices] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_indices] - offsets, 8)]
    )
    hashes[long_spans] = mix64(
        hashes[long_spans]
        + np.add.reduceat(
            mix64(tail_blocks ^ mix64(offsets)), np.cumsum(tail_counts) - tail_counts
        )
    )
    return hashes


def count_words(texts: pa.Array) -> np.ndarray:
    text_bytes = to_utf8_bytes(texts)
    starts, _ = find_runs(~is_space(text_bytes.values))
    return np.diff(np.searchsorted(starts, text_bytes.offsets))


def hash_words(texts: pa.Array) -> Ragged:
    """Hash the words of each text after ASCII lowercasing."""
    text_bytes = to_utf8_bytes(pc.ascii_lower(texts))
    starts, ends = find_runs(~is_space(text_bytes.values))
    return Ragged(
        hash_spans(text_bytes.values, starts, ends),
        np.searchsorted(starts, text_bytes.offsets),
    )


def hash_shingles(texts: pa.Array, width: int) -> Ragged:
    """Hash every shingle of `width` words. A shorter text yields one shingle, or none if it has no words."""
    word_hashes = hash_words(texts)
    word_counts = word_hashes.sizes
    # Zero padding after each text adds nothing to a hash and keeps shingles from crossing text boundaries.
    starts = word_hashes.offsets[:-1] + (width - 1) * np.arange(len(word_hashes))
    padded = np.zeros(
        len(word_hashes.values) + (width - 1) * (len(word_hashes) + 1), np.uint64
    )
    padded[concat_ranges(starts, word_counts)] = word_hashes.values

    num_windows = len(padded) - width + 1
    hashes = padded[:num_windows].copy()
    for shift in range(1, width):
        hashes *= _FIRST_MIX
        hashes += padded[shift : shift + num_windows]
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    return Ragged.of_sizes(
        mix64(hashes[concat_ranges(starts, shingle_counts)]), shingle_counts
    )


def build_shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return each text's distinct hashes from `hash_shingles`, in ascending order."""
    shingles = hash_shingles(texts, width)
    for row in range(len(shingles)):
        shingles[row].sort()
    is_first = np.ones(len(shingles.values) + 1, bool)
    is_first[1:-1] = shingles.values[1:] != shingles.values[:-1]
    is_first[shingles.offsets] = True
    return shingles.where(is_first[:-1])
