"""Bit-parallel longest common subsequence (LCS), storing each dynamic programming row in one integer.

See Hyyrö, "Bit-Parallel LCS-length Computation Revisited" (AWOCA 2004).
"""

from collections import defaultdict
from collections.abc import Hashable, Sequence
from functools import lru_cache
from itertools import accumulate, islice
from math import isqrt


def find_lcs_indices(left: Sequence[Hashable], right: Sequence[Hashable]) -> list[int]:
    """Return the ascending indices in `left` of one longest common subsequence with `right`."""
    common = set(left) & set(right)
    left_indices = [index for index, item in enumerate(left) if item in common]
    right_items = [item for item in right if item in common]
    columns_by_item = defaultdict(list)
    for column, item in enumerate(right_items):
        columns_by_item[item].append(column)
    full_mask = (1 << len(right_items)) - 1

    @lru_cache(maxsize=1024)
    def get_match_mask(item: Hashable) -> int:
        return sum(1 << column for column in columns_by_item[item])

    def compute_next_row(row: int, index: int) -> int:
        """Compute the next row, where a zero bit marks a column at which the LCS length increases."""
        matched = row & get_match_mask(left[index])
        return ((row + matched) | (row - matched)) & full_mask

    # Checkpoint every `stride` rows and recompute the rest while backtracking to save memory on long pages.
    stride = isqrt(len(left_indices)) + 1
    checkpoints = list(
        islice(
            accumulate(left_indices, compute_next_row, initial=full_mask),
            0,
            len(left_indices),
            stride,
        )
    )
    lcs_indices, width = [], len(right_items)
    while checkpoints:
        block_indices = left_indices[
            (len(checkpoints) - 1) * stride : len(checkpoints) * stride
        ]
        rows = list(
            accumulate(block_indices, compute_next_row, initial=checkpoints.pop())
        )
        for index, row in zip(reversed(block_indices), reversed(rows)):
            while (
                width
                and right_items[width - 1] != left[index]
                and row >> (width - 1) & 1
            ):
                width -= 1
            if width and right_items[width - 1] == left[index]:
                lcs_indices.append(index)
                width -= 1
    return lcs_indices[::-1]
