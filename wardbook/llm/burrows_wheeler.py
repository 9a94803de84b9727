"""Build and merge Burrows-Wheeler transforms (BWTs) of string collections within a single task.

A shard's suffixes are sorted once, when its BWT is built. Merging only determines how the shards'
rows interleave (Holt and McMillan, 2014): rows that share a prefix form a block, and each pass
splits the blocks by a longer prefix. Singleton blocks are final and skip later passes. The depth
at which a boundary appears gives the common prefix length across it (Egidi and Manzini, 2017).

A pass can double the depth (prefix doubling) instead of adding one, so 200 bytes take nine passes.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from wardbook.llm.batches import changes, lengths_to_offsets

# End-of-string sentinel; never matches any symbol, even another END. Byte b is encoded as b + 1.
END = 0
SYMBOL = np.dtype("<u2")


def transform(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the BWT of the strings concatenated in ``data``: the symbol before each sorted suffix.

    Empty suffixes sort first, in input string order.
    """
    symbols = np.insert(data.astype(SYMBOL) + 1, np.cumsum(lengths), END)
    size, depth = len(symbols), 1
    rank = symbols.astype(np.int64) + len(lengths)
    rank[symbols == END] = np.arange(len(lengths))
    suffix_array = np.arange(size)
    positions = np.arange(size)
    while len(positions):
        tied_suffixes = suffix_array[positions]
        rank_bits = int(rank.max()).bit_length() + 1
        keys = rank[tied_suffixes]
        ranks_per_key = 63 // rank_bits
        for i in range(1, ranks_per_key):
            keys = keys << rank_bits | rank.take(tied_suffixes + i * depth, mode="clip")
        positions, _ = _split_blocks(
            suffix_array, rank, positions, keys, np.argsort(keys)
        )
        depth *= ranks_per_key
    return symbols[suffix_array - 1]


class MergedBwt:
    """The rows of several BWTs, merged by the first ``depth`` symbols of their suffixes.

    Rows and strings are numbered consecutively across shards. ``order`` is the merged row order.
    ``common[i]`` is the last refinement depth at which ``order[i - 1]`` and ``order[i]`` matched;
    it equals ``depth`` if and only if they share a prefix of that length.
    """

    def __init__(self, shards: Sequence[np.ndarray], depth: int):
        offsets = lengths_to_offsets([len(shard) for shard in shards])
        self._before = np.concatenate(shards)
        # Inverse LF mapping: map each row to the row of its suffix without the first symbol.
        self._shorter = np.concatenate(
            [
                np.argsort(shard, kind="stable") + start
                for shard, start in zip(shards, offsets)
            ]
        )
        self._first = self._before[self._shorter]
        self.order, self.common = self._interleave(depth)

    def _interleave(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        size = len(self._first)
        order = np.arange(size)
        block_ids = np.empty(size, np.int64)
        match_depths = np.zeros(size, np.int32)
        symbol_ranks = np.where(self._first == END, order, self._first + np.int64(size))

        def refine(
            positions: np.ndarray, keys: np.ndarray, new_depth: int
        ) -> np.ndarray:
            # Each shard's keys are already sorted within a block, so a stable sort just merges runs.
            tied_positions, non_start_positions = _split_blocks(
                order, block_ids, positions, keys, np.argsort(keys, kind="stable")
            )
            match_depths[non_start_positions] = new_depth
            return tied_positions

        positions, jump_table = (
            refine(np.arange(size), symbol_ranks, 1),
            self._shorter.copy(),
        )
        for current_depth, next_depth in pairwise(_depth_schedule(depth)):
            rows = order[positions]
            tail_rows = jump_table[rows]
            ranks, successors = (
                (block_ids, jump_table)
                if next_depth == 2 * current_depth
                else (symbol_ranks, self._shorter)
            )
            keys = block_ids[rows] << 32 | ranks[tail_rows]
            jump_table[rows] = successors[tail_rows]
            positions = refine(positions, keys, next_depth)
        return order, match_depths

    def locate(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the string index and length of each suffix, in merged order.

        Traverses all strings backwards at once via the LF mapping, from their empty suffixes.
        """
        lf_mapping = np.empty_like(self._shorter)
        lf_mapping[self._shorter] = np.arange(len(lf_mapping))
        string_ids = np.empty(len(lf_mapping), np.int32)
        suffix_lengths = np.empty(len(lf_mapping), np.int32)
        rows = np.flatnonzero(self._first == END)
        active_ids, length = np.arange(len(rows)), 0
        while len(rows):
            string_ids[rows], suffix_lengths[rows] = active_ids, length
            has_previous = self._before[rows] != END
            rows = lf_mapping[rows[has_previous]]
            active_ids = active_ids[has_previous]
            length = length + 1
        return string_ids[self.order], suffix_lengths[self.order]


def _depth_schedule(depth: int) -> list[int]:
    """Return refinement depths from 1 to ``depth``, doubling or adding one at each step."""
    if depth == 1:
        return [1]
    return [*_depth_schedule(depth - 1 if depth % 2 else depth // 2), depth]


def _split_blocks(
    order: np.ndarray,
    block_ids: np.ndarray,
    positions: np.ndarray,
    keys: np.ndarray,
    sort_indices: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort ``order[positions]`` by key in place and set each row's block id to its block's start.

    Returns the positions in all non-singleton blocks, and the same positions without block starts.
    """
    rows = order[positions[sort_indices]]
    is_block_start = changes(keys[sort_indices])
    order[positions] = rows
    block_ids[rows] = np.maximum.accumulate(positions * is_block_start)
    is_singleton = is_block_start & np.append(is_block_start[1:], True)
    return positions[~is_singleton], positions[~is_block_start]
