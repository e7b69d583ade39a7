"""Burrows-Wheeler transform (BWT) of collections of byte strings, and BWT merging by interleave refinement.

A BWT has one row per suffix, in sorted order, containing the symbol that precedes the suffix. Byte b is encoded as
symbol b + 1. Each string ends in its own terminator, encoded as 0, so matches never cross string boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from loomcast.llm.arrays import lengths_to_offsets, is_run_start

SYMBOL_DTYPE = np.uint16
INDEX_BITS = 21


def _forward_fill_runs(values: np.ndarray, is_start: np.ndarray) -> np.ndarray:
    """Forward-fill each run with its first value. Values must be ascending and non-negative."""
    return np.maximum.accumulate(values * is_start)


def transform(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the BWT of one shard by prefix doubling. Row i corresponds to the terminator of string i."""
    symbols = np.insert(data.astype(SYMBOL_DTYPE) + 1, offsets[1:], 0)
    size, num_strings = len(symbols), len(offsets) - 1
    if size + 256 >= 2**INDEX_BITS:
        raise ValueError(f"A shard of {size} symbols is too large to sort.")
    rank = symbols.astype(np.int64) + num_strings
    rank[symbols == 0] = np.arange(num_strings)
    suffix_array = np.arange(size)
    tied = np.arange(size)
    step = 1
    while len(tied):
        starts = suffix_array[tied]
        keys = np.sort(
            (rank[starts] << INDEX_BITS | rank.take(starts + step, mode="clip"))
            << INDEX_BITS
            | starts
        )
        suffix_array[tied] = starts = keys & 2**INDEX_BITS - 1
        is_start = is_run_start(keys >> INDEX_BITS)
        rank[starts] = _forward_fill_runs(tied, is_start)
        tied = tied[~(is_start & np.roll(is_start, -1))]
        step = 2 * step
    return symbols[suffix_array - 1]


class MergedIndex:
    """Merged BWT index over several shards, with suffixes sorted by their first `depth` symbols.

    Rows are numbered globally across shards, and `interleave` lists them in merged order. `common` is the longest
    common prefix (LCP) array: `common[i]` is the LCP length of the suffixes at positions i - 1 and i, capped at
    `depth`. The merge reads only the BWTs, without comparing text or re-sorting suffixes.
    """

    def __init__(self, transforms: Sequence[np.ndarray], depth: int) -> None:
        self.depth = depth
        self._before = np.concatenate(transforms)
        offsets = lengths_to_offsets([len(shard) for shard in transforms])
        symbol_order = np.concatenate(
            [
                np.argsort(shard, kind="stable") + offset
                for shard, offset in zip(transforms, offsets)
            ]
        )
        self._first = self._before[symbol_order]
        self._longer = np.empty(len(symbol_order), np.int32)
        self._longer[symbol_order] = np.arange(len(symbol_order))
        self.interleave = np.argsort(self._first, kind="stable").astype(np.int32)
        self.common = np.full(len(symbol_order), depth, np.int32)
        self._refine()

    def _refine(self) -> None:
        """Refine the sort order by one symbol per iteration.

        A block contains the suffixes whose prefixes are equal so far. Applying the LF mapping to a block, one symbol
        at a time, yields complete blocks for the next iteration, ordered by source block. A block can split only if
        its source just split, so each iteration visits only the blocks split by the previous one.
        """
        rows = self.interleave.copy()
        positions = np.arange(len(self.interleave), dtype=np.int32)
        is_block_start = is_run_start(self._first[rows]) | (self._first[rows] == 0)
        self.common[is_block_start] = 0
        source_blocks = _forward_fill_runs(positions, is_block_start)
        row_to_block = np.empty_like(rows)
        row_to_block[rows] = source_blocks
        for prefix_length in range(1, self.depth):
            symbols = self._before.take(rows)
            order = np.argsort(symbols, kind="stable")[
                len(rows) - np.count_nonzero(symbols) :
            ]
            if not len(order):
                break
            rows = self._longer.take(rows.take(order))
            blocks = row_to_block.take(rows)
            indices = positions[: len(rows)]
            is_old_boundary = is_run_start(blocks)
            is_new_boundary = is_run_start(source_blocks.take(order)) & ~is_old_boundary
            block_starts = _forward_fill_runs(indices, is_old_boundary)
            is_split = np.zeros(len(rows), bool)
            is_split[block_starts[is_new_boundary]] = True
            moved = np.flatnonzero(is_split.take(block_starts))
            rows = rows.take(moved)
            targets = (blocks + indices - block_starts).take(moved)
            source_blocks = _forward_fill_runs(
                targets, (is_old_boundary | is_new_boundary).take(moved)
            )
            self.common[targets[is_new_boundary.take(moved)]] = prefix_length
            self.interleave[targets] = rows
            row_to_block[rows] = source_blocks

    def repeats(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the string index and length of each suffix that shares its first `depth` symbols with another."""
        matches_previous = self.common >= self.depth
        is_repeated = np.zeros(len(matches_previous), bool)
        is_repeated[
            self.interleave[matches_previous | np.roll(matches_previous, -1)]
        ] = True
        rows = np.flatnonzero(self._first == 0)
        string_ids = np.arange(len(rows))
        ids_by_length = []
        while len(rows):
            ids_by_length.append(string_ids[is_repeated[rows]])
            has_predecessor = self._before[rows] != 0
            rows = self._longer[rows[has_predecessor]]
            string_ids = string_ids[has_predecessor]
        return np.concatenate(ids_by_length), np.repeat(
            np.arange(len(ids_by_length)), [len(ids) for ids in ids_by_length]
        )
