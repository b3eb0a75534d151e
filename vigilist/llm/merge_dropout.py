"""BPE-dropout: byte-pair merging with randomly dropped merges (Provilkov, Emelianenko and Voita, ACL 2020).

A priority queue holds every pair of adjacent symbols that the vocabulary can merge. The lowest-rank pair
is popped next, with ties going to the leftmost. A hash of the pair and its position's key decides
whether it is merged or dropped; a merge pushes the two pairs that it forms onto the queue.

All functions take symbols that are split into runs. Merges never cross run boundaries.
"""

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd

from vigilist.llm.arrays import concat_ranges, mix64

TOMBSTONE = -1

# Runs shorter than one of these widths are batched by width, and each queue step is vectorized across the batch.
_WIDTHS = (4, 8, 16, 32, 64)
_NO_PAIR = np.iinfo(np.int32).max
_DRAW_BITS = 64


@dataclass(frozen=True)
class MergeTable:
    """Lookup table of mergeable pairs. ``rank``, ``merged`` and ``salt`` end with a sentinel for all other pairs."""

    pairs: pd.Index
    rank: np.ndarray
    merged: np.ndarray
    salt: np.ndarray

    @classmethod
    def of(
        cls, left: np.ndarray, right: np.ndarray, merged: np.ndarray, rank: np.ndarray
    ) -> "MergeTable":
        salt = mix64(np.arange(1, len(left) + 2, dtype=np.uint64)) | np.uint64(1)
        ranks = np.append(rank, _NO_PAIR).astype(np.int32)
        symbols = np.append(merged, TOMBSTONE)
        return cls(pd.Index(pair_key(left, right)), ranks, symbols, salt)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.pairs.get_indexer(pair_key(left, right))


def pair_key(left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray | int:
    """Encode two symbol ids below a million as one key; the prime multiplier spreads keys across a hash table."""
    return left * 1_000_003 + right


def _merge_long_run(
    symbols: np.ndarray, keys: np.ndarray, table: MergeTable, drop_threshold: int
) -> list[int]:
    """Merge a single run, using a heap as the priority queue."""
    size = len(symbols)
    pairs = table.find(symbols[:-1], symbols[1:])
    heap = [
        (int(table.rank[pair]), pos, pair)
        for pos, pair in enumerate(pairs.tolist())
        if pair >= 0
    ]
    heapq.heapify(heap)
    pending_pairs = [*pairs.tolist(), -1, -1]
    result = [*symbols.tolist(), TOMBSTONE]
    prev_pos = list(range(-1, size))
    next_pos = list(range(1, size + 2))
    while heap:
        _, pos, pair = heapq.heappop(heap)
        if (
            pending_pairs[pos] != pair
            or int(keys[pos]) * int(table.salt[pair]) % 2**_DRAW_BITS < drop_threshold
        ):
            continue
        removed = next_pos[pos]
        result[pos], result[removed], pending_pairs[removed] = (
            int(table.merged[pair]),
            TOMBSTONE,
            -1,
        )
        next_pos[pos], prev_pos[next_pos[removed]] = next_pos[removed], pos
        for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
            key = pair_key(result[left], result[right])
            pending_pairs[left] = table.pairs.get_loc(key) if key in table.pairs else -1
            if pending_pairs[left] >= 0:
                heapq.heappush(
                    heap,
                    (int(table.rank[pending_pairs[left]]), left, pending_pairs[left]),
                )
    return result[:size]


def _merge_short_runs(
    symbols: np.ndarray,
    pending_pairs: np.ndarray,
    keys: np.ndarray,
    width: int,
    table: MergeTable,
    drop_threshold: int,
) -> None:
    """Merge a batch of runs in place, each padded to ``width``. Padding never merges, so it separates the runs."""
    ranks = table.rank[pending_pairs]
    ranks_by_run = ranks.reshape(-1, width)
    positions = np.arange(len(symbols))
    prev_pos, next_pos = positions - 1, positions + 1
    active_runs = np.arange(len(ranks_by_run))
    while len(active_runs):
        pos = active_runs * width + ranks_by_run.take(active_runs, axis=0).argmin(
            axis=1
        )
        has_pair = ranks[pos] != _NO_PAIR
        active_runs = active_runs[has_pair]
        pos = pos[has_pair]
        ranks[pos] = _NO_PAIR
        pos = pos[keys[pos] * table.salt[pending_pairs[pos]] >= drop_threshold]

        removed, left = next_pos[pos], prev_pos[pos]
        right = next_pos[removed]
        merged = table.merged[pending_pairs[pos]]
        symbols[pos], symbols[removed], ranks[removed] = merged, TOMBSTONE, _NO_PAIR
        next_pos[pos], prev_pos[right] = right, pos
        for pair_pos, pair in (
            (left, table.find(symbols[left], merged)),
            (pos, table.find(merged, symbols[right])),
        ):
            pending_pairs[pair_pos], ranks[pair_pos] = pair, table.rank[pair]


def merge_runs(
    symbols: np.ndarray,
    keys: np.ndarray,
    starts: np.ndarray,
    table: MergeTable,
    dropout: float,
) -> np.ndarray:
    """Merge each run that begins at one of ``starts``. A merged token is stored at its first symbol's position.

    ``keys`` holds a well-mixed unsigned 64-bit key for every position; the same keys give the same result.
    """
    drop_threshold = min(int(dropout * 2**_DRAW_BITS), 2**_DRAW_BITS - 1)
    lengths = np.diff(starts, append=len(symbols))
    initial_pairs = np.append(table.find(symbols[:-1], symbols[1:]), -1)
    initial_pairs[starts - 1] = -1
    result = symbols.copy()

    size_class = np.where(
        lengths > 1, np.searchsorted(_WIDTHS, lengths, side="right"), -1
    )
    for index, width in enumerate(_WIDTHS):
        run_idx = np.flatnonzero(size_class == index)
        source = concat_ranges(starts[run_idx], lengths[run_idx])
        dest = concat_ranges(np.arange(len(run_idx)) * width, lengths[run_idx])
        padded_symbols, pending_pairs = np.full((2, len(run_idx) * width), TOMBSTONE)
        padded_keys = np.zeros(len(padded_symbols), np.uint64)
        padded_symbols[dest], pending_pairs[dest], padded_keys[dest] = (
            symbols[source],
            initial_pairs[source],
            keys[source],
        )
        _merge_short_runs(
            padded_symbols, pending_pairs, padded_keys, width, table, drop_threshold
        )
        result[source] = padded_symbols[dest]
    for run in np.flatnonzero(size_class == len(_WIDTHS)):
        run_slice = slice(starts[run], starts[run] + lengths[run])
        result[run_slice] = _merge_long_run(
            symbols[run_slice], keys[run_slice], table, drop_threshold
        )
    return result
