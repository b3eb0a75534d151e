"""Vectorized word splitting and sliding-window hashing for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from vigilist.llm.arrays import (
    list_lengths,
    parent_indices,
    concat_ranges,
    mix64,
    start_offsets,
)

# The base of the Rabin-Karp polynomial. It is odd, so it has an inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 2**64)


def string_hashes(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.array(
        [xxhash.xxh3_64_intdigest(value, seed) for value in encoded], np.uint64
    )


def rolling_hashes(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Compute the Rabin-Karp hash of each window ``symbols[start:start + length]`` in constant time per window.

    A window's polynomial is the difference of two prefix sums, rescaled to start at exponent 0.
    """
    powers = np.cumprod(np.full(len(symbols), _BASE, np.uint64))
    inverse_powers = np.cumprod(np.full(len(symbols), _INVERSE_BASE, np.uint64))
    prefix_sums = np.append(np.uint64(0), np.cumsum(symbols * powers))
    return mix64(
        (prefix_sums[starts + lengths] - prefix_sums[starts]) * inverse_powers[starts]
    )


def window_starts(
    lengths: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """For concatenated sequences, return the offset and sequence index of each window that fits in one sequence."""
    window_counts = np.maximum(lengths - window_size + 1, 0)
    return concat_ranges(start_offsets(lengths), window_counts), parent_indices(
        window_counts
    )


@dataclass(frozen=True)
class Words:
    """The flattened, dictionary-encoded words of a batch of texts."""

    vocabulary: pa.Array
    """The distinct words."""
    codes: np.ndarray
    """The vocabulary index of each word occurrence."""
    counts: np.ndarray
    """The number of words in each text."""

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(is_word).dictionary_encode()
        counts = np.bincount(
            parent_indices(list_lengths(token_lists))[is_word], minlength=len(texts)
        )
        return cls(encoded.dictionary, encoded.indices.to_numpy(), counts)

    def hashes(self, seed: int = 0) -> np.ndarray:
        return string_hashes(self.vocabulary, seed)[self.codes]
