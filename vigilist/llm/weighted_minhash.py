"""Weighted MinHash using improved consistent weighted sampling (Ioffe, ICDM 2010)."""

import numpy as np

from vigilist.llm.arrays import mix64

# Sample features in blocks so that memory use does not grow with text length.
_BLOCK_SIZE = 512


def _bits_to_uniform(bits: np.ndarray, shift: int) -> np.ndarray:
    """Map 21 of the 64 bits, starting at ``shift``, to uniform values in the open interval (0, 1)."""
    return ((bits >> shift).astype(np.uint32) & 0x1FFFFF).astype(
        np.float32
    ) * 2.0**-21 + 2.0**-22


def weighted_samples(
    features: np.ndarray, weights: np.ndarray, num_samples: int, seed: int = 0
) -> np.ndarray:
    """Compute a signature of ``num_samples`` hashed samples for a set of 64-bit features with positive weights.

    For two sets, the collision probability of each sample equals their weighted Jaccard similarity. The
    paper's random variables ``r``, ``c`` and ``beta`` are derived from a hash of the feature and sample
    index, so no per-feature state is stored.
    """
    salts = mix64(
        np.arange(1, num_samples + 1, dtype=np.uint64)
        + mix64(np.array([seed], np.uint64))
    )
    sample_idx = np.arange(num_samples)
    min_log_a = np.full(num_samples, np.inf)
    samples = np.zeros(num_samples, np.uint64)
    for start in range(0, len(features), _BLOCK_SIZE):
        block = features[start : start + _BLOCK_SIZE].view(np.uint64)
        log_weights = np.log(weights[start : start + _BLOCK_SIZE]).astype(np.float32)
        bits = mix64(salts[:, None] ^ block)
        extra_bits = mix64(bits)
        r = -np.log(_bits_to_uniform(bits, 0) * _bits_to_uniform(bits, 21))
        c = -np.log(_bits_to_uniform(extra_bits, 0) * _bits_to_uniform(extra_bits, 21))
        beta = _bits_to_uniform(bits, 42)

        level = np.floor(log_weights / r + beta)
        log_a = np.log(c) - r * (level - beta + 1)
        min_idx = log_a.argmin(axis=1)
        block_samples = mix64(block[min_idx]) + level[sample_idx, min_idx].astype(
            np.int64
        ).view(np.uint64)
        samples = np.where(
            log_a[sample_idx, min_idx] < min_log_a, block_samples, samples
        )
        min_log_a = np.minimum(min_log_a, log_a[sample_idx, min_idx])
    return samples


def band_keys(samples: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band of consecutive samples to a signed 64-bit key, salted so that bands do not share keys."""
    salted_hashes = mix64(
        samples ^ mix64(np.arange(1, len(samples) + 1, dtype=np.uint64))
    )
    return salted_hashes.reshape(num_bands, -1).sum(axis=1).view(np.int64)
