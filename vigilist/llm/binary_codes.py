"""One-bit quantization of residual vectors, with unbiased inner-product estimates and an error bound.

Implements RaBitQ (Gao and Long, SIGMOD 2024). A residual (a vector minus a centroid) is randomly rotated and
encoded as the unit vector ``c`` with the same signs. Given the residual's direction ``x`` and the stored factor
``<c, x>``, the ratio ``<c, y> / <c, x>`` is an unbiased estimator of ``<x, y>``. The error is proportional to
the residual norms, so it is small where vectors are densely clustered.
"""

import numpy as np

# Lower-dimensional vectors are zero-padded before rotation, because more bits reduce the error.
_MIN_CODE_BITS = 128
_ROUNDING_TOLERANCE = 1e-5


def code_bits(dimensions: int) -> int:
    return max(-(-dimensions // 8) * 8, _MIN_CODE_BITS)


def code_dtype(dimensions: int) -> np.dtype:
    return np.dtype(
        [
            ("length", "f4"),
            ("factor", "f4"),
            ("signs", "u1", code_bits(dimensions) // 8),
        ]
    )


def random_rotation(dimensions: int, rng: np.random.Generator) -> np.ndarray:
    """Return a matrix that pads and randomly rotates row vectors of the given dimensionality."""
    orthogonal, triangular = np.linalg.qr(
        rng.standard_normal((code_bits(dimensions), dimensions))
    )
    return (orthogonal * np.sign(np.diag(triangular))).T.astype(np.float32)


def _row_norms(rows: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", rows, rows))


def encode(rotated: np.ndarray) -> np.ndarray:
    codes = np.empty(len(rotated), code_dtype(rotated.shape[1]))
    codes["length"] = norms = _row_norms(rotated)
    projections = np.abs(rotated).sum(axis=1) / np.sqrt(rotated.shape[1])
    codes["factor"] = np.divide(
        projections, norms, out=np.ones(len(rotated)), where=norms > 0
    )
    codes["signs"] = np.packbits(rotated > 0, axis=1)
    return codes


def approximate_residuals(codes: np.ndarray) -> np.ndarray:
    """Decode each code to a row whose inner product with a rotated vector estimates that of the encoded residual."""
    signs = np.unpackbits(codes["signs"], axis=1).view(np.int8) * np.int8(2) - np.int8(
        1
    )
    return (
        signs
        * (codes["length"] / codes["factor"] / np.float32(np.sqrt(signs.shape[1])))[
            :, None
        ]
    )


def may_be_within(
    codes: np.ndarray, rotated: np.ndarray, max_distance: float, confidence: float
) -> np.ndarray:
    """Return a boolean mask of the (code, rotated residual) pairs that may be within ``max_distance``.

    A pair is pruned only if its estimated inner product is more than ``confidence`` standard errors too low. At
    cosine ``c`` the error scales with ``sqrt(1 - c * c)``, which is bounded by its tangent near the cosine threshold.
    This makes the test linear in three extra columns, so it reduces to a single matrix multiplication.
    """
    norms = codes["length"]
    factors = codes["factor"]
    query_norms = _row_norms(rotated)
    min_cosine = np.clip(
        1 - max_distance**2 / np.maximum(2 * norms**2, _ROUNDING_TOLERANCE), 0, 0.99
    )
    error = confidence * np.sqrt(
        np.maximum(1 / factors**2 - 1, 0) / (rotated.shape[1] - 1) / (1 - min_cosine**2)
    )
    slope = (1 + error * min_cosine) / 2
    left = np.column_stack(
        [
            approximate_residuals(codes),
            error * norms,
            -slope,
            slope * (max_distance**2 - norms**2),
        ]
    )
    return (
        left
        @ np.column_stack(
            [rotated, query_norms, query_norms**2, np.ones_like(query_norms)]
        ).T
        >= -_ROUNDING_TOLERANCE
    )
