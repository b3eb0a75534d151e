"""A linear-chain conditional random field (CRF) with binary labels (Lafferty, McCallum and Pereira, ICML 2001).

The score of a label sequence is the sum of the feature weights of all items labelled 1, plus a transition
weight for each pair of consecutive labels that depends on the transition type between the two items.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from vigilist.llm.arrays import flat, list_lengths, parent_indices, start_offsets

# Labelled sequences: per-item features, transition types between items, and per-item labels.
CHAIN_SCHEMA = pa.schema(
    {
        "features": pa.list_(pa.list_(pa.string())),
        "steps": pa.list_(pa.int8()),
        "labels": pa.list_(pa.int8()),
    }
)
# Rarer features would only overfit the chains they occur in.
_MIN_CHAINS_PER_FEATURE = 4


class ChainModel(NamedTuple):
    weights: dict[str, float]
    transitions: list[list[list[float]]]
    """Indexed by transition type, previous label and current label. The last type is the chain start, from label 0."""


def viterbi(
    model: ChainModel,
    features: Sequence[Sequence[str]],
    transition_types: Sequence[int],
) -> list[int]:
    """Return the highest-scoring label sequence. Ties resolve to 0, and unseen features are ignored."""
    if not features:
        return []
    scores = [sum([model.weights.get(name, 0.0) for name in item]) for item in features]
    start_weights = model.transitions[-1][0]
    best = (start_weights[0], start_weights[1] + scores[0])
    backpointers = []
    for score, transition_type in zip(scores[1:], transition_types):
        from_0, from_1 = model.transitions[transition_type]
        to_0 = (best[0] + from_0[0], best[1] + from_1[0])
        to_1 = (best[0] + from_0[1], best[1] + from_1[1])
        backpointers.append((to_0[1] > to_0[0], to_1[1] > to_1[0]))
        best = max(to_0), max(to_1) + score
    labels = [int(best[1] > best[0])]
    for backpointer in reversed(backpointers):
        labels.append(int(backpointer[labels[-1]]))
    return labels[::-1]


def pair_marginals(potentials: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Run forward-backward on concatenated chains, vectorized across chains at each position.

    ``potentials[item, prev, curr]`` is the log potential of label ``curr`` following label ``prev``. Returns
    the marginal probability of each label pair. The first item of a chain is treated as following label 0.
    """
    order = np.argsort(-lengths, kind="stable")
    counts = np.searchsorted(-lengths[order], -np.arange(lengths.max()))
    # Reorder items by position, longest chains first, so each step operates on two contiguous slices.
    items = np.concatenate(
        [
            start_offsets(lengths)[order[:count]] + position
            for position, count in enumerate(counts)
        ]
    )
    offsets = start_offsets(counts)
    steps = [
        (slice(a, a + count), slice(b, b + count))
        for a, b, count in zip(offsets, offsets[1:], counts[1:])
    ]

    scores = np.ascontiguousarray(potentials.take(items, axis=0).transpose(1, 2, 0))
    factors = np.exp(scores - scores.max(axis=(0, 1)))
    alpha = np.tile([[1.0], [0.0]], len(items))
    beta = np.ones((2, len(items)))
    for prev, curr in steps:
        forward = (alpha[:, None, prev] * factors[:, :, prev]).sum(axis=0)
        alpha[:, curr] = forward / forward.sum(axis=0)
    for prev, curr in reversed(steps):
        backward = (factors[:, :, curr] * beta[:, curr]).sum(axis=1)
        beta[:, prev] = backward / backward.sum(axis=0)
    joint = alpha[:, None] * factors * beta
    marginals = np.empty_like(potentials)
    marginals[items] = (joint / joint.sum(axis=(0, 1))).transpose(2, 0, 1)
    return marginals


def _index_features(features: pa.ListArray) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Drop rare features and return the vocabulary, plus the feature and item indices of each occurrence."""
    items = pc.list_flatten(features)
    encoded = pc.list_flatten(items).dictionary_encode()
    item_ids = parent_indices(list_lengths(items))
    feature_ids = np.asarray(encoded.indices, int)
    is_frequent = (
        np.bincount(
            pd.unique(
                feature_ids << 32 | parent_indices(list_lengths(features))[item_ids]
            )
            >> 32
        )
        >= _MIN_CHAINS_PER_FEATURE
    )
    mask = is_frequent[feature_ids]
    return (
        encoded.dictionary.filter(is_frequent).to_pylist(),
        np.cumsum(is_frequent)[feature_ids[mask]] - 1,
        item_ids[mask],
    )


def fit(
    chains: pa.Table, num_transition_types: int, l2: float = 1.0, iterations: int = 100
) -> ChainModel:
    """Fit the CRF by maximizing the L2-regularized conditional likelihood with Adam. Chains must be non-empty."""
    names, feature_ids, item_ids = _index_features(chains["features"].combine_chunks())
    lengths = list_lengths(chains["labels"])
    labels = flat(chains["labels"])
    transition_types = np.insert(
        flat(chains["steps"]), start_offsets(lengths - 1), num_transition_types
    ).astype(int)
    observed = np.zeros((len(labels), 2, 2))
    observed[
        np.arange(len(labels)),
        np.where(transition_types == num_transition_types, 0, np.roll(labels, 1)),
        labels,
    ] = 1
    transition_ids = (transition_types[:, None] * 4 + np.arange(4)).ravel()

    parameters = np.zeros(len(names) + (num_transition_types + 1) * 4)
    weights = parameters[: len(names)]
    transitions = parameters[len(names) :].reshape(-1, 2, 2)
    first_moment, second_moment = np.zeros((2, len(parameters)))
    for iteration in range(1, iterations + 1):
        potentials = transitions[transition_types]
        potentials[:, :, 1] += np.bincount(item_ids, weights[feature_ids], len(labels))[
            :, None
        ]
        residuals = observed - pair_marginals(potentials, lengths)
        feature_gradient = np.bincount(
            feature_ids, residuals[:, :, 1].sum(axis=1)[item_ids]
        )
        gradient = (
            np.append(feature_gradient, np.bincount(transition_ids, residuals.ravel()))
            - l2 * parameters
        )
        first_moment += 0.2 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        parameters += (
            0.3
            * (1 - iteration / (iterations + 1))
            * first_moment
            / (np.sqrt(second_moment) + 1e-8)
        )
    return ChainModel(dict(zip(names, weights.tolist())), transitions.tolist())
