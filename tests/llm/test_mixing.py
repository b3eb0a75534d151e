"""Test quota allocation with hand-computed cases and invariants, and check that sampling meets the quotas."""

import random
from collections import Counter, defaultdict
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    collect_and_check_columns,
    documents,
    edge_case_rows,
    prose,
    words,
)
from tests.support import assert_same_rows, sample_dir
from vigilist.llm import queries
from vigilist.llm.mixing import MixConfig, allocate_leaf_quotas, mix_sources

LEVEL_WEIGHTS = {"lang": {"en": 3, "xx": 0}, "source": {"big": 2, ("de", "big"): 1}}
LEAF_STRATEGY = st.tuples(
    st.sampled_from(["en", "de", None]), st.sampled_from(["big", "a", "b"])
)


@pytest.mark.parametrize(
    ("held", "expected"),
    [
        ([1000, 1000, 1000, 1000], [200, 100, 50, 50]),
        ([1000, 10, 1000, 1000], [280, 20, 50, 50]),
        ([100, 10, 1000, 30], [200, 20, 120, 60]),
        ([1, 2, 3, 0], [2, 4, 6, 0]),
    ],
    ids=[
        "no shortage",
        "a sibling makes up",
        "cousins make up the rest",
        "everything is too little",
    ],
)
def test_shortfall_is_redistributed_to_siblings_before_other_branches(held, expected):
    leaves = [("en", "big"), ("en", None), ("de", "big"), ("de", "small")]
    quotas = allocate_leaf_quotas(
        {**dict(zip(leaves, held)), ("xx", "big"): 999},
        MixConfig(LEVEL_WEIGHTS, tokens=400, max_epochs=2),
    )
    assert quotas == {**dict(zip(leaves, expected)), ("xx", "big"): 0}


@settings(deadline=None, derandomize=True, database=None)
@given(st.dictionaries(LEAF_STRATEGY, st.integers(0, 99)), st.integers(0, 999))
def test_quotas_use_full_budget_without_exceeding_capacity(token_counts, budget):
    quotas = allocate_leaf_quotas(
        token_counts, MixConfig(LEVEL_WEIGHTS, tokens=budget, max_epochs=2)
    )
    assert sum(quotas.values()) == min(budget, 2 * sum(token_counts.values()))
    assert all(0 <= quotas[leaf] <= 2 * token_counts[leaf] for leaf in token_counts)


def test_samples_each_leaf_in_epoch_order_until_quota_is_met(spark, configured):
    configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(1)
    leaves = [("en", "big")] * 12 + [
        ("en", "small"),
        ("de", "big"),
        ("de", "big"),
        ("xx", "big"),
        (None, None),
    ]
    rows = [
        (doc_id, prose(rng, rng.randint(1, 40)), *rng.choice(leaves))
        for doc_id in range(400)
    ]
    rows += [(*row, "fr", "odd") for row in edge_case_rows()]
    docs = documents(spark, rows)
    config = MixConfig(LEVEL_WEIGHTS, tokens=7000, max_epochs=3, seed=5)

    token_counts = Counter()
    for _, text, *leaf in rows:
        token_counts[tuple(leaf)] += len(words(text))
    remaining_quotas = allocate_leaf_quotas(token_counts, config)
    expected = []
    ids_by_epoch = defaultdict(list)
    full_mix = collect_and_check_columns(
        mix_sources(docs.repartition(5), replace(config, tokens=10**9))
    )
    assert_same_rows(
        [row[:4] for row in full_mix],
        [row for row in rows if words(row[1]) and row[2] != "xx"] * 3,
    )
    for row in sorted(full_mix, key=lambda row: (row.epoch, row.draw)):
        ids_by_epoch[row.epoch].append(row.doc_id)
        if remaining_quotas[row.lang, row.source] > 0 or row in expected[-1:]:
            remaining_quotas[row.lang, row.source] -= len(words(row.text))
            expected.append(row)
    assert ids_by_epoch[0] != ids_by_epoch[1] and {row.epoch for row in expected} == {
        0,
        1,
        2,
    }
    assert_same_rows(collect_and_check_columns(mix_sources(docs, config)), expected)


def reference_quotas(
    token_counts: dict[tuple, int],
    weights: list[dict],
    budget: float,
    epochs: int,
    path: tuple = (),
) -> dict:
    """Recursively split the budget among siblings by weighted water-filling, capping each at its capacity."""
    if len(path) == len(weights):
        return {path: budget}
    capacities = Counter()
    for leaf, tokens in token_counts.items():
        if leaf[: len(path)] == path:
            capacities[leaf[len(path)]] += tokens * epochs

    def allocate(level: float) -> dict:
        return {
            name: min(capacity, level * weights[len(path)].get(name, 1))
            for name, capacity in capacities.items()
        }

    low, high = 0.0, 1e12
    for _ in range(80):
        middle = (low + high) / 2
        low, high = (
            (middle, high) if sum(allocate(middle).values()) < budget else (low, middle)
        )
    child_quotas = [
        reference_quotas(token_counts, weights, share, epochs, (*path, name))
        for name, share in allocate(high).items()
    ]
    return {leaf: quota for quotas in child_quotas for leaf, quota in quotas.items()}


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(st.tuples(*[st.sampled_from("abc")] * 3), st.integers(0, 9999)),
    st.integers(0, 99_999),
)
def test_three_level_quotas_match_reference_within_rounding_error(token_counts, budget):
    weights = {"domain": {"a": 5, "b": 0.5}, "lang": {"b": 3}, "source": {"c": 2}}
    expected = reference_quotas(token_counts, list(weights.values()), budget, epochs=2)
    assert allocate_leaf_quotas(
        token_counts, MixConfig(weights, tokens=budget, max_epochs=2)
    ) == pytest.approx(expected, abs=3)


def test_training_mix_matches_reference_quotas_within_one_document(spark):
    domains = {
        source: domain
        for domain, sources in queries.DOMAIN_SOURCES.items()
        for source in sources
    }
    token_counts = Counter()
    sampled_lengths = defaultdict(list)
    config = queries.TRAINING_MIX
    for row in pq.read_table(f"{sample_dir('sf0.01')}/documents.parquet").to_pylist():
        token_counts[
            domains.get(row["source"], "web"), row["lang"], row["source"]
        ] += len(words(row["text"]))
    for row in (
        queries.training_mix(spark, sample_dir("sf0.01"))
        .orderBy("epoch", "draw")
        .collect()
    ):
        sampled_lengths[row.domain, row.lang, row.source].append(len(words(row.text)))
    quotas = reference_quotas(
        token_counts,
        list(config.weights.values()),
        config.corpus_share * token_counts.total(),
        config.max_epochs,
    )
    assert sampled_lengths.keys() == quotas.keys()
    assert all(
        sum(sampled_lengths[leaf][:-1]) - 3 < quota <= sum(sampled_lengths[leaf]) + 3
        for leaf, quota in quotas.items()
    )


def test_empty_input_returns_empty_result(spark):
    assert not collect_and_check_columns(
        mix_sources(documents(spark, []), MixConfig(LEVEL_WEIGHTS))
    )


def test_rejects_too_many_leaves_and_negative_weights(spark):
    with pytest.raises(ValueError, match="more than 1 leaves"):
        mix_sources(
            documents(spark, [(1, "a", "en"), (2, "b", "de")]),
            MixConfig(LEVEL_WEIGHTS),
            max_leaves=1,
        )
    with pytest.raises(ValueError, match="negative"):
        MixConfig({"lang": {"en": -1}})
