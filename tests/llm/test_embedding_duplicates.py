"""Test embedding deduplication against brute-force search, and check the binary codes' estimates and error bounds."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    assert_matches_sql,
    collect_and_check_columns,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, sample_dir
from vigilist.llm import binary_codes, embedding_duplicates, expected_sql, queries
from vigilist.llm.embedding_duplicates import CosineDedupConfig, near_duplicate_vectors
from vigilist.llm.vectors import normalize_rows


def linked(
    spark, rows: list[tuple], config: CosineDedupConfig = CosineDedupConfig()
) -> list[tuple]:
    vectors = with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    )
    result = collect_and_check_columns(near_duplicate_vectors(vectors, config))
    return [(row.vec_id, row.n_links, row.component_id, row.kept) for row in result]


def make_vectors_with_cosine(
    rng: np.random.Generator, vectors: np.ndarray, cosine: float | np.ndarray
) -> np.ndarray:
    """For each unit vector in ``vectors``, generate a random unit vector with the given cosine similarity to it."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_rows(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return vectors * cosine + orthogonal * np.sqrt(1 - cosine**2)


@pytest.mark.parametrize(
    "rule",
    [
        CosineDedupConfig(block_components=24 * 10),
        CosineDedupConfig(),
        CosineDedupConfig(pass_load=0.03),
    ],
)
def test_links_and_components_match_brute_force(spark, rule):
    rng = np.random.default_rng(1)
    base_vectors = normalize_rows(rng.standard_normal((500, 24)))
    borderline = make_vectors_with_cosine(
        rng, base_vectors[:200], rng.uniform(0.88, 0.92, (200, 1))
    )
    cluster = make_vectors_with_cosine(
        rng, np.tile(base_vectors[300], (250, 1)), rng.uniform(0.92, 1, (250, 1))
    )
    chain = [base_vectors[400:401]]
    for _ in range(12):
        chain.append(make_vectors_with_cosine(rng, chain[-1], 0.91))
    vectors = np.concatenate(
        [base_vectors, borderline, cluster, *chain, np.tile(cluster[0], (20, 1))]
    )
    ids = rng.permutation(len(vectors))

    adjacency = vectors @ vectors.T >= 0.9
    component = ids
    for _ in range(20):
        component = np.where(adjacency, component, len(ids)).min(axis=1)
    expected = zip(
        ids.tolist(),
        (adjacency.sum(axis=1) - 1).tolist(),
        component.tolist(),
        (component == ids).tolist(),
    )
    scaled = vectors * rng.choice([1, 0.5, 30], (len(vectors), 1))
    assert_same_rows(
        linked(spark, list(zip(ids.tolist(), scaled.tolist())), rule), expected
    )


@pytest.fixture
def searched(spark, monkeypatch):
    """Provide a function that searches a matrix of vectors and returns the link table and the tiles' pair count."""
    tiling_of = embedding_duplicates.tiling_of
    tilings = []
    monkeypatch.setattr(
        embedding_duplicates,
        "tiling_of",
        lambda *args: tilings.append(tiling_of(*args)) or tilings[-1],
    )

    def search(vectors: np.ndarray) -> tuple[pa.Table, float]:
        table = pa.table(
            {
                "vec_id": np.arange(len(vectors)),
                "embedding": list(vectors.astype(np.float32)),
            }
        )
        result = (
            near_duplicate_vectors(spark.createDataFrame(table))
            .drop("embedding")
            .toArrow()
        )
        return result.sort_by("vec_id"), tilings[-1].pairs

    return search


def test_skips_pairwise_comparison_within_large_near_duplicate_cluster(searched):
    rng = np.random.default_rng(3)
    base_vectors = normalize_rows(rng.standard_normal((20, 64)))
    vectors = np.concatenate(
        [
            make_vectors_with_cosine(rng, np.tile(base_vectors[0], (2000, 1)), 0.99),
            base_vectors[1:],
        ]
    )
    result, n_pairs = searched(vectors)
    expected = [
        (i, 1999, 0, i == 0) if i < 2000 else (i, 0, i, True)
        for i in range(len(vectors))
    ]
    assert_same_rows([row.values() for row in result.to_pylist()], expected)
    assert n_pairs <= 2 * 19 * len(vectors)


def test_clustered_vectors_keep_recall_with_bounded_comparison_overhead(searched):
    rng = np.random.default_rng(4)
    n_vectors = 24_000
    n_injected = 2000
    direction = np.tile(normalize_rows(rng.standard_normal((1, 64))), (n_vectors, 1))
    uniform, correlated = (
        make_vectors_with_cosine(rng, direction, math.sqrt(similarity))
        for similarity in (0.0, 0.6)
    )
    pair_counts = []
    for vectors in (uniform, correlated):
        vectors[:n_injected] = make_vectors_with_cosine(
            rng, vectors[n_injected : 2 * n_injected], 0.9001
        )
        result, n_pairs = searched(vectors)
        component = result["component_id"].to_numpy()
        assert (
            component[:n_injected] == component[n_injected : 2 * n_injected]
        ).mean() >= 0.99
        pair_counts.append(n_pairs)
    assert pair_counts[1] <= 2 * pair_counts[0]

    cluster = make_vectors_with_cosine(
        rng, direction[: n_vectors // 3], math.sqrt(0.93)
    ).astype(np.float32)
    result, n_pairs = searched(np.concatenate([cluster, uniform[len(cluster) :]]))
    assert n_pairs < pair_counts[0] + len(cluster) ** 2
    expected_link_counts = (
        normalize_rows(cluster[:500]) @ normalize_rows(cluster).T >= 0.9
    ).sum(axis=1) - 1
    assert result["n_links"][:500].to_pylist() == expected_link_counts.tolist()


def test_invalid_vectors_are_isolated_and_duplicates_are_linked(spark):
    isolated = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2 + [[1.0, 0.0, 0.0], [-2.0, 0.0]]
    rows = [
        *enumerate(isolated),
        (20, [1.0, 0.0]),
        (20, [1.0, -0.0]),
        (21, [1e300, 1e299]),
        (None, [1e-300, 0.0]),
    ]
    rows += [(None, [0.0, 1.0]), (30, [3.0]), (31, [4.0])]
    expected = [(vec_id, 0, vec_id, True) for vec_id in range(len(isolated))]
    expected += [
        (20, 3, 20, True),
        (20, 3, 20, True),
        (21, 3, 20, False),
        (None, 3, 20, False),
    ]
    assert_same_rows(
        linked(spark, rows),
        [*expected, (None, 0, None, True), (30, 1, 30, True), (31, 1, 30, False)],
    )


def test_empty_input_returns_empty_result(spark):
    assert not linked(spark, [])


def test_query_matches_reference_sql(spark):
    data_dir = sample_dir("sf0.1")
    assert_matches_sql(
        queries.embedding_components(spark, data_dir),
        expected_sql.EMBEDDING_COMPONENTS,
        data_dir,
    )


@pytest.mark.parametrize("cosine", [0.0, 0.5, 0.9])
def test_estimates_are_unbiased_and_bounds_prune_only_dissimilar_pairs(cosine):
    rng = np.random.default_rng(2)
    vectors = normalize_rows(rng.standard_normal((1500, 64)))
    rotation = binary_codes.random_rotation(64, rng)
    codes = binary_codes.encode(vectors @ rotation)
    probes = make_vectors_with_cosine(rng, vectors, cosine) @ rotation
    assert (binary_codes.approximate_residuals(codes) * probes).sum(
        axis=1
    ).mean() == pytest.approx(cosine, abs=0.01)
    pass_rate = np.diag(
        binary_codes.may_be_within(
            codes, probes, CosineDedupConfig().distance, confidence=5
        )
    ).mean()
    assert pass_rate == 1 if cosine == 0.9 else pass_rate < 0.05


def test_bounds_keep_close_pairs_regardless_of_residual_norm():
    rng = np.random.default_rng(5)
    distance = CosineDedupConfig().distance
    residuals, step = (
        normalize_rows(rng.standard_normal((3000, 128))) for _ in range(2)
    )
    residuals *= np.linspace(0, 2, len(residuals))[:, None]
    assert np.diag(
        binary_codes.may_be_within(
            binary_codes.encode(residuals), residuals + distance * step, distance, 5
        )
    ).all()
