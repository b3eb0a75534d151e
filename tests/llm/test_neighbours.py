"""Test nearest-neighbour search against brute force, and unit test its distance bounds and top-k heaps."""

import math
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import assert_matches_sql, with_conflicting_columns
from tests.support import assert_same_rows, sample_dir
from vigilist.llm import neighbours as search
from vigilist.llm.expected_sql import EMBEDDING_NEIGHBOURS
from vigilist.llm.neighbours import (
    TopKHeaps,
    Int8Codes,
    SearchConfig,
    nearest_neighbours,
)
from vigilist.llm.queries import embedding_neighbours


def embeddings(spark, rows: list[tuple]):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_conflicting_columns(spark.createDataFrame(table))


def brute_force_neighbours(
    queries: list[tuple], candidates: list[tuple], k: int = 10
) -> list[tuple]:
    def filter_valid_rows(rows: list[tuple]) -> list[tuple]:
        non_null = [
            (i, tuple(vector))
            for i, vector in rows
            if i is not None and vector and None not in vector
        ]
        return [
            (i, vector)
            for i, vector in non_null
            if all(map(math.isfinite, vector)) and any(vector)
        ]

    result = []
    valid_candidates = [
        (i, np.array(vector)) for i, vector in filter_valid_rows(candidates)
    ]
    for query_id, query in set(filter_valid_rows(queries)):
        eligible = [
            (i, vector)
            for i, vector in valid_candidates
            if i != query_id and len(vector) == len(query)
        ]
        with np.errstate(over="ignore"):
            nearest = sorted(
                (math.sqrt(np.square(vector - query).sum()), i)
                for i, vector in eligible
            )[:k]
        result += [
            (query_id, rank, i, score) for rank, (score, i) in enumerate(nearest, 1)
        ]
    return result


@pytest.mark.parametrize("dimensions", [1, 64, 3000])
def test_quantized_distance_error_is_bounded_by_radii(dimensions):
    rng = np.random.default_rng(dimensions)
    vectors = rng.standard_normal((60, dimensions)) * 10.0 ** rng.integers(
        -3, 4, (60, 1)
    )
    codes = Int8Codes.of(vectors)
    error = np.abs(
        codes.distances(codes) - np.linalg.norm(vectors[:, None] - vectors, axis=2)
    )
    assert (
        codes.levels.dtype == np.int8
        and (error <= codes.radius[:, None] + codes.radius).all()
    )
    assert (codes.radius < 0.02 * np.linalg.norm(vectors, axis=1)).all()


@pytest.mark.parametrize("dimensions", [1, 64, 3000])
@pytest.mark.parametrize("greatest_power", [0, 3, 300])
def test_never_prunes_vectors_within_distance_limit(dimensions, greatest_power):
    rng = np.random.default_rng(dimensions)
    scales = 10.0 ** rng.integers(-greatest_power, greatest_power + 1, (40, 1))
    vectors = np.vstack(
        [rng.standard_normal((40, dimensions)) * scales, np.zeros((2, dimensions))]
    )
    with np.errstate(over="ignore", invalid="ignore"):
        codes = Int8Codes.of(vectors)
        distances = np.sqrt(np.square(vectors[:, None] - vectors).sum(axis=2))
        for limit in distances.T:
            assert not (
                codes.are_beyond(codes, limit) & (distances <= limit[:, None])
            ).any()
        assert not codes.are_beyond(codes, np.full(len(vectors), np.nan)).any()


def test_prunes_vectors_well_beyond_limit_even_for_zero_vector():
    vectors = np.vstack(
        [np.random.default_rng(3).standard_normal((200, 64)), np.zeros((1, 64))]
    )
    codes = Int8Codes.of(vectors)
    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    limit = np.sort(distances)[:, 10]
    assert codes.are_beyond(codes, limit)[distances > 1.03 * limit[:, None]].all()


@pytest.mark.parametrize("size", [1, 2, 7, 10])
def test_heaps_keep_k_smallest_entries(size):
    rng, heaps, entries = np.random.default_rng(size), TopKHeaps(40, size), []
    for batch_size in (0, 30, 5, 300, 1, 100):
        heap_ids, doubled_scores, ids = (
            rng.integers(limit, size=batch_size) for limit in (39, 9, 50)
        )
        heaps.offer(heap_ids, doubled_scores / 2, ids)
        entries += zip(heap_ids, doubled_scores / 2, ids)
    actual = [
        list(zip(*lists))
        for lists in zip(*(column.to_pylist() for column in heaps.sorted_lists()))
    ]
    assert actual == [
        sorted(entry[1:] for entry in entries if entry[0] == heap_id)[:size]
        for heap_id in range(40)
    ]


@pytest.mark.parametrize(
    "plan",
    [SearchConfig(), SearchConfig(3, block_components=200, stripe_components=4000)],
)
def test_search_matches_brute_force_with_invalid_rows_ties_and_skew(spark, plan):
    rng = np.random.default_rng(1)
    hot_vector = rng.standard_normal(8)
    vectors = [
        *rng.standard_normal((500, 8)),
        *rng.integers(2, size=(200, 8)),
        *[hot_vector] * 400,
        *(hot_vector + 1e-7 * rng.standard_normal((100, 8))),
        *(rng.standard_normal((12, 8)) * np.repeat([1e-30, 1e30, 1e200], 4)[:, None]),
        *rng.standard_normal((3, 2)),
    ]
    ids = random.Random(1).sample(range(-1000, 1000), len(vectors))
    invalid = [
        None,
        [],
        [0.0] * 8,
        [None] + [1.0] * 7,
        *([x] + [1.0] * 7 for x in (math.nan, math.inf, -math.inf)),
    ]
    rows = [
        *zip(ids, (vector.astype(float).tolist() for vector in vectors)),
        *enumerate([*invalid, [1.0]], 5000),
    ]
    rows += [
        rows[0],
        rows[0],
        (ids[1], rows[2][1]),
        (None, rows[0][1]),
        (2**63 - 1, rows[0][1]),
    ]
    queries = rows[:3] + rows[::25] + rows[-28:]
    result = nearest_neighbours(
        embeddings(spark, queries), embeddings(spark, rows), plan
    )
    assert_same_rows(result, brute_force_neighbours(queries, rows, plan.neighbours))


def test_heap_state_is_preserved_across_tiles(spark):
    vectors = 5 + np.random.default_rng(2).standard_normal((40_000, 4))
    df = embeddings(spark, list(enumerate(vectors.tolist())))
    result = nearest_neighbours(df.filter("vec_id < 150"), df).select(
        "query_id", "rank", "vec_id"
    )
    nearest = [
        np.argsort(np.linalg.norm(vectors - query, axis=1))[:11].tolist()
        for query in vectors[:150]
    ]
    assert_same_rows(
        result, [(ids[0], rank, ids[rank]) for ids in nearest for rank in range(1, 11)]
    )


def test_many_blocks_and_stripes_use_multiple_passes_and_merge_stages(
    spark, monkeypatch
):
    rows = list(
        enumerate(
            np.random.default_rng(4).integers(1, 4, (300, 4)).astype(float).tolist()
        )
    )
    original_settle, pass_dfs = search.settle, []
    monkeypatch.setattr(
        search,
        "settle",
        lambda df: pass_dfs.append(original_settle(df)) or pass_dfs[-1],
    )
    config = SearchConfig(
        block_components=40, stripe_components=120, pass_load=1, fan_in=3
    )
    result = nearest_neighbours(
        embeddings(spark, rows[::10]), embeddings(spark, rows), config
    )
    assert len(pass_dfs) == 2 and all(0 < df.count() < 30 for df in pass_dfs)
    assert (
        result._jdf.queryExecution().optimizedPlan().toString().count("collect_list")
        == 3
    )
    assert_same_rows(result, brute_force_neighbours(rows[::10], rows))


@pytest.mark.parametrize("sizes", [{"neighbours": 0}, {"pass_load": 0}, {"fan_in": 1}])
def test_rejects_invalid_search_config(sizes):
    with pytest.raises(ValueError):
        SearchConfig(**sizes)


def test_empty_queries_or_candidates_return_no_rows(spark):
    df = embeddings(spark, [(1, [1.0]), (2, [2.0])])
    empty_df = embeddings(spark, [])
    assert (
        not nearest_neighbours(df, empty_df).collect()
        + nearest_neighbours(empty_df, df).collect()
    )


def test_query_matches_brute_force_and_reference_sql(spark):
    sample = pq.read_table(f"{sample_dir('sf0.1')}/embeddings.parquet").to_pydict()
    rows = list(zip(sample["vec_id"], sample["embedding"]))
    result = embedding_neighbours(spark, sample_dir("sf0.1"))
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert_same_rows(
        result, brute_force_neighbours([row for row in rows if row[0] % 100 == 0], rows)
    )
    assert_matches_sql(result, EMBEDDING_NEIGHBOURS, sample_dir("sf0.1"))
