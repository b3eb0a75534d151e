"""Exact k-nearest-neighbour search by Euclidean distance, implemented as a block matrix join.

Queries are hash-partitioned into blocks and candidates into stripes. Each task holds one block in memory,
streams one stripe, and multiplies their int8-quantized vectors tile by tile. Each vector's quantization error
is known, so every dot product gives a lower and an upper bound on the true distance. Only pairs that could
still be in a query's top k are rescored in double precision and pushed to its heap. The per-stripe heaps are
then merged by tree aggregation.

The bounds are guaranteed, so pruning never drops a true neighbour, and tasks emit only each query's top k
per stripe.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from itertools import groupby, islice, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    col,
    collect_list,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from vigilist.llm.arrays import to_list_array, ranks_in_runs, run_starts
from vigilist.llm.frames import settle
from vigilist.llm.vectors import as_matrix, group_by_dimension, is_valid_vector
from vigilist.operators.joins import union_all

_MAX_QUANTIZED_VALUE = 127
# float32 represents all integers up to this limit, so quantized dot products are exact for up to 1,040 dimensions.
_FLOAT32_EXACT_INT_LIMIT = 2**24
# Allowance for rounding error in distances computed from squared norms, relative to the vectors' norms.
_ROUNDING_TOLERANCE = 1e-6
# Multiplying two factors of at most this magnitude cannot overflow.
_MAX_SCALE_FACTOR = 1e150
_TILE_QUERIES, _TILE_CANDIDATES = 64, 2048
_COMPONENTS_PER_BATCH = 1 << 18

_NEIGHBOUR_TYPE = pa.struct({"score": pa.float64(), "vec_id": pa.int64()})
_NEIGHBOURS_DDL = "array<struct<score: double, vec_id: bigint>>"
_SEARCH_RESULT_DDL = (
    f"query_id bigint, tag bigint, meeting bigint, nearest {_NEIGHBOURS_DDL}"
)


@dataclass(frozen=True)
class SearchConfig:
    """Settings for the nearest-neighbour search. Only ``neighbours`` affects the result.

    Attributes:
        neighbours: Number of neighbours to return per query (k).
        block_components: Target number of vector components per query block. A block must fit in a task's
            memory, and all candidates are shuffled once per block.
        stripe_components: Target number of vector components per candidate stripe. Stripes are streamed, so
            this only determines how much work is lost when a task fails.
        pass_load: Shuffle budget per pass, as a multiple of the two tables' combined size. Each pass processes
            as many blocks as fit the budget, and at least one.
        fan_in: Maximum number of heaps merged at a time for each query.
    """

    neighbours: int = 10
    block_components: int = 1 << 24
    stripe_components: int = 1 << 23
    pass_load: int = 3
    fan_in: int = 256

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1 or self.fan_in < 2:
            raise ValueError(
                "all sizes of a search must be positive, and a merge takes at least two heaps"
            )


class Int8Codes(NamedTuple):
    """Int8-quantized vectors with a per-vector scale. Each original is within ``radius`` of ``levels * step``."""

    levels: np.ndarray
    step: np.ndarray
    square: np.ndarray
    radius: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Int8Codes":
        max_abs = np.abs(vectors).max(axis=1)
        step = np.where(
            max_abs == 0,
            1.0,
            np.maximum(max_abs / _MAX_QUANTIZED_VALUE, np.finfo(float).tiny),
        )
        levels = np.rint(vectors / step[:, None])
        dequantized = levels * step[:, None]
        squared_norm = np.square(dequantized).sum(axis=1)
        radius = np.linalg.norm(
            vectors - dequantized, axis=1
        ) + _ROUNDING_TOLERANCE * np.sqrt(squared_norm)
        return cls(levels.astype(np.int8), step, squared_norm, radius)

    def widened(self) -> "Int8Codes":
        """Return the codes with ``levels`` cast to the narrowest float type that gives fast, exact dot products."""
        dtype = (
            np.float32
            if self.levels.shape[1] * _MAX_QUANTIZED_VALUE**2
            <= _FLOAT32_EXACT_INT_LIMIT
            else np.float64
        )
        return self._replace(levels=self.levels.astype(dtype, copy=False))

    def _products(self, other: "Int8Codes") -> np.ndarray:
        return self.widened().levels @ other.widened().levels.T

    def distances(self, other: "Int8Codes") -> np.ndarray:
        """Return approximate pairwise distances, each accurate to within the sum of the pair's radii."""
        sq_distances = self._products(other) * (-2 * self.step[:, None])
        sq_distances *= other.step
        sq_distances += other.square
        sq_distances += self.square[:, None]
        return np.sqrt(np.maximum(sq_distances, 0, out=sq_distances), out=sq_distances)

    def are_beyond(self, other: "Int8Codes", limit: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs whose true distance is guaranteed to exceed the per-vector ``limit``.

        A pair qualifies if its approximate distance exceeds the limit plus both radii; a NaN limit matches
        nothing. Solved for the dot product of the levels, this threshold is itself a matrix product with inner
        dimension three, so no distances need to be computed.
        """
        bound = limit + self.radius
        left = np.column_stack(
            [self.square - bound**2, np.ones_like(bound), -2 * bound]
        ) / (2 * self.step[:, None])
        right = (
            np.stack(
                [np.ones_like(other.step), other.square - other.radius**2, other.radius]
            )
            / other.step
        )
        for factors in (left, right):
            factors[np.abs(factors) > _MAX_SCALE_FACTOR] = np.nan
        return self._products(other) < left @ right


class TopKHeaps:
    """One binary max-heap per query, holding the k smallest (score, id) entries seen so far.

    The heaps are stored as rows of two arrays, and sifting is vectorized across them. Empty slots hold NaN,
    which is treated as greater than any score.
    """

    def __init__(self, num_queries: int, size: int):
        self.scores = np.full((num_queries, size), np.nan)
        self.ids = np.zeros((num_queries, size), np.int64)

    def _exceeds(
        self,
        heap_idx: np.ndarray,
        place: np.ndarray,
        score: np.ndarray,
        id_: np.ndarray,
    ) -> np.ndarray:
        stored = self.scores[heap_idx, place]
        return (
            np.isnan(stored)
            | (stored > score)
            | ((stored == score) & (self.ids[heap_idx, place] > id_))
        )

    def _replace_tops(
        self, heap_idx: np.ndarray, score: np.ndarray, id_: np.ndarray
    ) -> None:
        pos = np.zeros(len(heap_idx), int)
        last = self.scores.shape[1] - 1
        while len(heap_idx):
            left = np.minimum(2 * pos + 1, last)
            right = np.minimum(2 * pos + 2, last)
            child = np.where(
                self._exceeds(
                    heap_idx,
                    right,
                    self.scores[heap_idx, left],
                    self.ids[heap_idx, left],
                ),
                right,
                left,
            )
            sift_down = (2 * pos < last) & self._exceeds(heap_idx, child, score, id_)
            self.scores[heap_idx, pos] = np.where(
                sift_down, self.scores[heap_idx, child], score
            )
            self.ids[heap_idx, pos] = np.where(
                sift_down, self.ids[heap_idx, child], id_
            )
            heap_idx = heap_idx[sift_down]
            pos = child[sift_down]
            score = score[sift_down]
            id_ = id_[sift_down]

    def offer(self, heap_idx: np.ndarray, score: np.ndarray, id_: np.ndarray) -> None:
        order = np.lexsort((id_, score, heap_idx))
        ranks = ranks_in_runs(heap_idx[order])
        for rank in range(min(ranks.max(initial=-1) + 1, self.scores.shape[1])):
            entries = order[ranks == rank]
            entries = entries[
                self._exceeds(
                    heap_idx[entries],
                    np.zeros_like(entries),
                    score[entries],
                    id_[entries],
                )
            ]
            self._replace_tops(heap_idx[entries], score[entries], id_[entries])

    def sorted_lists(self) -> tuple[pa.ListArray, pa.ListArray]:
        order = np.lexsort((self.ids, self.scores))
        scores, ids = (
            np.take_along_axis(values, order, axis=1)
            for values in (self.scores, self.ids)
        )
        is_filled = ~np.isnan(scores)
        return to_list_array(is_filled.sum(axis=1), scores[is_filled]), to_list_array(
            is_filled.sum(axis=1), ids[is_filled]
        )


def _limit_duplicate_vectors(
    ids: np.ndarray, vectors: np.ndarray, max_ids: int
) -> np.ndarray:
    """Return the row indices of each distinct vector's ``max_ids`` smallest ids. Larger ids would lose every tie."""
    group_ids = np.unique(
        vectors.view(f"V{vectors[0].nbytes}").ravel(), return_inverse=True
    )[1]
    order = np.lexsort((ids, group_ids))
    starts = run_starts(group_ids[order], ids[order])
    return order[
        np.repeat(
            ranks_in_runs(group_ids[order[starts]]) < max_ids,
            np.diff(starts, append=len(order)),
        )
    ]


class _QueryBlock:
    """A block of queries with the same dimension, and their top-k neighbours among the candidates seen so far."""

    def __init__(self, queries: pa.RecordBatch, neighbours: int):
        self._queries = queries
        self._neighbours = neighbours
        self._ids = queries["vec_id"].to_numpy()
        self._vectors = as_matrix(queries["vector"])
        # Centre the vectors: quantization is most precise near the origin, and translation preserves distances.
        self._origin = np.median(self._vectors[:_TILE_CANDIDATES].astype(float), axis=0)
        self._tiles = [
            (rows, Int8Codes.of(self._vectors[rows] - self._origin))
            for rows in (
                slice(start, start + _TILE_QUERIES)
                for start in range(0, len(queries), _TILE_QUERIES)
            )
        ]
        self._heaps = TopKHeaps(len(queries), neighbours)

    def _survivors(
        self, rows: slice, query_codes: Int8Codes, ids: np.ndarray, codes: Int8Codes
    ) -> tuple[np.ndarray, ...]:
        """Return the (query, candidate) indices that remain after pruning one tile.

        A pair is pruned if its lower bound exceeds the query's heap maximum or its k-th smallest upper bound
        in the tile.
        """
        limit = self._heaps.scores[rows, 0]
        if np.isnan(limit).any() and len(ids) >= self._neighbours:
            upper_bounds = np.where(
                self._ids[rows, None] == ids,
                np.inf,
                query_codes.distances(codes) + codes.radius,
            )
            limit = np.fmin(
                limit,
                np.partition(upper_bounds, self._neighbours - 1)[
                    :, self._neighbours - 1
                ]
                + query_codes.radius,
            )
        query_idx, candidate_idx = np.divmod(
            np.flatnonzero(~query_codes.are_beyond(codes, limit)), len(ids)
        )
        ids_differ = self._ids[rows][query_idx] != ids[candidate_idx]
        return query_idx[ids_differ] + rows.start, candidate_idx[ids_differ]

    def _gathered_survivors(
        self, ids: np.ndarray, codes: Int8Codes, batch_size: int
    ) -> Iterator[np.ndarray]:
        """Yield the unpruned pairs from all tiles in batches of up to ``batch_size``.

        Once the heaps are full, a single tile leaves too few pairs to justify a heap update.
        """
        pending = np.zeros((2, 0), int)
        for rows, query_codes in self._tiles:
            pending = np.hstack(
                [pending, self._survivors(rows, query_codes, ids, codes)]
            )
            while pending.shape[1] >= batch_size:
                yield pending[:, :batch_size]
                pending = pending[:, batch_size:]
        if pending.size:
            yield pending

    def meet(self, candidates: pa.RecordBatch) -> None:
        ids = candidates["vec_id"].to_numpy()
        vectors = as_matrix(candidates["vector"])
        selected_idx = _limit_duplicate_vectors(ids, vectors, self._neighbours + 1)
        ids = ids[selected_idx]
        vectors = vectors[selected_idx].astype(float)
        codes = Int8Codes.of(vectors - self._origin)
        batch_size = -(-_COMPONENTS_PER_BATCH // vectors.shape[1])
        for query_idx, candidate_idx in self._gathered_survivors(
            ids, codes.widened(), batch_size
        ):
            scores = np.sqrt(
                np.square(vectors[candidate_idx] - self._vectors[query_idx]).sum(axis=1)
            )
            self._heaps.offer(query_idx, scores, ids[candidate_idx])

    def found(self) -> pa.RecordBatch:
        scores, ids = self._heaps.sorted_lists()
        entries = pa.StructArray.from_arrays(
            [scores.values, ids.values], fields=list(_NEIGHBOUR_TYPE)
        )
        query_keys = self._queries.select(["vec_id", "tag", "meeting"]).rename_columns(
            {"vec_id": "query_id"}
        )
        return query_keys.append_column(
            "nearest", pa.ListArray.from_arrays(scores.offsets, entries)
        )


def _search_partition(
    batches: Iterator[pa.RecordBatch], neighbours: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top-k neighbours for every (block, stripe) pair in a partition.

    Rows must be sorted by ``meeting``, the id of the pair, with queries before candidates within each pair.
    """

    def iter_chunks() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            boundaries = run_starts(
                batch["meeting"].to_numpy(), np.asarray(batch["tag"].is_null())
            )
            for start, end in pairwise(
                [
                    *np.union1d(boundaries, range(0, len(batch), _TILE_CANDIDATES)),
                    len(batch),
                ]
            ):
                yield batch[start:end]

    for _, chunks in groupby(iter_chunks(), lambda chunk: chunk["meeting"][0]):
        queries_by_dim, blocks_by_dim = defaultdict(list), {}
        with np.errstate(over="ignore", invalid="ignore"):
            for dim, rows in (
                group for chunk in chunks for group in group_by_dimension(chunk)
            ):
                if rows["tag"][0].is_valid:
                    queries_by_dim[dim].append(rows)
                    continue
                if dim in queries_by_dim:
                    blocks_by_dim[dim] = _QueryBlock(
                        pa.concat_batches(queries_by_dim.pop(dim)), neighbours
                    )
                if dim in blocks_by_dim:
                    blocks_by_dim[dim].meet(rows)
        yield from (block.found() for block in blocks_by_dim.values())


def _merge_top_k(
    heaps_df: DataFrame, num_stripes: int, config: SearchConfig
) -> DataFrame:
    """Merge the per-stripe ``nearest`` lists into each query's global top k by tree aggregation."""

    @arrow_udf(_NEIGHBOURS_DDL)
    def merge(heaps_per_query: pa.Array) -> pa.Array:
        merged = (
            heapq.merge(*heaps.as_py(), key=itemgetter("score", "vec_id"))
            for heaps in heaps_per_query
        )
        return pa.array(
            [list(islice(entries, config.neighbours)) for entries in merged],
            pa.list_(_NEIGHBOUR_TYPE),
        )

    while num_stripes > 1:
        grouped = heaps_df.groupBy(
            "query_id", "tag", floor(col("stripe") / config.fan_in).alias("stripe")
        )
        heaps_df = grouped.agg(collect_list("nearest").alias("nearest")).withColumn(
            "nearest", merge("nearest")
        )
        num_stripes = -(-num_stripes // config.fan_in)
    return heaps_df


def _search_blocks(
    queries: DataFrame,
    candidates: DataFrame,
    block_ids: range,
    num_stripes: int,
    config: SearchConfig,
) -> DataFrame:
    """Search every candidate stripe for the queries whose ``block`` is in ``block_ids``."""
    block_offset = (col("block") - block_ids.start) * num_stripes
    max_partition_id = len(block_ids) * num_stripes - 1
    query_partitions = explode(sequence(block_offset, block_offset + num_stripes - 1))
    candidate_partitions = explode(
        sequence(
            pmod(xxhash64("vec_id"), lit(num_stripes)),
            lit(max_partition_id),
            lit(num_stripes),
        )
    )
    heaps_df = (
        queries.filter(col("block").between(block_ids[0], block_ids[-1]))
        .distinct()
        .select("vec_id", "vector", "tag", query_partitions.alias("meeting"))
        .union(candidates.select("*", lit(None), candidate_partitions))
        .repartitionById(max_partition_id + 1, col("meeting").cast("int"))
        .sortWithinPartitions("meeting", isnull("tag"))
        .mapInArrow(
            lambda batches: _search_partition(batches, config.neighbours),
            _SEARCH_RESULT_DDL,
        )
    )
    return _merge_top_k(
        heaps_df.withColumn("stripe", col("meeting") % num_stripes), num_stripes, config
    ).select("query_id", "nearest")


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    vectors_df = rows.select(
        col("vec_id").cast("bigint"), col("embedding").alias("vector")
    )
    return vectors_df.filter(isnotnull("vec_id") & is_valid_vector(col("vector")))


def _count_vector_components(rows: DataFrame) -> int:
    return rows.agg(F.sum(array_size("embedding"))).first()[0] or 1


def nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return each query's k nearest candidates as (query_id, rank, vec_id, score), with ranks starting at 1.

    Both inputs need ``vec_id`` and ``embedding`` columns; other columns are ignored. The score is the Euclidean
    distance between the original vectors in double precision, with ties broken by ascending id. Each query is
    compared with every candidate that has the same dimension and a different id. If there are fewer than k
    such candidates, all of them are returned.

    Rows are dropped if the id is null, or if the vector is null, empty, all zeros or has a null or non-finite
    component. Queries are deduplicated, while duplicate candidates are returned once per occurrence. Queries
    with the same id but different vectors are ranked separately. The result is empty if either input is empty.
    """
    query_size = _count_vector_components(queries)
    candidate_size = _count_vector_components(candidates)
    num_blocks = -(-query_size // config.block_components)
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    num_stripes = max(
        -(-candidate_size // config.stripe_components), -(-parallelism // num_blocks)
    )
    blocks_per_pass = max(
        config.pass_load
        * (query_size + candidate_size)
        // (candidate_size + num_stripes * query_size // num_blocks),
        1,
    )

    query_hash = xxhash64("vec_id", "vector")
    blocked_queries_df = _filter_valid_vectors(queries).withColumns(
        {"tag": query_hash, "block": pmod(query_hash, lit(num_blocks))}
    )
    *earlier_pass_dfs, last_pass_df = (
        _search_blocks(
            blocked_queries_df,
            _filter_valid_vectors(candidates),
            range(num_blocks)[start : start + blocks_per_pass],
            num_stripes,
            config,
        )
        for start in range(0, num_blocks, blocks_per_pass)
    )
    return (
        union_all([*map(settle, earlier_pass_dfs), last_pass_df])
        .select("query_id", posexplode("nearest").alias("place", "found"))
        .select(
            "query_id", (col("place") + 1).alias("rank"), "found.vec_id", "found.score"
        )
    )
