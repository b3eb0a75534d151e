"""Detect near-duplicate vectors by cosine similarity.

Exact duplicates are merged first. Each distinct vector is indexed in its home cell (as a "host") and queries that
cell and the other cells it probes (as a "guest"). Queries are shuffled only as binary-quantized residuals from the
cell centroid. Distance estimates and confidence bounds from these codes prune nearly all query-host pairs; full
vectors are fetched only for the remaining candidates, whose cosine similarity is computed in double precision.

Dense cells are split into bounded-size tiles, which emit link counts and a spanning forest instead of pairs.
Vectors very close to a centroid form a clique, whose internal links are counted without pairwise comparison.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from vigilist.llm.arrays import (
    to_binary_array,
    blob_bytes,
    flat,
    list_lengths,
    parent_indices,
    run_starts,
    slices_by_size,
)
from vigilist.llm.binary_codes import code_dtype, encode, may_be_within, random_rotation
from vigilist.llm.frames import (
    annotate,
    group_by_sized_partitions,
    alias_key_columns,
    broadcast_with_task_init,
    settle,
)
from vigilist.llm.vector_cells import Cells, fit_cells
from vigilist.llm.vector_tiles import MIN_CLIQUE_SIZE, Tiling, tiling_of
from vigilist.llm.vectors import (
    as_matrix,
    group_by_dimension,
    is_valid_vector,
    normalize_rows,
)
from vigilist.operators.graph import connected_components
from vigilist.operators.joins import skew_join, union_all
from vigilist.sources.scratch import pin, unpin

_COMPONENTS_PER_BATCH = 1 << 19
_PAIRS_PER_BATCH = 1 << 19
_CODES_PER_BATCH = 2048
_GROUP_BYTES = 8 << 20
# Each candidate vector is shuffled twice: once for the join that fetches it, and again to reach its tile.
_CANDIDATE_LOAD_FACTOR = 2

_CELL_ASSIGNMENT_DDL = "home int, visits array<int>, is_central boolean"
_CANDIDATE_SCHEMA = pa.schema(
    {"tile": pa.int64(), "node": pa.int64(), "is_host": pa.bool_()}
)


@dataclass(frozen=True)
class CosineDedupConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    Cell margins are set so that a pair exactly at the threshold is compared with probability at least ``recall``,
    assuming it differs along directions in which the data varies; recall is higher for more similar pairs. Each
    vector also probes its ``least_visits`` nearest cells, which greatly reduces misses except in dense regions.
    ``confidence`` is the width of the distance estimates' confidence bounds, in standard errors.

    The other settings only limit resource use: the cell training sample, the hosts per tile, and peak shuffle
    space. Tiles are processed in enough passes that each shuffles at most about ``pass_load`` times the number of
    distinct vectors, so dense data, which probes more cells, increases runtime but not shuffle space.
    """

    threshold: float = 0.9
    recall: float = 0.99
    least_visits: int = 20
    confidence: float = 5.0
    sample_components: int = 1 << 23
    block_components: int = 1 << 18
    pass_load: float = 2.0
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("threshold and recall must lie between 0 and 1")
        if (
            min(
                self.least_visits,
                self.sample_components,
                self.block_components,
                self.pass_load,
            )
            <= 0
        ):
            raise ValueError(
                "the numbers of visits and components and the load of a pass must be positive"
            )

    @property
    def distance(self) -> float:
        """Euclidean distance between two unit vectors at the similarity threshold."""
        return math.sqrt(2 - 2 * self.threshold)


def _batches_by_dimension(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        for rows in slices_by_size(
            list_lengths(batch["vector"]), _COMPONENTS_PER_BATCH
        ):
            yield from group_by_dimension(batch[rows])


def _runs(keys: np.ndarray) -> dict[int, slice]:
    return {
        keys[start]: slice(start, end)
        for start, end in pairwise([*run_starts(keys), len(keys)])
    }


def _is_in_group_range(tile: np.ndarray | Column, own: range) -> np.ndarray | Column:
    """Check whether a tile's group is in ``own``, a strided range whose stop is the total group count."""
    return tile % own.stop % own.step == own.start


def _to_host_rows(located: DataFrame) -> DataFrame:
    """Keep only probes of cells before the home cell, where a host may already have been compared with a query."""
    return located.withColumn(
        "visits", F.filter("visits", lambda cell: cell < col("home"))
    )


class _TileIndex:
    """Per-task index of cells and tiles, used to generate and verify candidates."""

    def __init__(
        self, cells: dict[int, Cells], tiling: Tiling, rule: CosineDedupConfig
    ):
        self._cells = cells
        self.tiling = tiling
        self._rule = rule
        self._turned: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def _rotated(
        self, unit_vectors: np.ndarray
    ) -> tuple[np.ndarray, Callable[[np.ndarray], np.ndarray]]:
        """Return the rotated vectors and a function that maps tiles to their rotated centroids."""
        length = unit_vectors.shape[1]
        if length not in self._turned:
            rotation = random_rotation(
                length, np.random.default_rng([self._rule.seed, length])
            )
            self._turned[length] = rotation, self._cells[length].centres @ rotation
        (rotation, centroids), first_cell = (
            self._turned[length],
            self._cells[length].first,
        )
        return (
            unit_vectors.astype(np.float32) @ rotation,
            lambda tile: centroids[self.tiling.cell_of(tile) - first_cell],
        )

    @staticmethod
    def _guest_type(length: int) -> np.dtype:
        return np.dtype(
            [
                ("tile", "i8"),
                ("node", "i8"),
                ("home", "i4"),
                ("code", code_dtype(length)),
            ]
        )

    def _guests(
        self, rows: pa.RecordBatch | pa.Table, row_idx: np.ndarray, tile: np.ndarray
    ) -> np.ndarray:
        unit_vectors = normalize_rows(as_matrix(rows["vector"]))
        (rotated, get_centroid), queries = self._rotated(unit_vectors), np.empty(
            len(row_idx), self._guest_type(unit_vectors.shape[1])
        )
        queries["tile"], queries["node"], queries["home"] = (
            tile,
            rows["node"].take(row_idx),
            rows["home"].take(row_idx),
        )
        for start in range(0, len(row_idx), _CODES_PER_BATCH):
            chunk = slice(start, start + _CODES_PER_BATCH)
            queries["code"][chunk] = encode(
                rotated[row_idx[chunk]] - get_centroid(tile[chunk])
            )
        return queries

    def parcels_of_guests(
        self, length: int, rows: pa.RecordBatch, groups: int, own: range
    ) -> pa.RecordBatch:
        """Encode the rows as queries and pack them into one binary payload per tile group in ``own``."""
        row_idx, tile = self.tiling.guest_seats(rows)
        selected = np.flatnonzero(_is_in_group_range(tile, own))
        selected = selected[np.lexsort((tile[selected], tile[selected] % groups))]
        group, counts = np.unique(tile[selected] % groups, return_counts=True)
        payloads = to_binary_array(
            counts, self._guests(rows, row_idx[selected], tile[selected])
        )
        return pa.record_batch(
            {"group": group, "length": np.full(len(group), length), "guests": payloads}
        )

    def _doubtful(
        self, guests: np.ndarray, hosts: pa.Table
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query indices, candidate host mask) for a tile's queries that survive pruning.

        A pair that could be compared twice counts once: in the earlier cell, with the higher node ID as the query.
        """
        rotated, get_centroid = self._rotated(
            normalize_rows(as_matrix(hosts["vector"]))
        )
        residuals = rotated - get_centroid(guests["tile"][0])
        cell = self.tiling.cell_of(guests["tile"][0])
        host_nodes = hosts["node"].to_numpy()
        probed_cells = flat(hosts["visits"])
        probe_host_idx = parent_indices(list_lengths(hosts["visits"]))
        batch_size = -(-_PAIRS_PER_BATCH // max(len(hosts), rotated.shape[1]))
        for start in range(0, len(guests), batch_size):
            codes = guests["code"][start : start + batch_size]
            pairs = may_be_within(
                codes, residuals, self._rule.distance, self._rule.confidence
            )
            candidate_idx = np.flatnonzero(pairs.any(axis=1))
            pairs, query_nodes, query_homes = pairs[candidate_idx], *(
                guests[name][start + candidate_idx] for name in ("node", "home")
            )
            pairs &= ~np.isin(query_nodes, host_nodes)[:, None] | (
                query_nodes[:, None] > host_nodes
            )
            homes, home_idx = np.unique(query_homes, return_inverse=True)
            already_compared = np.zeros((len(homes), len(hosts)), bool)
            is_earlier = np.isin(probed_cells, homes[homes < cell])
            already_compared[
                np.searchsorted(homes, probed_cells[is_earlier]),
                probe_host_idx[is_earlier],
            ] = True
            pairs &= ~already_compared[home_idx]
            yield start + candidate_idx[pairs.any(axis=1)], pairs[pairs.any(axis=1)]

    def suspects(self, payloads: pa.Table, hosts: pa.Table) -> pa.Table:
        """Return the queries and hosts in a tile group that are in a candidate pair and need their full vectors."""
        hosts = hosts.sort_by("tile")
        results = [_CANDIDATE_SCHEMA.empty_table()]
        host_slices = _runs(hosts["tile"].to_numpy())
        for length in payloads["length"].unique().to_pylist():
            packed = (
                payloads["guests"]
                .filter(payloads["length"].to_numpy() == length)
                .combine_chunks()
            )
            queries = blob_bytes(packed).view(self._guest_type(length))
            order = np.argsort(queries["tile"], kind="stable")
            query_slices = _runs(queries["tile"][order])
            for tile in query_slices.keys() & host_slices.keys():
                tile_queries, tile_hosts = (
                    queries.take(order[query_slices[tile]]),
                    hosts[host_slices[tile]],
                )
                candidates = [
                    (query_idx, pairs.any(axis=0))
                    for query_idx, pairs in self._doubtful(tile_queries, tile_hosts)
                ]
                query_nodes = tile_queries["node"][
                    np.concatenate([query_idx for query_idx, _ in candidates])
                ]
                nodes = np.append(
                    query_nodes,
                    tile_hosts["node"].filter(
                        np.any([host_mask for _, host_mask in candidates], axis=0)
                    ),
                )
                is_host = np.arange(len(nodes)) >= len(query_nodes)
                results.append(
                    pa.table(
                        [np.full(len(nodes), tile), nodes, is_host],
                        schema=_CANDIDATE_SCHEMA,
                    )
                )
        return pa.concat_tables(results).combine_chunks()

    def _tile_links(self, tile: int, candidates: pa.Table) -> pa.Table:
        query_count = np.count_nonzero(~np.asarray(candidates["is_host"]))
        queries = self._guests(
            candidates, np.arange(query_count), np.full(query_count, tile)
        )
        unit_vectors = normalize_rows(as_matrix(candidates["vector"]))
        copies = candidates["copies"].to_numpy().astype(float)
        link_counts = np.zeros(len(candidates))
        root = np.arange(len(candidates))
        for query_idx, pairs in self._doubtful(queries, candidates[query_count:]):
            host_mask = pairs.any(axis=0)
            host_idx = query_count + np.flatnonzero(host_mask)
            adjacency = pairs.compress(host_mask, axis=1) & (
                unit_vectors[query_idx] @ unit_vectors[host_idx].T
                >= self._rule.threshold
            )
            link_counts[query_idx] += adjacency @ copies[host_idx]
            link_counts[host_idx] += copies[query_idx] @ adjacency
            root = _merge_components(root, query_idx, host_idx, adjacency)
        nodes = candidates["node"].to_numpy()
        return pa.table(
            {"node": nodes, "links": link_counts.astype(np.int64), "root": nodes[root]}
        ).filter(link_counts > 0)

    def links(self, suspects: pa.Table) -> pa.Table:
        """Return each linked ``node`` per tile, with its count of matching rows (``links``) and component ``root``."""
        candidates = suspects.sort_by([("tile", "ascending"), ("is_host", "ascending")])
        tile_slices = _runs(candidates["tile"].to_numpy())
        return pa.concat_tables(
            self._tile_links(tile, candidates[tile_slice])
            for tile, tile_slice in tile_slices.items()
        ).combine_chunks()


def _merge_components(
    root: np.ndarray, rows: np.ndarray, columns: np.ndarray, adjacency: np.ndarray
) -> np.ndarray:
    """Union adjacent nodes and return each node's minimum-index root. Only cross-component edges are enumerated."""
    while (cross_edges := adjacency & (root[rows, None] != root[columns])).any():
        row = np.flatnonzero(cross_edges.any(axis=1))
        column = np.flatnonzero(cross_edges.any(axis=0))
        a = root[rows[np.append(row, cross_edges[:, column].argmax(axis=0))]]
        b = root[columns[np.append(cross_edges[row].argmax(axis=1), column)]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
    return root


def _assign_cells(
    vectors: DataFrame, cells: dict[int, Cells], rule: CosineDedupConfig
) -> DataFrame:
    get_cells = broadcast_with_task_init(vectors.sparkSession, dict, cells)

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for length, rows in _batches_by_dimension(batches):
            assignments = get_cells()[length].locate(
                normalize_rows(as_matrix(rows["vector"])),
                rule.distance,
                rule.least_visits,
            )
            yield pa.record_batch(
                dict(zip(rows.column_names, rows.columns)) | assignments
            )

    return vectors.mapInArrow(
        assign_batches, f"{vectors.schema.toDDL()}, {_CELL_ASSIGNMENT_DDL}"
    )


def _find_candidates(
    located: DataFrame, index: Callable[[], _TileIndex], groups: int, own: range
) -> DataFrame:
    """Generate near-duplicate candidates for the tile groups in ``own``."""

    def encode_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            index().parcels_of_guests(length, rows, groups, own)
            for length, rows in _batches_by_dimension(batches)
        )

    def assign_host_tiles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for length, rows in _batches_by_dimension(batches):
            row_idx, tile = index().tiling.host_seats(rows)
            selected = np.flatnonzero(_is_in_group_range(tile, own))
            for chunk in slices_by_size(
                np.full(len(selected), length), _COMPONENTS_PER_BATCH
            ):
                yield rows.take(row_idx[selected[chunk]]).append_column(
                    "tile", pa.array(tile[selected[chunk]])
                )

    rows = located.drop("copies", "first_id")
    queries = rows.mapInArrow(
        encode_queries, "group bigint, length bigint, guests binary"
    )
    hosts = _to_host_rows(rows).mapInArrow(
        assign_host_tiles, f"{rows.schema.toDDL()}, tile bigint"
    )
    grouped_hosts = group_by_sized_partitions(
        hosts.withColumn("host_group", col("tile") % groups),
        "host_group",
        len(own),
        _GROUP_BYTES,
    )
    cogrouped = group_by_sized_partitions(
        queries, "group", len(own), _GROUP_BYTES
    ).cogroup(grouped_hosts)
    return cogrouped.applyInArrow(
        lambda payloads, host_rows: index().suspects(payloads, host_rows),
        from_arrow_schema(_CANDIDATE_SCHEMA),
    )


def _verify_candidates(
    located: DataFrame,
    suspects: DataFrame,
    index: Callable[[], _TileIndex],
    groups: int,
    own: range,
) -> DataFrame:
    """Fetch full vectors for the candidates in the tile groups in ``own`` and compute their exact links."""
    with_vectors = suspects.where(_is_in_group_range(col("tile"), own)).join(
        _to_host_rows(located), "node"
    )
    with_groups = with_vectors.withColumns(
        {"group": col("tile") % groups, "visits": when(col("is_host"), col("visits"))}
    )
    by_group = group_by_sized_partitions(
        with_groups.drop("first_id", "is_central"), "group", len(own), _GROUP_BYTES
    )
    return by_group.applyInArrow(
        lambda candidates: index().links(candidates),
        "node bigint, links bigint, root bigint",
    )


def _find_clique_links(located: DataFrame) -> DataFrame:
    """Return each clique ``node`` with the row count of the other members (``links``) and the clique's ``root``."""
    members = located.where("is_central")
    aggregates = [F.sum("copies").alias("size"), F.min("node").alias("root")]
    cliques = (
        members.groupBy("home")
        .agg(*aggregates, count("*").alias("nodes"))
        .where(col("nodes") >= MIN_CLIQUE_SIZE)
    )
    link_count = col("size") - col("copies")
    return members.join(broadcast(cliques), "home").select(
        "node", link_count.alias("links"), "root"
    )


def _find_tile_links(
    located: DataFrame, cells: dict[int, Cells], rule: CosineDedupConfig
) -> list[DataFrame]:
    """Find the links that are not internal to a clique, returning one pinned DataFrame per pass."""
    spark = located.sparkSession
    tiling = tiling_of(located, cells, rule.block_components)
    index = broadcast_with_task_init(spark, _TileIndex, cells, tiling, rule)
    vector_bytes = 8 * max(cells, default=0) + 128
    max_pass_load = rule.pass_load * max(
        (tiling.loose + tiling.clique).sum(), _GROUP_BYTES // vector_bytes
    )

    def run_in_passes(
        load: int, process_groups: Callable[[int, range], DataFrame]
    ) -> list[DataFrame]:
        """Bucket the tiles into groups based on ``load`` (in vectors), process them in passes and pin each result."""
        groups = max(
            load * vector_bytes // _GROUP_BYTES,
            4 * spark.sparkContext.defaultParallelism,
        )
        passes = min(max(math.ceil(load / max_pass_load), 1), groups)
        # Assign groups round-robin: the largest cells come first, so contiguous ranges would skew the passes.
        return [
            settle(process_groups(groups, range(start, groups, passes)))
            for start in range(passes)
        ]

    candidate_parts = run_in_passes(
        tiling.load, partial(_find_candidates, located, index)
    )
    candidates = union_all(candidate_parts)
    links = run_in_passes(
        _CANDIDATE_LOAD_FACTOR * candidates.count(),
        partial(_verify_candidates, located, candidates, index),
    )
    unpin(*candidate_parts)
    return links


def _vector_key(vector_col: str) -> dict[str, Column]:
    """Build a 128-bit hash key that identifies a vector. The key is null for invalid vectors."""
    hashes = struct(
        xxhash64(vector_col).alias("high"), xxhash64(lit(1), vector_col).alias("low")
    )
    return {"vector_key": when(is_valid_vector(col(vector_col)), hashes)}


def near_duplicate_vectors(
    rows: DataFrame, rule: CosineDedupConfig = CosineDedupConfig()
) -> DataFrame:
    """Link rows whose ``embedding`` cosine similarity is at least the threshold, with no false positives.

    Adds ``n_links``, the number of other directly linked rows; ``component_id``, the minimum ``vec_id`` in the
    row's connected component, including its own; and ``kept``, whether ``component_id`` equals the row's ID.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked, nor are
    vectors of different dimensions. Duplicate rows link to each other. A row with a null ID is linked
    normally, but is kept only if its component has no non-null ID.
    """
    vectors = settle(
        rows.where(is_valid_vector(col("embedding")))
        .groupBy(col("embedding").alias("vector"))
        .agg(count("*").alias("copies"), F.min("vec_id").alias("first_id"))
        .withColumn("node", monotonically_increasing_id())
    )
    cells = fit_cells(vectors, rule.distance, rule.recall, rule.sample_components)
    located = settle(_assign_cells(vectors, cells, rule))
    unpin(vectors)
    tile_links = _find_tile_links(located, cells, rule)
    links = union_all([*tile_links, _find_clique_links(located)])

    members = pin(
        located.select(
            "node", "copies", "first_id", *alias_key_columns(_vector_key("vector"))
        )
        .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(
            connected_components(links.select("node", "root").toDF("a", "b")),
            "node",
            "left",
        )
        .withColumn("n_links", coalesce("links", lit(0)) + col("copies") - 1)
        .where(col("n_links") > 0)
        .select(
            "vector_key",
            "first_id",
            "n_links",
            coalesce("component", "node").alias("component"),
        )
    )
    unpin(located, *tile_links)
    components = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    component_id = coalesce("component_id", "row.vec_id").cast("bigint")
    results = {
        "n_links": coalesce("n_links", lit(0)),
        "component_id": component_id,
        "kept": component_id.eqNullSafe(col("row.vec_id")),
    }
    return annotate(
        rows,
        _vector_key("embedding"),
        skew_join(members, components, ["component"]),
        results,
    )
