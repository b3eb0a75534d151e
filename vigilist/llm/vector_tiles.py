"""Partition vector cells into tiles of bounded size.

A cell's members (hosts) are hash-partitioned into blocks, and its queries (guests) into lanes. A tile pairs one
block with one lane. The blocks of the cell's clique come last. A vector probing from another cell queries every
block. A member of the cell queries only its own block and earlier ones, and never the clique blocks.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from vigilist.llm.arrays import (
    flat,
    list_lengths,
    parent_indices,
    concat_ranges,
    mix64,
    start_offsets,
)
from vigilist.llm.vector_cells import Cells

# About this many query codes fit in the space of one full vector.
_VISITORS_PER_MEMBER = 8
# Smaller cliques do not justify dedicated blocks.
MIN_CLIQUE_SIZE = 64


def _hash_to_buckets(
    nodes: np.ndarray, salt: int, num_buckets: np.ndarray
) -> np.ndarray:
    return mix64(mix64(nodes.view(np.uint64)) + np.uint64(salt)).view(
        np.int64
    ) % np.maximum(num_buckets, 1)


class Tiling(NamedTuple):
    """Per-cell tile layout and counts of non-clique (``loose``), ``clique`` and probing (``visiting``) vectors."""

    loose: np.ndarray
    clique: np.ndarray
    visiting: np.ndarray
    loose_blocks: np.ndarray
    clique_blocks: np.ndarray
    lanes: np.ndarray
    first_tile: np.ndarray

    @property
    def load(self) -> int:
        """Estimated shuffle size of the member vectors and query codes, in full-vector equivalents."""
        members = self.loose + self.clique
        queries = (
            self.visiting * (self.loose_blocks + self.clique_blocks)
            + members * self.loose_blocks
        )
        return int((members * self.lanes + queries // _VISITORS_PER_MEMBER).sum())

    @property
    def pairs(self) -> float:
        """Estimated number of query-member pairs across all tiles."""
        non_clique = self.loose.astype(float)
        clique = self.clique.astype(float)
        non_clique_pairs = (
            non_clique**2 * (1 + 1 / np.maximum(self.loose_blocks, 1)) / 2
        )
        return float(
            (
                self.visiting * (non_clique + clique)
                + non_clique * clique
                + non_clique_pairs
            ).sum()
        )

    def cell_of(self, tile_ids: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first_tile, tile_ids, side="right") - 1

    def _blocks(self, batch: pa.RecordBatch) -> np.ndarray:
        node = batch["node"].to_numpy()
        cell = batch["home"].to_numpy()
        non_clique = self.loose_blocks[cell]
        clique = self.clique_blocks[cell]
        in_clique = np.asarray(batch["is_central"]) & (clique > 0)
        return np.where(
            in_clique,
            non_clique + _hash_to_buckets(node, 0, clique),
            _hash_to_buckets(node, 0, non_clique),
        )

    def host_seats(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of row indices and tile ids, with an entry for each tile a row is a member of."""
        cell = batch["home"].to_numpy()
        lanes = self.lanes[cell]
        return parent_indices(lanes), concat_ranges(
            self.first_tile[cell] + self._blocks(batch) * lanes, lanes
        )

    def guest_seats(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        assigned = batch["home"].to_numpy()
        probed = flat(batch["visits"])
        own_cell_blocks = np.minimum(
            self._blocks(batch) + 1, self.loose_blocks[assigned]
        )
        blocks = np.append(
            own_cell_blocks, (self.loose_blocks + self.clique_blocks)[probed]
        )
        row = np.repeat(
            np.append(
                np.arange(len(batch)), parent_indices(list_lengths(batch["visits"]))
            ),
            blocks,
        )
        cell = np.repeat(np.append(assigned, probed), blocks)
        block = concat_ranges(np.zeros_like(blocks), blocks)
        lanes = self.lanes[cell]
        return row, self.first_tile[cell] + block * lanes + _hash_to_buckets(
            batch["node"].to_numpy()[row], 1, lanes
        )


def tiling_of(
    located: DataFrame, cells: dict[int, Cells], block_components: int
) -> Tiling:
    """Count the vectors in each cell and plan blocks of at most about ``block_components`` components."""
    dims = np.array(
        [dim for dim, dim_cells in cells.items() for _ in dim_cells.centres], int
    )
    members = located.select("home", col("is_central").cast("int").alias("kind"))
    stats = (
        members.union(located.select(explode("visits"), lit(2)))
        .groupBy("home", "kind")
        .count()
        .toArrow()
    )
    counts = np.zeros((3, len(dims)), np.int64)
    counts[stats["kind"].to_numpy(), stats["home"].to_numpy()] = stats[
        "count"
    ].to_numpy()

    non_central, central, probing = counts
    clique = np.where(central >= MIN_CLIQUE_SIZE, central, 0)
    block_size = -(-block_components // dims)
    non_clique = non_central + central - clique
    non_clique_blocks = -(-non_clique // block_size)
    clique_blocks = -(-clique // block_size)
    lanes = -(-counts.sum(axis=0) // (block_size * _VISITORS_PER_MEMBER))
    first_tile = start_offsets((non_clique_blocks + clique_blocks) * lanes)
    return Tiling(
        non_clique, clique, probing, non_clique_blocks, clique_blocks, lanes, first_tile
    )
