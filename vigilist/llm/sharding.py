"""Sharding by balanced label propagation (Ugander and Backstrom, WSDM 2013).

Linked documents are first distributed evenly across the shards. In each step, every document proposes a
move to the shard with most of its neighbours, and moves are accepted as far as the shard quotas allow.
Unlinked documents do not affect the edge cut, so they are assigned last to balance the shards.

Every proposal is evaluated in every step. To make this scale, documents are hash-partitioned into groups
("panels") of bounded size, each processed in its own task with an equal share of every quota. Documents, links
and moves stay in Spark; only the shard loads and the bin sizes used for initial assignment are collected to the driver.
"""

import heapq
import json
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    from_json,
    isnotnull,
    isnull,
    lit,
    octet_length,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from vigilist.llm.frames import (
    pack_rows,
    fingerprint,
    group_by_sized_partitions,
    settle,
    unpack_rows,
)
from vigilist.operators.graph import symmetrize_edges
from vigilist.operators.joins import skew_join
from vigilist.operators.sequences import running_total
from vigilist.sources.scratch import pin, unpin

# Bytes that a record's framing and id add to the size of its text.
RECORD_OVERHEAD = 16

_BINS_PER_SHARD = 256
# Target documents per group. Groups are larger if needed for each shard's incoming and outgoing moves to balance.
_NODES_PER_GROUP = 100_000
_PANEL_NODES_PER_SHARD = 256
_PROPOSAL_BYTES = 64


@dataclass(frozen=True)
class ShardPlan:
    """Shard count and label propagation settings.

    No move takes a shard further than a fraction ``slack`` from the mean size. Propagation stops after
    ``max_steps``, or once a step's total gain (cut links saved) is at most ``tolerance`` of all links.
    """

    shards: int
    slack: float = 0.01
    max_steps: int = 10
    tolerance: float = 0.005
    seed: int = 0

    def __post_init__(self) -> None:
        if self.shards < 1 or self.slack < 0:
            raise ValueError("there must be at least one shard, and no negative slack")


def record_size(text: Column | str) -> Column:
    """Return the text's size in UTF-8 bytes (0 if null) plus the record overhead."""
    return coalesce(octet_length(text), lit(0)).cast("bigint") + RECORD_OVERHEAD


def build_duplicate_links(docs: DataFrame) -> DataFrame:
    """Build a link (a, b) from the smallest id of each non-null text to every other id with the same text."""
    fingerprints = pin(
        docs.select(fingerprint("text").alias("text"), col("doc_id").alias("b"))
    )
    min_ids = (
        fingerprints.groupBy("text")
        .agg(F.min("b").alias("a"), count("*").alias("rows"))
        .filter(col("rows") > 1)
    )
    return (
        skew_join(fingerprints, min_ids, ["text"])
        .filter(col("a") != col("b"))
        .select("a", "b")
    )


def _dealt(
    nodes: DataFrame, loads: Sequence[int], seed: int
) -> tuple[DataFrame, list[int]]:
    """Hash nodes into bins and greedily assign the largest remaining bin to the least loaded shard.

    Returns the nodes with a ``shard`` column, and the updated loads.
    """
    num_bins = len(loads) * _BINS_PER_SHARD
    bin_col = pmod(xxhash64("node", lit(seed)), lit(num_bins)).cast("int")
    bin_sizes = nodes.groupBy(bin_col).agg(F.sum("size")).collect()

    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    loads, bin_to_shard = list(loads), [0] * num_bins
    for bin_id, size in sorted(bin_sizes, key=lambda entry: (-entry[1], entry[0])):
        shard = bin_to_shard[bin_id] = load_heap[0][1]
        loads[shard] += size
        heapq.heapreplace(load_heap, (loads[shard], shard))
    return (
        nodes.withColumn(
            "shard", from_json(lit(json.dumps(bin_to_shard)), "array<int>")[bin_col]
        ),
        loads,
    )


def _propose_moves(
    assignments: DataFrame, neighbours: DataFrame, step: int
) -> DataFrame:
    """Add each node's ``target``, the shard that would most reduce its cut links, and that reduction as ``gain``.

    A node only targets a shard with a neighbour that ranks before it, which keeps two neighbours from swapping shards.
    The first step ranks by id, so a star converges on its smallest id immediately; later steps rank pseudo-randomly.
    """

    def rank(node_col: str) -> Column:
        return xxhash64(node_col, lit(step)) if step else col(node_col)

    neighbour_counts = (
        skew_join(
            neighbours,
            assignments.select("node", "shard").toDF("neighbour", "target"),
            ["neighbour"],
        )
        .groupBy("node", "target")
        .agg(
            count("*").alias("pull"),
            bool_or(rank("neighbour") < rank("node")).alias("is_led"),
        )
    )
    is_current_shard = col("target") == col("shard")
    candidate = struct("pull", xxhash64("node", "target", lit(step)), "target")
    best = F.max(when(col("is_led") & ~is_current_shard, candidate))
    gain = best.pull - F.sum(when(is_current_shard, col("pull")).otherwise(0))
    return (
        assignments.join(neighbour_counts, "node", "left")
        .groupBy(*assignments.columns)
        .agg(best.target.alias("target"), gain.alias("gain"))
    )


def select_moves_within_quota(
    moves: pa.Table, loads: Sequence[float], unassigned_bytes: float, slack: float
) -> tuple[pa.Table, list[float]]:
    """Return the moves (``shard``, ``target``, ``size``, ``gain``) that fit the quotas, and the resulting loads.

    All moves are accepted initially, so swaps and longer cycles need no spare capacity. Moves that violate a
    quota are then reverted, lowest gain per byte first: moves into a shard that exceeds its quota, and moves
    out of a shard that has shrunk by more than ``unassigned_bytes`` can make up for.
    """
    source, target, size, gain = (
        moves[name].to_numpy() for name in ("shard", "target", "size", "gain")
    )
    mean = (sum(loads) + unassigned_bytes) / len(loads)
    headroom = np.maximum(mean * (1 + slack) - np.array(loads), 0)
    deficit = mean * (1 - slack) - np.array(loads)
    load_delta = np.zeros(len(loads), np.int64)
    min_delta = np.minimum(deficit, 0)
    accepted = np.ones(len(moves), bool)
    np.add.at(load_delta, np.append(target, source), np.append(size, -size))

    incoming = defaultdict(list)
    outgoing = defaultdict(list)
    for move in np.argsort(-gain / size, kind="stable"):
        incoming[target[move]].append(move)
        outgoing[source[move]].append(move)
    while True:
        if (load_delta > headroom).any():
            move = incoming[np.argmax(load_delta - headroom)].pop()
        elif (load_delta < min_delta).any() and np.maximum(
            deficit - load_delta, 0
        ).sum() > unassigned_bytes:
            move = outgoing[np.argmax(min_delta - load_delta)].pop()
        else:
            return moves.filter(accepted), (loads + load_delta).tolist()
        if accepted[move]:
            accepted[move] = False
            load_delta[[source[move], target[move]]] += size[move], -size[move]


def _apply_moves(
    proposals: DataFrame,
    loads: Sequence[int],
    unassigned_bytes: int,
    slack: float,
    num_groups: int,
    step: int,
) -> DataFrame:
    """Apply the accepted moves and return every node with its ``shard`` and ``gain`` (0 if it did not move).

    Quotas are linear in the loads, so the global quotas hold as long as each group stays within its share.
    """
    group_loads = np.array(loads) / num_groups
    group_unassigned_bytes = unassigned_bytes / num_groups

    def apply_group_moves(group: pa.Table) -> pa.Table:
        group = group.sort_by("node").append_column(
            "place", pa.array(np.arange(len(group)))
        )
        accepted, _ = select_moves_within_quota(
            group.filter(pc.greater(group["gain"], 0)),
            group_loads,
            group_unassigned_bytes,
            slack,
        )
        shard = group["shard"].to_numpy().copy()
        gain = np.zeros(len(group), np.int64)
        shard[accepted["place"]], gain[accepted["place"]] = (
            accepted["target"],
            accepted["gain"],
        )
        return pa.table(
            {name: group[name] for name in ("node", "rows", "size")}
            | {"shard": shard, "gain": gain}
        )

    keyed_proposals = proposals.withColumn(
        "panel", pmod(xxhash64(lit(step), "node"), lit(num_groups))
    )
    grouped = group_by_sized_partitions(
        keyed_proposals, "panel", num_groups, _NODES_PER_GROUP * _PROPOSAL_BYTES
    )
    return grouped.applyInArrow(
        apply_group_moves,
        "node bigint, rows bigint, size bigint, shard int, gain bigint",
    )


def _propagate_labels(
    nodes: DataFrame, neighbours: DataFrame, unassigned_bytes: int, config: ShardPlan
) -> tuple[DataFrame, list[int]]:
    """Run label propagation and return the linked nodes with their final ``shard``, and the shard loads."""
    assignments, loads = _dealt(nodes, [0] * config.shards, config.seed)
    num_groups = -(
        -nodes.count() // max(_NODES_PER_GROUP, _PANEL_NODES_PER_SHARD * config.shards)
    )
    link_count, to_unpin = neighbours.count() // 2, []
    for step in range(config.max_steps if num_groups else 0):
        updated = settle(
            _apply_moves(
                _propose_moves(assignments, neighbours, step),
                loads,
                unassigned_bytes,
                config.slack,
                num_groups,
                step,
            )
        )
        unpin(*to_unpin)
        assignments = updated.drop("gain")
        to_unpin = [updated]
        loads, total_gain = [0] * config.shards, 0
        for shard, load, gain in updated.groupBy("shard").sum("size", "gain").collect():
            loads[shard], total_gain = load, total_gain + gain
        if total_gain <= config.tolerance * link_count:
            break
    return assignments, loads


def assign_shards(docs: DataFrame, links: DataFrame, config: ShardPlan) -> DataFrame:
    """Add a zero-based ``shard`` and a contiguous, zero-based ``slot`` within each shard, ordered by id.

    Shards are balanced by total ``record_size`` as closely as the largest documents allow, while cutting few
    of the ``links`` (a, b) between ids. Links are undirected; duplicates, self-loops and links to null
    or unknown ids are ignored. Rows with the same id are co-located, as are rows with a null id and the
    same text, and each gets its own slot. Only the columns used downstream are shuffled.
    """
    node = coalesce(col("doc_id").cast("bigint"), xxhash64("text"))
    edges = links.select(*[col(endpoint).cast("bigint") for endpoint in "ab"]).filter(
        col("a") != col("b")
    )
    neighbours = settle(symmetrize_edges(edges).distinct())
    nodes = settle(
        docs.groupBy(node.alias("node"))
        .agg(count("*").alias("rows"), F.sum(record_size("text")).alias("size"))
        .join(
            neighbours.groupBy("node").agg(count("*").alias("degree")), "node", "left"
        )
    )
    linked, unlinked = (
        nodes.filter(predicate("degree")).drop("degree")
        for predicate in (isnotnull, isnull)
    )
    linked, loads = _propagate_labels(
        linked, neighbours, unlinked.agg(F.sum("size")).first()[0] or 0, config
    )
    assignments = linked.union(_dealt(unlinked, loads, config.seed)[0])
    slot_offsets = running_total(
        assignments.drop("size"), "shard", ["node"], "rows", "end"
    )
    unpin(neighbours, nodes)

    row_number_in_node = row_number().over(
        Window.partitionBy("node").orderBy("text_tag")
    )
    output_columns = {"shard": col("shard"), "slot": col("end") - row_number_in_node}
    return unpack_rows(
        pack_rows(docs, {"node": node, "text_tag": xxhash64("text")}).join(
            slot_offsets, "node"
        ),
        output_columns,
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of ``assign_shards`` to a new path as Parquet, partitioned by shard and sorted by slot.

    A large shard is written by multiple tasks, and its file names sort in slot order.
    """
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
