"""Connected components and breadth-first search over edge tables."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from vigilist.operators.joins import skew_join, union_all
from vigilist.sources.scratch import pin, unpin


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Expand each edge (a, b) into two (node, neighbour) rows, one per direction."""
    directions = [
        struct(col(src).alias("node"), col(dst).alias("neighbour"))
        for src, dst in ("ab", "ba")
    ]
    return edges.select(inline(array(*directions)))


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and edges with null endpoints, order the endpoints so that a < b, and deduplicate."""
    valid_edges = edges.filter(col("a") != col("b"))
    return valid_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _choose_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    """Assign each node a leader: the lowest-ranked among itself and its neighbours.

    The first iteration ranks by id, which immediately collapses stars centred on their lowest node. Later
    iterations rank by a fresh hash, because a chain of ascending ids would shrink by only one node each time.
    """

    def rank(node: Column) -> Column:
        return xxhash64(node, lit(iteration)) if iteration else node

    node = col("node")
    neighbour = col("neighbour")
    candidate = when(rank(neighbour) < rank(node), neighbour).otherwise(node)
    # Filter explicitly: a join on node would infer this filter for only one branch, preventing shuffle reuse.
    adjacency = symmetrize_edges(edges).filter(isnotnull(node))
    return adjacency.groupBy("node").agg(
        min_by(candidate, rank(candidate)).alias("leader")
    )


def _propagate_leaders(leaders: DataFrame, next_leaders: DataFrame) -> DataFrame:
    """Replace each node's leader with that leader's own leader in ``next_leaders``, if it has one."""
    joined = skew_join(leaders, next_leaders.toDF("leader", "next"), ["leader"], "left")
    return joined.select("node", coalesce("next", "leader").alias("leader"))


def _contract(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in "ab":
        joined = skew_join(
            edges, leaders.withColumnRenamed("node", endpoint), [endpoint]
        )
        edges = joined.drop(endpoint).withColumnRenamed("leader", endpoint)
    return _canonicalize_edges(edges)


def _pin_and_count(edges: DataFrame) -> tuple[DataFrame, int]:
    observation = Observation()
    return (
        pin(edges.observe(observation, count("*").alias("edges"))),
        observation.get["edges"],
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` of the bigint edges (a, b) with its ``component``, identified by one of its nodes.

    The graph is contracted until no edges remain. Each iteration removes a constant fraction of the nodes
    in expectation, so even a long chain takes only O(log n) iterations (Bögeholz, Brand and Todor,
    ICDE 2020). Each iteration also does one round of pointer jumping, which costs a join on the nodes
    but saves passes over the edges. A high-degree node's neighbours are only ever aggregated with ``min_by``.
    """
    edges, edge_count = _pin_and_count(_canonicalize_edges(edges))
    mappings = []
    while edge_count or not mappings:
        previous_edges, leaders = edges, _choose_leaders(edges, len(mappings))
        mappings.append(pin(_propagate_leaders(leaders, leaders)))
        edges, edge_count = _pin_and_count(_contract(edges, mappings[-1]))
        unpin(previous_edges)
    unpin(edges)
    return reduce(
        lambda acc, leaders: _propagate_leaders(leaders, acc), reversed(mappings)
    ).toDF("node", "component")


def nearest_sources(edges: DataFrame, sources: DataFrame, max_hops: int) -> DataFrame:
    """Return each ``node`` within ``max_hops`` of a source, with its nearest ``source`` and distance in ``hops``.

    Ties go to the smallest source. Edges (a, b) are undirected and are read once per iteration, so pin them if
    they are expensive to compute. Each iteration expands only the frontier of newly reached nodes.
    """
    adjacency = symmetrize_edges(edges.filter(col("a") != col("b")))
    levels = [pin(sources.select("node", col("node").alias("source")).distinct())]
    for _ in range(max_hops):
        reached = (
            skew_join(adjacency, levels[-1], ["node"])
            .groupBy(col("neighbour").alias("node"))
            .agg(F.min("source").alias("source"))
        )
        levels.append(pin(reached.join(union_all(levels), "node", "left_anti")))
    return union_all(
        level.select("node", lit(hops).alias("hops"), "source")
        for hops, level in enumerate(levels)
    )
