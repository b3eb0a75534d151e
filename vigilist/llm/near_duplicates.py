"""Near-duplicate document detection using weighted MinHash and locality-sensitive hashing (LSH).

Exact duplicates are collapsed first. Each distinct text gets a MinHash signature from its TF-IDF shingle
weights, and texts that match on a whole band share an LSH bucket. Two texts in a bucket are connected by an
edge if their exact weighted Jaccard similarity meets the threshold. Each connected component is a duplicate class.

A bucket may hold a third of the corpus, so its pairs are not enumerated. Each member is compared with the
bucket's most typical member, its hub, which connects a group of duplicates in linear time. If members remain
unconnected, an exact bound selects the few candidate pairs that could still connect them. This finds every
connection that an all-pairs comparison within each bucket would find.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    to_json,
    when,
    xxhash64,
)

from vigilist.llm.frames import (
    annotate,
    pack_rows,
    document_key,
    fingerprint,
    alias_key_columns,
    settle,
    unpack_rows,
)
from vigilist.llm.shingle_weights import build_shingle_vectors
from vigilist.llm.weighted_jaccard import find_candidate_pairs, filter_similar_pairs
from vigilist.llm.weighted_minhash import band_keys, weighted_samples
from vigilist.operators.graph import connected_components
from vigilist.operators.grouping import first_row_per_key
from vigilist.operators.joins import skew_join
from vigilist.sources.scratch import pin, unpin

# Prevents rounding error from dropping pairs whose similarity is exactly at the threshold.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class MinHashConfig:
    """Near-duplicate detection settings. The default bands miss one in 14,000 pairs at the threshold, fewer above.

    A text with ``passage_shingles`` consecutive shingles unique to it counts fully towards document frequencies.
    Texts that differ only by shorter edits are provisionally treated as one class and counted once.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    passage_shingles: int = 20
    bands: int = 24
    samples_per_band: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must lie in (0, 1]")
        if (
            min(
                self.shingle_words,
                self.passage_shingles,
                self.bands,
                self.samples_per_band,
            )
            < 1
        ):
            raise ValueError(
                "the numbers of words, shingles, bands and samples must be positive"
            )


def _assign_lsh_buckets(vectors: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return each ``node`` with its LSH ``buckets`` (one per band) and a ``typicality`` with a hash tie-breaker."""
    num_samples = config.bands * config.samples_per_band
    bands = config.bands
    seed = config.seed

    @arrow_udf("array<bigint>")
    def compute_buckets(features: pa.Array, weights: pa.Array) -> pa.Array:
        weighted_sets = (
            (f.values.to_numpy(), w.values.to_numpy())
            for f, w in zip(features, weights)
        )
        keys = [
            band_keys(weighted_samples(f[w > 0], w[w > 0], num_samples, seed), bands)
            for f, w in weighted_sets
        ]
        return pa.array(keys, pa.list_(pa.int64()))

    # Shingles unique to a text cannot match any other text, so collapse them into one feature with their total weight.
    features = array_append("shingles", xxhash64("fingerprint"))
    weights = array_append("weights", col("total_weight") - col("shared_weight"))
    typicality = col("typicality") + F.hash("fingerprint") / 2**40
    return vectors.select(
        "node",
        compute_buckets(features, weights).alias("buckets"),
        typicality.alias("typicality"),
    )


def _build_star_edges(node_buckets: DataFrame) -> DataFrame:
    """Return an edge from each ``node`` to the ``hub`` of each of its buckets, excluding self-loops."""
    exploded = node_buckets.withColumn("bucket", explode("buckets"))
    hubs = exploded.groupBy("bucket").agg(
        max_by("node", "typicality").alias("hub"), count("*").alias("size")
    )
    with_hubs = skew_join(
        exploded.select("bucket", "node"), hubs.filter(col("size") > 1), ["bucket"]
    )
    return with_hubs.filter(col("node") != col("hub")).select("node", "hub").distinct()


def _with_component(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Add the ``component`` of the node in ``node_col``, defaulting to the node itself if it has no edges."""
    joined = skew_join(df, components.toDF(node_col, "found"), [node_col], "left")
    return joined.withColumn("component", coalesce("found", node_col)).drop("found")


def _find_unconnected_spokes(star_edges: DataFrame, components: DataFrame) -> DataFrame:
    """Return the ``node`` and ``component`` of all spokes of hubs whose spokes span multiple components."""
    labelled = _with_component(star_edges, "node", components)
    hubs = labelled.groupBy("hub").agg(
        (F.min("component") != F.max("component")).alias("is_mixed")
    )
    return (
        skew_join(labelled, hubs.filter("is_mixed"), ["hub"], "left_semi")
        .select("node", "component")
        .distinct()
    )


def _find_text_components(docs: DataFrame, config: MinHashConfig) -> DataFrame:
    """Map ``fingerprint`` to a ``component`` id for each text with enough shared weight to have a near duplicate."""
    threshold = config.threshold * (1 - _ROUNDING_TOLERANCE)
    vectors = build_shingle_vectors(
        docs, config.shingle_words, config.passage_shingles, min_shared=threshold
    )
    node_buckets = pin(_assign_lsh_buckets(vectors, config))
    star_edges = settle(_build_star_edges(node_buckets))
    verified_edges = settle(
        filter_similar_pairs(star_edges.toDF("a", "b"), vectors, threshold)
    )
    hub_components = pin(connected_components(verified_edges))

    texts = vectors.select("node", "total_weight", "rarest")
    unconnected = settle(
        texts.join(_find_unconnected_spokes(star_edges, hub_components), "node")
    )
    candidate_pairs = find_candidate_pairs(unconnected, threshold)
    component_edges = filter_similar_pairs(candidate_pairs, vectors, threshold).select(
        "component_a", "component_b"
    )
    merged_components = connected_components(component_edges.toDF("a", "b"))

    labelled = _with_component(
        vectors.select("node", "fingerprint"), "node", hub_components
    )
    components = settle(
        _with_component(labelled, "component", merged_components).drop("node")
    )
    unpin(
        vectors,
        node_buckets,
        star_edges,
        verified_edges,
        hub_components,
        unconnected,
        candidate_pairs,
    )
    return components


def _exact_duplicate_key() -> dict[str, Column]:
    return {"fingerprint": fingerprint("text"), "doc_rank": document_key()["doc_rank"]}


def _build_duplicate_classes(docs: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return each ``fingerprint`` in a multi-row class, with the class's id, size and ``first`` document."""
    distinct_texts = (
        docs.filter(isnotnull("text"))
        .select(*alias_key_columns(_exact_duplicate_key()), "doc_id")
        .groupBy("fingerprint")
        .agg(
            F.min("doc_rank").alias("doc_rank"),
            F.min("doc_id").alias("doc_id"),
            count("*").alias("copies"),
        )
    )
    members = pin(
        distinct_texts.join(_find_text_components(docs, config), "fingerprint", "left")
        .filter(isnotnull("component") | (col("copies") > 1))
        .withColumn(
            "label",
            struct(
                "component", when(isnull("component"), col("fingerprint")).alias("text")
            ),
        )
    )
    classes = members.groupBy("label").agg(
        F.min("doc_id").alias("class_id"),
        F.sum("copies").alias("class_size"),
        F.min(struct("doc_rank", "fingerprint")).alias("first"),
    )
    return skew_join(members.select("fingerprint", "label"), classes, ["label"]).drop(
        "label"
    )


def near_duplicate_classes(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Add ``class_id``, the smallest document id in the row's near-duplicate class, and ``class_size``.

    Identical texts always share a class, even if empty; each null text forms a singleton class. Every
    duplicate row counts towards the size. A class whose document ids are all null has a null id.
    """
    output_columns = {
        "class_id": coalesce("class_id", "row.doc_id"),
        "class_size": coalesce("class_size", lit(1)),
    }
    return annotate(
        docs,
        {"fingerprint": fingerprint("text")},
        _build_duplicate_classes(docs, config),
        output_columns,
    )


def drop_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Deduplicate to exactly one row per near-duplicate class, keeping all rows with a null text.

    The row with the smallest id is kept, with null ids sorted last. Ties are broken by text fingerprint
    and then by the remaining columns.
    """
    key = _exact_duplicate_key()
    members = skew_join(
        docs.select(*alias_key_columns(key)),
        _build_duplicate_classes(docs, config),
        ["fingerprint"],
    )
    is_first = struct("doc_rank", "fingerprint") == col("first")
    duplicates = settle(
        members.groupBy(*key, is_first.alias("is_first"))
        .count()
        .filter("NOT is_first OR count > 1")
    )

    packed = pack_rows(docs, key)
    tied_rows = skew_join(
        packed, pin(duplicates.filter("is_first")), list(key), "left_semi"
    )
    deduplicated = first_row_per_key(
        tied_rows, list(key), [to_json(col("row").dropFields("text"))]
    )
    return unpack_rows(
        skew_join(packed, duplicates, list(key), "left_anti").unionByName(deduplicated),
        {},
    )
