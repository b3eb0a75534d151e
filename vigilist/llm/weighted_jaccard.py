"""Exact weighted Jaccard similarity between shingle vectors, with prefix filtering to skip most comparisons."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    sequence,
    struct,
    when,
)

from vigilist.llm.frames import settle
from vigilist.operators.joins import fan_out_join, skew_join
from vigilist.sources.scratch import unpin

# Texts are joined on logarithmic buckets of total weight, with this ratio between consecutive buckets.
_CLASS_RATIO = 1.02


def filter_similar_pairs(
    pairs: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Keep the pairs whose nodes ``a`` and ``b`` have a weighted Jaccard similarity of at least ``threshold``."""
    schema = pairs.schema

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            intersection = np.zeros(len(batch))
            for index, row in enumerate(
                zip(
                    *batch.select(
                        ["shingles_a", "weights_a", "shingles_b", "weights_b"]
                    )
                )
            ):
                shingles_a, weights_a, shingles_b, weights_b = (
                    scalar.values.to_numpy() for scalar in row
                )
                _, idx_a, idx_b = np.intersect1d(
                    shingles_a, shingles_b, assume_unique=True, return_indices=True
                )
                intersection[index] = np.minimum(
                    weights_a[idx_a], weights_b[idx_b]
                ).sum()
            union = (
                batch["total_weight_a"].to_numpy()
                + batch["total_weight_b"].to_numpy()
                - intersection
            )
            yield batch.select(schema.names).filter(intersection >= threshold * union)

    for side in "ab":
        fields = [
            col(name).alias(f"{name}_{side}")
            for name in ("shingles", "weights", "total_weight")
        ]
        pairs = skew_join(
            pairs, vectors.select(col("node").alias(side), *fields), [side]
        )
    return pairs.mapInArrow(verify_pairs, schema)


def _select_prefix_shingles(texts: DataFrame, threshold: float) -> DataFrame:
    """Return a row for each of a text's prefix (rarest) shingles that could yield a match in another component.

    ``reach`` is the maximum weight of a match if this is the rarest shingle they share. ``lightest`` is the
    minimum weight among texts with the shingle that could be the lower-weight side of such a pair.
    ``is_stranger`` flags texts outside the shingle's most frequent component.
    """
    weight = col("total_weight")
    max_weight = col("reach")
    postings = texts.select("node", "component", weight, inline("rarest"))
    postings = postings.withColumn(
        "reach", col("rest") * (1 + 1 / threshold) - weight
    ).drop("rest")
    shingle_stats = (
        postings.groupBy("shingle", "component")
        .agg(
            count("*").alias("holders"),
            F.min(when(max_weight >= weight, weight)).alias("lightest"),
        )
        .groupBy("shingle")
        .agg(
            F.max(struct("holders", "component")).component.alias("usual"),
            when(count("*") > 1, F.min("lightest")).alias("lightest"),
        )
        .dropna()
    )
    return (
        skew_join(postings, shingle_stats, ["shingle"])
        .filter(least(max_weight, weight) >= col("lightest"))
        .select(
            *postings.columns,
            "lightest",
            (col("component") != col("usual")).alias("is_stranger"),
        )
    )


def find_candidate_pairs(texts: DataFrame, threshold: float) -> DataFrame:
    """Return pinned candidate pairs (a, b) with their components, covering all similar pairs across components.

    ``texts`` holds shingle vectors with a ``component``. The intersection weight is bounded by each text's
    remaining weight from the rarest shared shingle onward (Xiao, Wang, Lin and Yu, WWW 2008). Two large
    duplicate clusters that are not similar enough to each other therefore produce no candidates.
    """
    prefixes = settle(_select_prefix_shingles(texts, threshold))
    weight = col("total_weight")
    max_weight = col("reach")
    is_minority = col("is_stranger")
    payload = struct("node", "component", weight, max_weight)

    def to_bucket(value: Column) -> Column:
        return floor(log(_CLASS_RATIO, value))

    # A cross-component pair has at least one text outside the most frequent component, so skip pairs within it.
    minority_key = explode(array_distinct(array(lit(True), ~is_minority)))
    lighter = prefixes.filter(max_weight >= weight).select(
        "shingle", to_bucket(weight), minority_key, payload
    )
    buckets = sequence(
        to_bucket(greatest("lightest", threshold * weight)),
        to_bucket(least(max_weight, weight)),
    )
    heavier = prefixes.select("shingle", explode(buckets), is_minority, payload)

    join_keys = ["shingle", "weight_class", "is_stranger"]
    a = col("a")
    b = col("b")
    pairs = settle(
        fan_out_join(
            lighter.toDF(*join_keys, "a"), heavier.toDF(*join_keys, "b"), join_keys
        )
        .filter(
            (a.component != b.component)
            & (a.total_weight <= b.reach)
            & (b.total_weight <= a.reach)
        )
        .filter(struct(a.total_weight, a.node) < struct(b.total_weight, b.node))
        .select(a.node, b.node, a.component, b.component)
        .toDF("a", "b", "component_a", "component_b")
        .distinct()
    )
    unpin(prefixes)
    return pairs
