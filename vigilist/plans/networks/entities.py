"""Links between feed entities, and overlap between the official lists they appear on."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    sort_array,
    when,
)

from vigilist.functions.flags import is_live
from vigilist.functions.text import normalize_text, has_digit
from vigilist.operators.graph import connected_components
from vigilist.operators.grouping import count_co_occurrences, find_duplicate_keys
from vigilist.operators.joins import fan_out_join, skew_join, union_all
from vigilist.operators.similarity import trigram_similar_pairs
from vigilist.sources.scratch import pin


def extract_identifier_keys(identifiers: DataFrame) -> DataFrame:
    """Return each entity's normalised ``number_key`` values, excluding placeholders such as 'N/A'."""
    valid = identifiers.filter(
        is_live() & isnotnull("entity_id") & has_digit("id_number")
    )
    return valid.select("entity_id", normalize_text("id_number").alias("number_key"))


def extract_address_keys(addresses: DataFrame) -> DataFrame:
    """Return each entity's ``address_key`` and ``city_key`` values, excluding placeholders such as 'Unknown'."""
    valid = addresses.filter(
        is_live() & isnotnull("entity_id") & has_digit("address") & isnotnull("city")
    )
    return valid.select(
        "entity_id",
        normalize_text("address").alias("address_key"),
        normalize_text("city").alias("city_key"),
    )


def shared_identifiers(identifiers: DataFrame) -> DataFrame:
    """Find identifiers shared by multiple entities."""
    return find_duplicate_keys(
        extract_identifier_keys(identifiers).distinct(),
        ["number_key"],
        F.min("entity_id").alias("first_entity_id"),
        F.max("entity_id").alias("last_entity_id"),
    ).withColumnRenamed("row_count", "entities")


def links_to_first_holder(holdings: DataFrame) -> DataFrame:
    """Build edges (a, b) from the lowest entity id for each key to the other entities with that key.

    This gives the same connected components as linking all pairs, with only a linear number of edges.
    """
    keys = [column for column in holdings.columns if column != "entity_id"]
    shared = (
        holdings.groupBy(*keys)
        .agg(F.min("entity_id").alias("a"), F.max("entity_id").alias("last"))
        .filter(col("a") != col("last"))
    )
    return (
        skew_join(holdings, shared, keys)
        .select("a", col("entity_id").alias("b"))
        .filter(col("a") != col("b"))
    )


def linked_clusters(identifiers: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return each entity that shares an identifier or address, with its cluster's lowest entity id and size."""
    edges = union_all(
        map(
            links_to_first_holder,
            [extract_identifier_keys(identifiers), extract_address_keys(addresses)],
        )
    )
    members = pin(connected_components(edges))
    clusters = members.groupBy("component").agg(
        F.min("node").alias("cluster_id"), count("*").alias("cluster_size")
    )
    return skew_join(members, clusters, ["component"]).select(
        col("node").alias("entity_id"), "cluster_id", "cluster_size"
    )


def official_list_overlap(references: DataFrame) -> DataFrame:
    """Compute the shared entity count and Jaccard similarity for each pair of overlapping official lists.

    An entity's set of titles is bounded by the number of official lists, and the result has a row for
    each pair in that set. Entities with the same titles are pre-aggregated, so each combination
    is exploded only once regardless of how many entities have it.
    """
    entity_titles = references.select(
        "entity_id", normalize_text("list_ref").alias("title")
    )
    combinations = pin(
        entity_titles.filter(isnotnull("entity_id") & (col("title") != ""))
        .groupBy("entity_id")
        .agg(sort_array(collect_set("title")).alias("titles"))
        .groupBy("titles")
        .count()
    )
    list_sizes = (
        combinations.withColumn("title", explode("titles"))
        .groupBy("title")
        .agg(F.sum("count"))
    )
    union_size = col("entities_a") + col("entities_b") - col("shared")
    return (
        count_co_occurrences(combinations, "titles", "count")
        .toDF("title_a", "title_b", "shared")
        .join(list_sizes.toDF("title_a", "entities_a"), "title_a")
        .join(list_sizes.toDF("title_b", "entities_b"), "title_b")
        .select(
            "title_a",
            "title_b",
            "shared",
            "entities_a",
            "entities_b",
            (col("shared") / union_size).alias("jaccard"),
        )
    )


def similar_names(
    candidates: DataFrame, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Find name pairs from different entities with a trigram similarity of at least ``threshold``.

    Similarity is computed on distinct names; entities are joined only to the matching pairs.
    """
    entity_names = pin(
        candidates.select("entity_id", normalize_text("name").alias("name_key")).filter(
            length("name_key") >= 3
        )
    )
    exact_matches = find_duplicate_keys(entity_names, ["name_key"]).select(
        col("name_key").alias("text_a"),
        col("name_key").alias("text_b"),
        lit(1.0).alias("similarity"),
    )
    name_pairs = trigram_similar_pairs(entity_names, "name_key", threshold).unionByName(
        exact_matches
    )
    with_left_id = pin(
        skew_join(name_pairs, entity_names.toDF("one", "text_a"), ["text_a"])
    )
    pairs = fan_out_join(with_left_id, entity_names.toDF("other", "text_b"), ["text_b"])

    left_id, right_id, text_a, text_b = map(col, ("one", "other", "text_a", "text_b"))
    return pairs.filter(
        (left_id < right_id) | ((left_id > right_id) & (text_a != text_b))
    ).select(
        least(left_id, right_id).alias("entity_a"),
        when(left_id < right_id, text_a).otherwise(text_b).alias("name_a"),
        greatest(left_id, right_id).alias("entity_b"),
        when(left_id < right_id, text_b).otherwise(text_a).alias("name_b"),
        "similarity",
    )
