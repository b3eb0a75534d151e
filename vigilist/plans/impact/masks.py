"""Estimate the impact of every strength mask in a single comparison instead of one sync per mask."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    lit,
    sequence,
    when,
)

from vigilist.functions.flags import has_any_bit
from vigilist.operators.joins import union_all
from vigilist.operators.merge import INSERT, action_for_target_row
from vigilist.plans.sync.candidates import is_eligible
from vigilist.plans.sync.history import ACTION_COUNTS
from vigilist.plans.sync.merging import with_feed_keys
from vigilist.sources.watchlists import in_groups, with_entry_keys

# Bit flags of ``feed_names.strength_bits``.
STRENGTHS = {"weak": 1, "medium": 2, "strong": 4, "unrated": 8}
ALL_STRENGTHS = sum(STRENGTHS.values())


def _explode_masks() -> Column:
    return explode(sequence(lit(0), lit(ALL_STRENGTHS))).alias("mask")


def _count_selected_per_mask(
    names: DataFrame, keys: list[str], measure: str
) -> DataFrame:
    """Count the distinct keys each mask selects, pre-aggregated by the few possible strength combinations."""
    strengths = names.groupBy(*keys).agg(
        bit_or("strength_bits").bitwiseAND(ALL_STRENGTHS).alias("strengths")
    )
    return (
        strengths.groupBy("strengths")
        .count()
        .select("*", _explode_masks())
        .filter(has_any_bit("strengths", col("mask")))
        .select("mask", lit(measure).alias("measure"), "count")
    )


def _actions_per_mask(names: DataFrame, entries: DataFrame) -> DataFrame:
    """Derive the merge actions for every mask from each name's latest version per strength."""
    latest_by_strength = [
        F.max(when(has_any_bit("strength_bits", bit), col("version"))).alias(strength)
        for strength, bit in STRENGTHS.items()
    ]
    source = names.groupBy("ref_key", "name_key").agg(*latest_by_strength)
    target = entries.groupBy("ref_key", "name_key", "version", "del_flag").agg(
        count("*").alias("entries")
    )

    version = greatest(
        *[
            when(has_any_bit("mask", bit), col(strength))
            for strength, bit in STRENGTHS.items()
        ]
    )
    in_source = isnotnull("offered_version")
    target_action = action_for_target_row(in_source, col("offered_version"))
    action = when(isnotnull("entries"), target_action).when(in_source, INSERT)
    return (
        target.join(source, ["ref_key", "name_key"], "full")
        .select("*", _explode_masks())
        .withColumn("offered_version", version)
        .select(
            "mask", action.alias("measure"), coalesce("entries", lit(1)).alias("count")
        )
    )


def strength_mask_impact(
    names: DataFrame, entries: DataFrame, group_id: int
) -> DataFrame:
    """Count the candidates each mask selects and the changes it would cause in the given group."""
    eligible = with_feed_keys(names.filter(is_eligible(ALL_STRENGTHS)))
    counts = union_all(
        [
            names.sparkSession.range(1).select(_explode_masks()),
            _count_selected_per_mask(eligible, ["entity_id", "name_key"], "candidates"),
            _count_selected_per_mask(eligible, ["entity_id"], "entities"),
            _actions_per_mask(
                eligible, with_entry_keys(entries.filter(in_groups([group_id])))
            ),
        ]
    )
    measures = {"candidates": "candidates", "entities": "entities", **ACTION_COUNTS}
    return counts.groupBy("mask").agg(
        *[
            F.sum(when(col("measure") == measure, col("count")).otherwise(0)).alias(
                column
            )
            for column, measure in measures.items()
        ]
    )
