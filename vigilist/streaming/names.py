"""Incremental updates from streamed feed names to a copy of one main list group, between full syncs.

A name missing from a partial delivery may still be in the feed, so these jobs never delete entries.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit

from vigilist.operators.joins import lacking_partner, skew_join, union_all
from vigilist.operators.sequences import highest_id, number_rows
from vigilist.plans.sync.candidates import main_candidates
from vigilist.plans.sync.merging import FROM_FEED, with_feed_keys
from vigilist.plans.sync.staging import NAME_CONSTRAINTS, find_violations
from vigilist.sources.scratch import pin
from vigilist.sources.upsert_table import UpsertTable
from vigilist.sources.watchlists import MAIN, in_groups, with_entry_keys
from vigilist.streaming.jobs import AppendJob, UpsertJob


def upserted_entries(
    names: DataFrame,
    stored: UpsertTable,
    strength_mask: int,
    group_id: int,
    reserved_ids: int,
) -> DataFrame:
    """Return the inserts and updates for a batch of names. Versions never decrease, so order does not matter.

    New ids start above both the stored ids and ``reserved_ids``. The stored list is scanned once, and the
    batch's candidates are materialized, so Spark knows when they are small enough for a broadcast join.
    """
    join_keys = ["ref_key", "name_key"]
    candidates = pin(with_feed_keys(main_candidates(names, strength_mask)))
    candidate_versions = candidates.select(*join_keys, col("version").alias("offered"))
    matched = pin(
        skew_join(with_entry_keys(stored.read()), candidate_versions, join_keys)
    )

    latest_version = greatest("version", "offered")
    is_current = col("version").eqNullSafe(latest_version) & col("del_flag").eqNullSafe(
        "N"
    )
    updates = (
        matched.filter(~is_current)
        .withColumn("version", latest_version)
        .select(*MAIN.entry_schema)
    )
    new_entries = lacking_partner(candidates, matched, join_keys).select(
        "name",
        "version",
        col("ref_key").alias("entity_ref"),
        lit(group_id).cast("bigint").alias("group_id"),
        lit(FROM_FEED).alias("entry_flag"),
    )
    inserts = number_rows(
        new_entries,
        "entry_id",
        max(reserved_ids, stored.highest_id),
        ["entity_ref", "name"],
    )
    return union_all([updates, inserts]).withColumn("del_flag", lit("N"))


def build_main_list_upsert_job(
    names: DataFrame,
    entries: DataFrame,
    strength_mask: int,
    folder: str,
    group_id: int = MAIN.feed_group,
) -> UpsertJob:
    """Build a job that upserts each batch of names into a table seeded once from one group of the main list."""
    compute_changes = partial(
        upserted_entries,
        strength_mask=strength_mask,
        group_id=group_id,
        reserved_ids=highest_id(entries, "entry_id"),
    )
    seed_entries = entries.filter(in_groups([group_id]))
    return UpsertJob(
        names,
        folder,
        MAIN.entry_schema,
        ["entry_id"],
        compute_changes,
        seed_entries,
        id_column="entry_id",
    )


def build_name_quarantine_job(names: DataFrame, folder: str) -> AppendJob:
    """Build a job that quarantines the invalid name rows the upsert skips, keeping each full row and its violation."""
    return AppendJob(find_violations({"feed_names": names}, NAME_CONSTRAINTS), folder)
