"""Queries that preview the next sync from a directory of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from vigilist.operators.joins import union_all
from vigilist.plans.impact import changes, masks
from vigilist.plans.sync.candidates import main_candidates, ownership_candidates
from vigilist.plans.sync.details import build_main_snapshot
from vigilist.plans.sync.queries import main_changes
from vigilist.sources.settings import read_settings
from vigilist.sources.tables import TableFolder
from vigilist.sources.watchlists import MAIN, OWNERSHIP


def strength_mask_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the impact of each of the 16 strength masks on the main list without changing the setting."""
    tables = TableFolder(spark, data_dir)
    return masks.strength_mask_impact(
        tables["feed_names"], MAIN.entries_in(tables["list_entries"]), MAIN.feed_group
    )


def entry_field_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return field-level differences between main entries and the feed, and whether the sync will fix them."""
    tables = TableFolder(spark, data_dir)
    snapshot = build_main_snapshot(tables, read_settings(tables["sync_settings"]))
    return changes.entry_field_diffs(
        snapshot, MAIN.entries_in(tables["list_entries"]), MAIN.feed_group
    )


def soft_delete_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reason for each pending soft delete, to catch manually entered or wrongly dropped names."""
    tables = TableFolder(spark, data_dir)
    names = tables["feed_names"]
    entries = MAIN.entries_in(tables["list_entries"])
    candidates = main_candidates(
        names, read_settings(tables["sync_settings"]).strength_mask
    )
    return changes.soft_delete_reasons(candidates, names, entries, MAIN.feed_group)


def unbacked_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entries in both feed groups with no matching feed name, including those no sync will ever remove."""
    tables = TableFolder(spark, data_dir)
    watchlist_candidates = [
        (
            MAIN,
            main_candidates(
                tables["feed_names"],
                read_settings(tables["sync_settings"]).strength_mask,
            ),
        ),
        (OWNERSHIP, ownership_candidates(tables)),
    ]
    results = []
    for watchlist, names in watchlist_candidates:
        unmatched = changes.unbacked_entries(
            names, watchlist.entries_in(tables["list_entries"]), watchlist.feed_group
        )
        results.append(unmatched.select(lit(watchlist.name).alias("list_name"), "*"))
    return union_all(results)


def renamed_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling corrections, which the sync records as a delete and an unrelated insert."""
    return changes.renamed_entries(main_changes(spark, data_dir))
