"""Queries that run the sync, or its individual stages, on a directory of tables.

These are trial runs with a fixed timestamp. Unless ``quarantine_dir`` is given, all output goes to a
scratch directory that is deleted when the Spark application exits. Use ``nightly.sync_both_lists``
to persist the results.
"""

from contextlib import suppress
from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from vigilist.concurrency import run_concurrently
from vigilist.functions.dates import format_partial_date
from vigilist.operators.grouping import string_rollup
from vigilist.operators.joins import union_all
from vigilist.plans.sync import (
    candidates,
    details,
    merging,
    nightly,
    renumbering,
    repair,
    staging,
    timeline,
)
from vigilist.plans.sync.merging import RunStamp
from vigilist.plans.sync.nightly import SyncJob
from vigilist.plans.sync.trial import (
    RUN_TIME,
    TRIAL_JOB,
    prepare_main_trial,
    prepare_ownership_trial,
)
from vigilist.sources.buckets import estimate_bucket_count
from vigilist.sources.list_store import ListStore
from vigilist.sources.scratch import new_scratch_path
from vigilist.sources.settings import read_settings
from vigilist.sources.tables import TableFolder, Tables, read_table
from vigilist.sources.watchlists import MAIN, OWNERSHIP, Watchlist, in_groups

MONTH_END_RUNS = (
    datetime(2026, 4, 30, 15),
    datetime(2026, 5, 31, 15),
    datetime(2026, 6, 30, 15),
)


def _quarantine_violations(
    spark: SparkSession,
    tables: Tables,
    constraints: tuple[staging.ColumnConstraint, ...],
    quarantine_dir: str,
    strict: bool = False,
) -> DataFrame:
    violations = staging.find_violations(tables, constraints)
    return staging.quarantine(
        violations, quarantine_dir or new_scratch_path(spark, "quarantine"), strict
    )


def _run_main_sync(
    spark: SparkSession, data_dir: str, job: SyncJob = TRIAL_JOB
) -> tuple[ListStore, str]:
    tables, settings, store = prepare_main_trial(spark, data_dir)
    return store, nightly.sync_main_list(tables, settings, store, job)


def _run_ownership_sync(spark: SparkSession, data_dir: str) -> tuple[ListStore, str]:
    tables, store = prepare_ownership_trial(spark, data_dir)
    return store, nightly.sync_ownership_list(tables, store, TRIAL_JOB)


def _open_list_stores(spark: SparkSession, store_dir: str) -> dict[str, ListStore]:
    return {
        watchlist.name: ListStore(spark, store_dir, watchlist)
        for watchlist in (MAIN, OWNERSHIP)
    }


def _union_with_labels(
    label_column: str, dfs_by_label: dict[str, DataFrame]
) -> DataFrame:
    return union_all(
        df.select(lit(label).alias(label_column), "*")
        for label, df in dfs_by_label.items()
    )


def staging_violations(
    spark: SparkSession, data_dir: str, strict: bool = False, quarantine_dir: str = ""
) -> DataFrame:
    """Report every feed value that the sync must reject or truncate, and quarantine the full source rows."""
    tables = TableFolder(spark, data_dir).verified(
        staging.get_constrained_tables(staging.ALL_CONSTRAINTS)
    )
    return _quarantine_violations(
        spark, tables, staging.ALL_CONSTRAINTS, quarantine_dir, strict
    ).select(*staging.REPORT_COLUMNS)


def partial_date_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each feed date as a list date key: yyyyMMdd, the year only, or null if the date is invalid."""
    return read_table(spark, data_dir, "feed_dates").select(
        "row_id", "entity_id", format_partial_date().alias("date_key")
    )


def main_candidates(
    spark: SparkSession, data_dir: str, quarantine_dir: str = ""
) -> DataFrame:
    """Return the latest version of each feed name eligible for the main list, quarantining invalid rows."""
    tables = TableFolder(spark, data_dir)
    settings = read_settings(tables["sync_settings"])
    _quarantine_violations(spark, tables, staging.NAME_CONSTRAINTS, quarantine_dir)
    return candidates.main_candidates(tables["feed_names"], settings.strength_mask)


def main_details(
    spark: SparkSession, data_dir: str, quarantine_dir: str = ""
) -> DataFrame:
    """Enrich each main candidate with its entity's gender and first address, identifier and birth date."""
    tables = TableFolder(spark, data_dir)
    settings = read_settings(tables["sync_settings"])
    _quarantine_violations(spark, tables, staging.ALL_CONSTRAINTS, quarantine_dir)
    return details.build_main_snapshot(tables, settings)


def main_changes(
    spark: SparkSession, data_dir: str, group_id: int = MAIN.feed_group
) -> DataFrame:
    """Preview the main entries that the current feed would add, update, restore or remove, without writing."""
    tables = TableFolder(spark, data_dir).verified(
        ["feed_names", "sync_settings", "list_entries"]
    )
    names = candidates.main_candidates(
        tables["feed_names"], read_settings(tables["sync_settings"]).strength_mask
    )
    return merging.preview_changes(
        names, MAIN.entries_in(tables["list_entries"]), group_id
    )


def main_list_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the main list's feed group and return the stored list."""
    store, run_id = _run_main_sync(spark, data_dir)
    return store.entries(run_id)


def main_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the main list and return the run's stored audit log."""
    store, run_id = _run_main_sync(spark, data_dir)
    return store.log(run_id)


def main_entry_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each main entry's states and validity periods from the archived audit log and the current list."""
    tables = TableFolder(spark, data_dir)
    return timeline.build_entry_timelines(
        tables["main_log_archive"], MAIN.entries_in(tables["list_entries"])
    )


def ownership_candidates(
    spark: SparkSession,
    data_dir: str,
    categories: tuple[str, ...] = candidates.OWNERSHIP_CATEGORIES,
    quarantine_dir: str = "",
) -> DataFrame:
    """Return the names of entities in an ownership or control category, quarantining invalid rows."""
    tables = TableFolder(spark, data_dir)
    _quarantine_violations(spark, tables, staging.NAME_CONSTRAINTS, quarantine_dir)
    return candidates.ownership_candidates(tables, categories)


def reference_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each entity's sorted official list titles, using an overflow notice if the result is too long."""
    return details.aggregate_reference_titles(
        read_table(spark, data_dir, "feed_references")
    )


def reference_full_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate all of each entity's official list titles, split into chunks that fit the address column."""
    return string_rollup(
        read_table(spark, data_dir, "feed_references"),
        "entity_id",
        "list_ref",
        staging.ADDRESS_WIDTH,
    )


def ownership_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each ownership candidate with its list titles and its active entry's id, or the next available id."""
    tables = TableFolder(spark, data_dir)
    names = candidates.ownership_candidates(tables)
    entries = OWNERSHIP.entries_in(tables["list_entries"])
    return details.build_ownership_details(
        names, tables["feed_references"], entries, OWNERSHIP.feed_group
    )


def ownership_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the ownership entries that the current feed would add, update, restore or remove, without writing."""
    tables = TableFolder(spark, data_dir).verified(
        [*nightly.OWNERSHIP_INPUTS, "list_entries"]
    )
    names = candidates.ownership_candidates(tables)
    entries = OWNERSHIP.entries_in(tables["list_entries"])
    return merging.preview_changes(names, entries, OWNERSHIP.feed_group)


def ownership_list_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge owned and controlled entities into the ownership list's feed group and return the stored list."""
    store, run_id = _run_ownership_sync(spark, data_dir)
    return store.entries(run_id)


def ownership_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the ownership list and return the run's stored audit log."""
    store, run_id = _run_ownership_sync(spark, data_dir)
    return store.log(run_id)


def ownership_id_renumbering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the ownership list, renumber entries left with duplicate ids, and return the stored id mapping."""
    store, _ = _run_ownership_sync(spark, data_dir)
    return renumbering.renumber_list(store, RunStamp(RUN_TIME + timedelta(hours=1)))


def sync_both_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full nightly job and return one row of summary counts per list."""
    return nightly.sync_both_lists(
        spark, data_dir, new_scratch_path(spark, "lists"), TRIAL_JOB
    )


def list_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both lists after an initial load of one snapshot into empty stores. Each list's ids start at 1."""
    store_dir = new_scratch_path(spark, "lists")
    nightly.sync_both_lists(spark, data_dir, store_dir, TRIAL_JOB, adopt_entries=False)
    columns = (
        "entry_id",
        "group_id",
        "entity_ref",
        "name",
        "version",
        "address",
        "del_flag",
    )
    stores = _open_list_stores(spark, store_dir)
    return _union_with_labels(
        "list_name",
        {name: store.entries().select(*columns) for name, store in stores.items()},
    )


def list_key_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize padded references and retire duplicate entries in both lists, then return the committed changes."""
    tables = TableFolder(spark, data_dir).verified(["list_entries"])
    store_dir = new_scratch_path(spark, "lists")

    def repair_watchlist(watchlist: Watchlist) -> tuple[str, DataFrame]:
        store = nightly.open_store(spark, store_dir, watchlist, tables)
        run_id = repair.repair_list(store, watchlist.feed_group, TRIAL_JOB.stamp)
        return watchlist.name, repair.read_repair_changes(store, run_id)

    return _union_with_labels(
        "list_name",
        dict(
            run_concurrently(
                spark,
                [
                    partial(repair_watchlist, watchlist)
                    for watchlist in (MAIN, OWNERSHIP)
                ],
            )
        ),
    )


class _SimulatedCancellation(Exception):
    """Raised to abort the first attempt in ``sync_restart``."""


def _cancel_ownership_sync(list_name: str, step: str) -> None:
    if (list_name, step) == (OWNERSHIP.name, "write entries"):
        raise _SimulatedCancellation


def sync_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a restart and return both audit logs, which must contain every change exactly once.

    The nightly job is cancelled with the ownership audit log written but not its entries. It is then
    retried, followed by the next night's run on the same feed.
    """
    store_dir = new_scratch_path(spark, "lists")
    with suppress(_SimulatedCancellation):
        nightly.sync_both_lists(
            spark,
            data_dir,
            store_dir,
            replace(TRIAL_JOB, before_step=_cancel_ownership_sync),
        )
    nightly.sync_both_lists(spark, data_dir, store_dir, TRIAL_JOB)
    nightly.sync_both_lists(
        spark, data_dir, store_dir, SyncJob(RunStamp(RUN_TIME + timedelta(days=1)))
    )

    columns = ("entity_ref", "name", "version", "del_flag", "action_code")
    stores = _open_list_stores(spark, store_dir)
    return _union_with_labels(
        "list_name",
        {name: store.log().select(*columns) for name, store in stores.items()},
    )
