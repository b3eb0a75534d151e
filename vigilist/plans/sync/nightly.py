"""Sync jobs that persist the watchlists. Each job can be safely retried after a failure at any step."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from vigilist.concurrency import run_concurrently
from vigilist.functions.flags import is_active
from vigilist.operators.merge import ADDED, REMOVED, UPDATED
from vigilist.plans.sync import staging
from vigilist.plans.sync.candidates import OWNERSHIP_CATEGORIES, ownership_candidates
from vigilist.plans.sync.details import (
    OVERFLOW_NOTICE,
    build_main_snapshot,
    build_ownership_details,
)
from vigilist.plans.sync.merging import (
    OWNERSHIP_SOURCE,
    ListUpdate,
    RunStamp,
    build_list_update,
    merge_main,
    merge_ownership,
)
from vigilist.sources.list_store import ListStore, StoredRun
from vigilist.sources.scratch import scratch_scope
from vigilist.sources.settings import Settings, read_settings
from vigilist.sources.tables import TableFolder, Tables
from vigilist.sources.watchlists import MAIN, OWNERSHIP, Watchlist, in_groups

logger = logging.getLogger(__name__)

MAIN_INPUTS = (
    "feed_names",
    "feed_entities",
    "feed_addresses",
    "feed_identifiers",
    "feed_dates",
    "sync_settings",
)
OWNERSHIP_INPUTS = (
    "feed_names",
    "feed_entities",
    "feed_categories",
    "feed_aliases",
    "feed_references",
)
SUMMARY_COUNTS = (
    "rows_before",
    "rows_after",
    "active_after",
    "added",
    "updated",
    "removed",
)


def log_step(list_name: str, step: str) -> None:
    logger.info("%s list: %s", list_name, step)


@dataclass(frozen=True)
class SyncJob:
    """Configuration for a sync run.

    ``strict`` fails the run on an invalid feed value instead of only quarantining the row.
    ``before_step`` is called with the list name and the step: 'merge', 'write log', 'write entries' or 'commit'.
    It can raise to cancel that list's sync. ``buckets`` sets the bucket count for this and later runs, which
    costs one shuffle now and avoids it afterwards; 0 disables bucketing.
    """

    stamp: RunStamp
    main_groups: Sequence[int] = (MAIN.feed_group,)
    ownership_group: int = OWNERSHIP.feed_group
    ownership_categories: Sequence[str] = OWNERSHIP_CATEGORIES
    ownership_source: str = OWNERSHIP_SOURCE
    overflow_notice: str = OVERFLOW_NOTICE
    strict: bool = False
    buckets: int | None = None
    before_step: Callable[[str, str], None] = log_step

    def groups_of(self, watchlist: Watchlist) -> list[int]:
        return (
            sorted(set(self.main_groups))
            if watchlist == MAIN
            else [self.ownership_group]
        )

    def run_id(self, watchlist: Watchlist) -> str:
        """Build a deterministic run id from the timestamp and groups, so that retries can be detected."""
        groups = "-".join(map(str, self.groups_of(watchlist)))
        return f"sync-{self.stamp.at_utc.isoformat()}-groups-{groups}"


def _size(store: ListStore) -> int:
    """Return the entry count recorded by the last run, falling back to the Parquet footers after a non-sync run."""
    counts = store.runs[-1].counts
    return counts["rows_after"] if counts else store.entries().count()


def _execute_and_commit_run(
    store: ListStore,
    job: SyncJob,
    find_violations: Callable[[], DataFrame],
    merge: Callable[[StoredRun], ListUpdate],
) -> str:
    """Set the violations aside, merge, write list and log, and commit, unless the run is already stored."""
    run_id = job.run_id(store.watchlist)
    if store.has_run(run_id):
        logger.info("%s list: %s is already stored", store.watchlist.name, run_id)
        return run_id
    run = store.begin(
        run_id, job.stamp.at_utc, job.groups_of(store.watchlist), job.buckets
    )

    def run_step(name: str, action: Callable, *args):
        job.before_step(store.watchlist.name, name)
        return action(*args)

    def quarantine_violations() -> None:
        staging.quarantine(find_violations(), store.quarantine_path(run), job.strict)

    action_code = col("action_code")
    action_conditions = {
        "added": action_code == ADDED,
        "updated": action_code == UPDATED,
        "removed": action_code == REMOVED,
    }
    write_log = partial(
        store.write_log,
        run,
        **action_conditions,
        inserted=(action_code == ADDED) & is_active(),
    )
    is_synced_and_active = in_groups(job.groups_of(store.watchlist)) & is_active()
    write_entries = partial(
        store.write_entries, run, written=lit(True), active_after=is_synced_and_active
    )

    with scratch_scope(store.spark):
        _, update = run_concurrently(
            store.spark, [quarantine_violations, partial(run_step, "merge", merge, run)]
        )
        writes = ("write log", write_log, update.log), (
            "write entries",
            write_entries,
            update.entries,
        )
        log_counts, entry_counts = run_concurrently(
            store.spark, [partial(run_step, *write) for write in writes]
        )
    # Entries are never hard-deleted, so only inserts change the row count.
    rows_after = (
        entry_counts["written"]
        if run.groups is None
        else _size(store) + log_counts["inserted"]
    )
    row_counts = {
        "rows_before": rows_after - log_counts["inserted"],
        "rows_after": rows_after,
    }
    run_step("commit", store.commit, run, row_counts | entry_counts | log_counts)
    return run_id


def sync_main_list(
    tables: Tables, settings: Settings, store: ListStore, job: SyncJob
) -> str:
    """Sync the configured groups of the main list with the feed and return the run id."""

    def merge(run: StoredRun) -> ListUpdate:
        entries = store.entries()
        groups = job.groups_of(MAIN)
        merged = merge_main(
            build_main_snapshot(tables, settings),
            entries,
            groups,
            job.stamp,
            store.in_place(run),
        )
        return build_list_update(merged, entries, groups, job.stamp)

    return _execute_and_commit_run(
        store, job, partial(staging.find_violations, tables), merge
    )


def sync_ownership_list(tables: Tables, store: ListStore, job: SyncJob) -> str:
    """Sync the configured group of the ownership list with the feed and return the run id."""

    def merge(run: StoredRun) -> ListUpdate:
        entries = store.entries()
        group = job.ownership_group
        candidates = ownership_candidates(tables, job.ownership_categories)
        details = build_ownership_details(
            candidates, tables["feed_references"], entries, group, job.overflow_notice
        )
        merged = merge_ownership(
            details,
            entries,
            group,
            job.stamp,
            job.ownership_source,
            store.in_place(run),
        )
        return build_list_update(merged, entries, [group], job.stamp)

    return _execute_and_commit_run(
        store,
        job,
        partial(staging.find_violations, tables, staging.NAME_CONSTRAINTS),
        merge,
    )


def open_store(
    spark: SparkSession, store_dir: str, watchlist: Watchlist, tables: TableFolder
) -> ListStore:
    """Open a list store seeded from ``list_entries``. That table is only required for the first run."""
    store = ListStore(
        spark,
        store_dir,
        watchlist,
        lambda: watchlist.entries_in(tables["list_entries"]),
    )
    if not store.runs:
        tables.verified(["list_entries"])
    return store


def get_run_summary(store: ListStore, job: SyncJob) -> DataFrame:
    """Return a committed run's write metrics as one row: list size before and after, and audit rows per action."""
    counts = store.run(job.run_id(store.watchlist)).counts or {}
    columns = [
        lit(counts.get(name)).cast("bigint").alias(name) for name in SUMMARY_COUNTS
    ]
    return store.spark.range(1, numPartitions=1).select(
        lit(store.watchlist.name).alias("list_name"), *columns
    )


def sync_stores(
    tables: Tables, main_store: ListStore, ownership_store: ListStore, job: SyncJob
) -> DataFrame:
    """Sync both lists with the feed tables and return one summary row per list.

    Settings are validated before any write. The two syncs are independent and run concurrently:
    if one fails, the other still commits, and a retry only reruns the failed one.
    """
    settings = read_settings(tables["sync_settings"])
    sync_main = partial(sync_main_list, tables, settings, main_store, job)
    run_concurrently(
        main_store.spark,
        [sync_main, partial(sync_ownership_list, tables, ownership_store, job)],
    )
    return get_run_summary(main_store, job).unionByName(
        get_run_summary(ownership_store, job)
    )


def sync_both_lists(
    spark: SparkSession,
    data_dir: str,
    store_dir: str,
    job: SyncJob,
    adopt_entries: bool = True,
) -> DataFrame:
    """Run the full nightly job: validate the input schemas in ``data_dir`` and sync both lists to ``store_dir``.

    A store with no runs is seeded from ``list_entries``, or starts empty if ``adopt_entries`` is False.
    """
    tables = TableFolder(spark, data_dir).verified([*MAIN_INPUTS, *OWNERSHIP_INPUTS])
    main_store, ownership_store = (
        (
            open_store(spark, store_dir, watchlist, tables)
            if adopt_entries
            else ListStore(spark, store_dir, watchlist)
        )
        for watchlist in (MAIN, OWNERSHIP)
    )
    return sync_stores(tables, main_store, ownership_store, job)
