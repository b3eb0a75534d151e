"""Parquet storage for a watchlist and its audit log, committed together atomically.

::

    <store_dir>/<list name>/commits/0000000002.json     committed runs and their data folders
    <store_dir>/<list name>/data/<folder>/entries/      groups synced by the run, partitioned by group_id
    <store_dir>/<list name>/data/<folder>/log/          audit rows of the run
    <store_dir>/<list name>/data/<folder>/quarantine/   feed rows quarantined by the run
    <store_dir>/<list name>/data/<folder>/id_map/       mapping of changed ids (renumbering runs only)

The first run writes a full snapshot. Later runs write only the groups they sync and leave the others in place.
A list can be bucketed by its merge key so that later syncs avoid shuffling it.
"""

from collections.abc import Callable
from dataclasses import asdict, dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, lit

from vigilist.operators.joins import union_all
from vigilist.operators.slots import (
    SLOT,
    SLOT_COLUMNS,
    with_bucket_metadata,
    with_slots,
)
from vigilist.sources.buckets import read_buckets, write_buckets
from vigilist.sources.commits import CommitLog
from vigilist.sources.files import Folder
from vigilist.sources.schemas import Schema, schema_to_ddl
from vigilist.sources.tables import empty_table
from vigilist.sources.watchlists import (
    MERGE_KEYS,
    Watchlist,
    in_groups,
    with_entry_keys,
)

Counts = dict[str, int]


@dataclass(frozen=True)
class StoredRun:
    """Metadata for one run. ``groups`` lists the groups stored in its folder; None means a full snapshot.

    ``counts`` are metrics collected during the write. They are committed with the run, so they survive a restart.
    """

    run_id: str
    at_utc: str
    folder: str
    groups: list[int] | None
    buckets: int | None = None
    counts: Counts | None = None

    def holds_entry(self) -> Column:
        return lit(True) if self.groups is None else in_groups(self.groups)


def _write_with_counts(
    write: Callable[[DataFrame], None], df: DataFrame, conditions: dict[str, Column]
) -> Counts:
    """Write the DataFrame and count the rows matching each condition in the same pass.

    The counts come from the write tasks. Spark accepts only one attempt per task, so retries do not inflate them.
    """
    if not conditions:
        write(df)
        return {}
    observation = Observation()
    write(
        df.observe(
            observation,
            *[
                count_if(condition).alias(name)
                for name, condition in conditions.items()
            ],
        )
    )
    return observation.get


class ListStore:
    """Versioned storage for one watchlist. Before the first run, reads return ``initial()``, or no entries."""

    def __init__(
        self,
        spark: SparkSession,
        store_dir: str,
        watchlist: Watchlist,
        initial: Callable[[], DataFrame] | None = None,
    ):
        self.spark = spark
        self.watchlist = watchlist
        self._initial = initial
        self._commits = CommitLog(spark, f"{store_dir}/{watchlist.name}")

    @property
    def runs(self) -> list[StoredRun]:
        """The committed runs, oldest first."""
        return [StoredRun(**run) for run in self._commits.latest.get("runs", [])]

    def has_run(self, run_id: str) -> bool:
        return any(run.run_id == run_id for run in self.runs)

    def run(self, run_id: str) -> StoredRun:
        for run in self.runs:
            if run.run_id == run_id:
                return run
        raise LookupError(f"the {self.watchlist.name} list has no run {run_id}")

    def entries(self, after_run: str | None = None) -> DataFrame:
        """Return the current entries, or the snapshot as of ``after_run``."""
        runs = self.runs
        return self._entries_after(
            runs if after_run is None else runs[: runs.index(self.run(after_run)) + 1]
        )

    def entries_before(self, run_id: str) -> DataFrame:
        """Return the snapshot immediately before the given run."""
        runs = self.runs
        return self._entries_after(runs[: runs.index(self.run(run_id))])

    def in_place(self, run: StoredRun) -> DataFrame | None:
        """Return the current entries of a new run's groups with slot columns, if all match the run's bucket count."""
        if not (run.buckets and run.groups):
            return None
        schema = {**self.watchlist.entry_schema, **SLOT_COLUMNS}
        group_dfs = []
        for group in run.groups:
            latest_run = next(
                prior
                for prior in reversed(self.runs)
                if prior.groups is None or group in prior.groups
            )
            if latest_run.buckets != run.buckets:
                return None
            entries_path = self._path(latest_run, "entries")
            partition = f"group_id={group}"
            if Folder(self.spark, entries_path).has(partition):
                group_df = read_buckets(
                    self.spark, schema, f"{entries_path}/{partition}", SLOT, run.buckets
                )
                group_dfs.append(
                    group_df.withColumn("group_id", lit(group).cast("bigint"))
                )
        return (
            with_bucket_metadata(union_all(group_dfs), run.buckets)
            if group_dfs
            else None
        )

    def log(self, run_id: str | None = None) -> DataFrame:
        """Return the full audit log, or only the rows of the given run."""
        return self._read(
            self.watchlist.log_schema,
            self.runs if run_id is None else [self.run(run_id)],
            "log",
        )

    def quarantine_path(self, run: StoredRun) -> str:
        return self._path(run, "quarantine")

    def id_map_path(self, run: StoredRun) -> str:
        return self._path(run, "id_map")

    def begin(
        self,
        run_id: str,
        at_utc: datetime,
        groups: list[int] | None = None,
        buckets: int | None = None,
    ) -> StoredRun:
        """Allocate a new folder for a run that updates ``groups``. It is not visible to readers until ``commit``.

        ``buckets`` is the bucket count per group. It defaults to that of the previous run; 0 disables bucketing.
        """
        if self.has_run(run_id):
            raise ValueError(f"run {run_id} is already stored")
        if self.runs and at_utc < datetime.fromisoformat(self.runs[-1].at_utc):
            raise ValueError(
                f"run {run_id} is older than the last stored run, which would disorder the log"
            )
        if buckets is None and self.runs:
            buckets = self.runs[-1].buckets
        return StoredRun(
            run_id,
            at_utc.isoformat(),
            self._commits.new_folder(),
            groups if self.runs else None,
            buckets,
        )

    def write_entries(
        self, run: StoredRun, entries: DataFrame, **conditions: Column
    ) -> Counts:
        """Write the run's groups and count the written entries matching each condition.

        Entries that already have slot columns (from an in-place merge) are assumed to be partitioned by slot.
        """
        run_df = entries.filter(run.holds_entry())
        path = self._path(run, "entries")
        if run.buckets and SLOT not in run_df.columns:
            run_df = with_slots(
                with_entry_keys(run_df), MERGE_KEYS, "entry_id"
            ).repartition(run.buckets, SLOT)

        def write(df: DataFrame) -> None:
            if run.buckets:
                write_buckets(
                    self.spark,
                    df.write.partitionBy("group_id"),
                    path,
                    SLOT,
                    run.buckets,
                )
            else:
                df.write.partitionBy("group_id").parquet(path)

        columns = *self.watchlist.entry_schema, *(SLOT_COLUMNS if run.buckets else ())
        return _write_with_counts(write, run_df.select(*columns), conditions)

    def write_log(self, run: StoredRun, log: DataFrame, **conditions: Column) -> Counts:
        """Write the run's audit rows and count those matching each condition."""
        path = self._path(run, "log")
        return _write_with_counts(
            lambda df: df.write.parquet(path),
            log.select(*self.watchlist.log_schema),
            conditions,
        )

    def commit(self, run: StoredRun, counts: Counts | None = None) -> None:
        """Atomically publish the run's entries and audit rows."""
        self._commits.commit(
            {
                "runs": [
                    asdict(stored)
                    for stored in [*self.runs, replace(run, counts=counts)]
                ]
            }
        )

    def adopt(self, entries: DataFrame, at_utc: datetime) -> None:
        """Import an existing list unchanged as the first run, with an empty audit log."""
        if self.runs:
            raise ValueError(f"the {self.watchlist.name} list is already stored")
        run = self.begin("adopted", at_utc)
        self.write_entries(run, entries)
        self.write_log(run, empty_table(self.spark, self.watchlist.log_schema))
        self.commit(run)

    def _entries_after(self, runs: list[StoredRun]) -> DataFrame:
        """Build a snapshot by reading each group from the latest of ``runs`` that wrote it."""
        if not runs:
            return (
                self._initial()
                if self._initial
                else empty_table(self.spark, self.watchlist.entry_schema)
            )
        dfs, seen_groups = [], set()
        for run in reversed(runs):
            if run.groups is None or not seen_groups.issuperset(run.groups):
                dfs.append(
                    self._read(self.watchlist.entry_schema, [run], "entries").filter(
                        ~in_groups(seen_groups)
                    )
                )
            if run.groups is None:
                break
            seen_groups.update(run.groups)
        return union_all(dfs)

    def _path(self, run: StoredRun, table: str) -> str:
        return f"{self._commits.path(run.folder)}/{table}"

    def _read(self, schema: Schema, runs: list[StoredRun], table: str) -> DataFrame:
        if not runs:
            return empty_table(self.spark, schema)
        return (
            self.spark.read.schema(schema_to_ddl(schema))
            .parquet(*[self._path(run, table) for run in runs])
            .select(*schema)
        )
