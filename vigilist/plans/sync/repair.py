"""Repair a list's merge keys before a sync.

The id lookup parses a reference such as '007' as a number while the merge compares it as a string, so a second
entry is inserted with the same id. Entries with duplicate keys receive the same updates and raise duplicate alerts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    isnotnull,
    lit,
    regexp_extract,
    rtrim,
    struct,
    when,
)

from vigilist.functions.flags import is_active, is_deleted
from vigilist.functions.text import normalize_text, parse_integer
from vigilist.operators.grouping import find_duplicate_keys
from vigilist.operators.joins import skew_join
from vigilist.operators.merge import REMOVED, UPDATED
from vigilist.plans.sync.merging import ListUpdate, RunStamp
from vigilist.sources.list_store import ListStore
from vigilist.sources.scratch import pin, scratch_scope
from vigilist.sources.watchlists import in_groups

# Prefix for a retired entry's reference, which prevents later syncs from matching and restoring it.
RETIRED_PREFIX = "duplicate of "


def _plan_repairs(entries: DataFrame) -> DataFrame:
    """Return ``entry_id``, ``new_ref`` and ``is_retired`` for each entry that needs repair."""
    dedup_key = ["number", "name_key"]
    numeric_entries = entries.withColumns(
        {"number": parse_integer("entity_ref"), "name_key": normalize_text("name")}
    )
    numeric_entries = numeric_entries.filter(isnotnull("number"))
    survivor_id = F.min(struct(~is_active().eqNullSafe(True), "entry_id"))["entry_id"]
    key_stats = numeric_entries.groupBy(dedup_key).agg(
        survivor_id.alias("kept_id"), count("*").alias("twins")
    )

    is_retired = coalesce(col("kept_id") != col("entry_id"), lit(False))
    normalized_ref = col("number").cast("string")
    new_ref = when(
        is_retired, concat(lit(RETIRED_PREFIX), col("kept_id").cast("string"))
    ).otherwise(normalized_ref)
    return (
        skew_join(
            numeric_entries, key_stats.filter(col("twins") > 1), dedup_key, "left"
        )
        .filter(is_retired | (rtrim("entity_ref") != normalized_ref))
        .select("entry_id", new_ref.alias("new_ref"), is_retired.alias("is_retired"))
    )


def repair_keys(entries: DataFrame, group_id: int, stamp: RunStamp) -> ListUpdate:
    """Normalize one group's numeric references and deduplicate those entries by entity and name.

    The surviving entry is chosen by active status, then lowest id; ids must be unique. Duplicates are retired:
    they are soft-deleted and point to the survivor. The audit log records each row's previous values.
    """
    repairs = pin(_plan_repairs(entries.filter(in_groups([group_id]))))
    is_retired = col("is_retired")
    is_newly_deleted = is_retired & ~is_deleted().eqNullSafe(True)
    column_updates = {
        "entity_ref": coalesce("new_ref", "entity_ref"),
        "del_flag": when(is_retired, "Y").otherwise(col("del_flag")),
        **{
            name: when(is_newly_deleted, value).otherwise(col(name))
            for name, value in stamp.of_deletion().items()
        },
    }
    action_code = when(is_retired | is_deleted(), REMOVED).otherwise(UPDATED)
    return ListUpdate(
        entries=entries.join(repairs, "entry_id", "left")
        .withColumns(column_updates)
        .select(*entries.columns),
        log=entries.join(repairs, "entry_id").withColumns(
            {"action_code": action_code, **stamp.of_audit_row()}
        ),
    )


def repair_list(store: ListStore, group_id: int, stamp: RunStamp) -> str:
    """Repair a group of a stored list in one audited, idempotent run and return the run id."""
    run_id = f"repair-{stamp.at_utc.isoformat()}-groups-{group_id}"
    if store.has_run(run_id):
        return run_id
    if not find_duplicate_keys(store.entries(), ["entry_id"]).isEmpty():
        raise ValueError(
            f"the {store.watchlist.name} list already holds an id twice; renumber it first"
        )
    run = store.begin(run_id, stamp.at_utc, [group_id])
    with scratch_scope(store.spark):
        update = repair_keys(store.entries(), group_id, stamp)
        store.write_log(run, update.log)
        store.write_entries(run, update.entries)
    store.commit(run)
    return run_id


def read_repair_changes(store: ListStore, run_id: str) -> DataFrame:
    """Read the before and after values of each repaired entry from the run's stored audit log and entries."""
    before = store.log(run_id).withColumnsRenamed(
        {"entity_ref": "old_ref", "del_flag": "old_flag"}
    )
    after = (
        store.entries(run_id)
        .select("entry_id", "entity_ref", "del_flag")
        .toDF("entry_id", "new_ref", "new_flag")
    )
    survivor_id = parse_integer(
        regexp_extract("new_ref", f"^{RETIRED_PREFIX}(.+)", 1)
    ).alias("kept_id")
    return before.join(after, "entry_id").select(
        "entry_id",
        "name",
        "old_ref",
        "new_ref",
        "old_flag",
        "new_flag",
        survivor_id,
        "action_code",
    )
