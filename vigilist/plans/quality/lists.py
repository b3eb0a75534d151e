"""Data quality checks for stored entries in the main and ownership lists."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    rtrim,
    struct,
    trunc,
    when,
)

from vigilist.functions.dates import truncate_to_day
from vigilist.functions.flags import is_active, is_deleted
from vigilist.functions.text import any_of, is_blank, parse_integer
from vigilist.operators.grouping import explode_matching_labels, find_duplicate_keys
from vigilist.operators.joins import add_match_flag
from vigilist.operators.sequences import find_id_gaps
from vigilist.sources.watchlists import (
    MAIN,
    MERGE_KEYS,
    OWNERSHIP,
    Watchlist,
    with_entry_keys,
)

_DELETION_AUDIT_COLUMNS = ("deleted_by", "deleted_at", "deleted_at_utc")


def merge_key_conflicts(entries: DataFrame) -> DataFrame:
    """Find duplicate merge keys within each list group. Null keys are ignored because they never match."""
    return find_duplicate_keys(
        with_entry_keys(entries).dropna(subset=list(MERGE_KEYS)),
        ["list_name", *MERGE_KEYS],
        count_if(is_active()).alias("active_entries"),
        F.min("entry_id").alias("first_entry_id"),
    ).withColumnRenamed("row_count", "entries")


def entity_ref_mismatches(entries: DataFrame, names: DataFrame) -> DataFrame:
    """Find entries that no candidate can match because ``entity_ref`` is not a canonical integer id."""
    is_canonical = coalesce(
        rtrim("entity_ref") == col("entity_id").cast("string"), lit(False)
    )
    problem = (
        when(is_blank("entity_ref"), "missing")
        .when(isnull("entity_id"), "not_integer")
        .otherwise("padded")
    )
    parsed = entries.select(
        "list_name",
        "entry_id",
        "entity_ref",
        parse_integer("entity_ref").alias("entity_id"),
    )
    return add_match_flag(
        parsed.filter(~is_canonical), names, ["entity_id"], "in_feed"
    ).select(
        "list_name",
        "entry_id",
        "entity_ref",
        problem.alias("problem"),
        "entity_id",
        "in_feed",
    )


def cross_list_overlap(entries: DataFrame) -> DataFrame:
    """Find names that are active in the feed groups of both lists, with the lowest-id entry from each list."""

    def is_in_feed_group(watchlist: Watchlist) -> Column:
        return (col("list_name") == watchlist.name) & (
            col("group_id") == watchlist.feed_group
        )

    entry = struct("entry_id", "version")
    return (
        with_entry_keys(
            entries.filter(
                is_active() & (is_in_feed_group(MAIN) | is_in_feed_group(OWNERSHIP))
            )
        )
        .groupBy("ref_key", "name_key")
        .agg(
            F.min(when(is_in_feed_group(MAIN), entry)).alias("main"),
            F.min(when(is_in_feed_group(OWNERSHIP), entry)).alias("ownership"),
        )
        .dropna()
        .select(
            "ref_key",
            "name_key",
            col("main.entry_id").alias("main_entry_id"),
            col("ownership.entry_id").alias("ownership_entry_id"),
            col("main.version").alias("main_version"),
            col("ownership.version").alias("ownership_version"),
        )
    )


def audit_stamp_faults(entries: DataFrame) -> DataFrame:
    """Return one row per entry and failed audit column check (deletion state, timestamp order or time zone)."""
    updated_at_utc = col("updated_at_utc")
    fault_conditions = {
        "bad_flag": isnull("del_flag") | ~(is_active() | is_deleted()),
        "active_with_deletion": is_active()
        & any_of(map(isnotnull, _DELETION_AUDIT_COLUMNS)),
        "deleted_without_stamp": is_deleted()
        & any_of(map(isnull, _DELETION_AUDIT_COLUMNS)),
        "deleted_before_created": col("deleted_at_utc") < col("created_at_utc"),
        "local_time_as_utc": (updated_at_utc == col("created_at"))
        & (updated_at_utc != col("created_at_utc")),
    }
    return entries.select(
        "list_name",
        "entry_id",
        explode_matching_labels(fault_conditions).alias("fault"),
    )


def entry_id_gaps(entries: DataFrame) -> DataFrame:
    """Find unused id ranges in each list. Entries are never hard-deleted, so every gap needs investigating."""
    return find_id_gaps(entries, "list_name", "entry_id").withColumn(
        "missing", col("gap_end") - col("gap_start") + 1
    )


def size_by_month(entries: DataFrame) -> DataFrame:
    """Count added and removed entries per list, group and month, with the running list size."""

    def build_event(timestamp: Column, is_addition: bool) -> Column:
        return struct(
            trunc(truncate_to_day(timestamp), "month").alias("month"),
            lit(is_addition).alias("is_addition"),
        )

    events = array(
        build_event(col("created_at_utc"), True),
        build_event(when(is_deleted(), col("deleted_at_utc")), False),
    )
    cumulative_window = Window.partitionBy("list_name", "group_id").orderBy("month")
    return (
        entries.filter(isnotnull("created_at_utc"))
        .select("list_name", "group_id", inline(events))
        .filter(isnotnull("month"))
        .groupBy("list_name", "group_id", "month")
        .agg(
            count_if("is_addition").alias("added"),
            count_if(~col("is_addition")).alias("removed"),
        )
        .withColumn(
            "list_size", F.sum(col("added") - col("removed")).over(cumulative_window)
        )
    )
