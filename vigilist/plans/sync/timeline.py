"""Reconstruct the history of each main entry from an audit log that may be incomplete or contain duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit

from vigilist.operators.grouping import first_row_per_key
from vigilist.operators.joins import union_all
from vigilist.operators.merge import ADDED, INSERT, REMOVED
from vigilist.operators.sequences import running_total
from vigilist.plans.sync.history import logged_action

STATE_COLUMNS = (
    *("name", "entity_ref", "group_id", "version", "del_flag"),
    *("address", "state", "country", "id_type", "id_number", "dob", "gender"),
)


def _deduplicate_changes(audit_log: DataFrame) -> DataFrame:
    valid_changes = audit_log.dropna(subset=["entry_id", "action_at"]).select(
        "entry_id", "action_at", "action_code", *STATE_COLUMNS
    )
    return first_row_per_key(
        valid_changes, ["entry_id", "action_at"], ["action_code", *STATE_COLUMNS]
    )


def build_entry_timelines(audit_log: DataFrame, entries: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per entry state, numbered from 1, with its start time and action code.

    Every logged change except an insert records the previous state, which ended at ``valid_to``. The current entry
    is the last state and has a null ``valid_to``. ``valid_from`` is null if the state predates the log.
    Audit rows with a null id or timestamp are dropped; for duplicates on both, the first in sort order is kept.
    """
    current = entries.select("entry_id", *STATE_COLUMNS)
    events = union_all([_deduplicate_changes(audit_log), current]).withColumn(
        "is_current", isnull("action_at")
    )
    events = running_total(
        events, "entry_id", ["is_current", "action_at"], lit(1), "place"
    )

    state_starts = events.select(
        "entry_id",
        (col("place") + 1).alias("place"),
        col("action_at").alias("valid_from"),
        col("action_code").alias("opening_code"),
    )
    is_state_row = ~logged_action().eqNullSafe(INSERT)
    states = running_total(
        events.filter(is_state_row), "entry_id", ["place"], lit(1), "state_no"
    )
    return states.join(state_starts, ["entry_id", "place"], "left").select(
        "entry_id",
        col("state_no").cast("int"),
        "valid_from",
        col("action_at").alias("valid_to"),
        "opening_code",
        *STATE_COLUMNS,
    )


def find_listing_gaps(audit_log: DataFrame) -> DataFrame:
    """Return (entry_id, name, removed_at, restored_at) for each removal whose entry is restored by its next change.

    Changes are deduplicated as in ``build_entry_timelines``. The name comes from the removal's audit row.
    """
    changes = _deduplicate_changes(audit_log).select(
        "entry_id", "name", "action_at", "action_code"
    )
    numbered_changes = running_total(
        changes, "entry_id", ["action_at"], lit(1), "place"
    )
    action_code = col("action_code")
    restorations = numbered_changes.filter(action_code == ADDED).select(
        "entry_id", col("place") - 1, "action_at"
    )
    removals = numbered_changes.filter(action_code == REMOVED).withColumnRenamed(
        "action_at", "removed_at"
    )
    gaps = removals.join(
        restorations.toDF("entry_id", "place", "restored_at"), ["entry_id", "place"]
    )
    return gaps.select("entry_id", "name", "removed_at", "restored_at")
