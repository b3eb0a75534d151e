"""Snapshot merge logic for each watchlist: the merge keys and the columns written by each action."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    convert_timezone,
    explode,
    isnotnull,
    lit,
    when,
)

from vigilist.functions.dates import timestamp_ntz_literal
from vigilist.functions.text import normalize_text
from vigilist.operators.joins import union_all
from vigilist.operators.merge import (
    INSERT,
    MergeResult,
    MergeRules,
    NewIds,
    action_code,
    incoming,
    reconcile,
    snapshot_merge,
)
from vigilist.operators.sequences import highest_id
from vigilist.operators.slots import slot_columns
from vigilist.plans.sync.staging import (
    MAIN_SNAPSHOT_SCHEMA,
    OWNERSHIP_SNAPSHOT_SCHEMA,
    enforce_schema,
)
from vigilist.sources.watchlists import MERGE_KEYS, in_groups, with_entry_keys

OWNERSHIP_SOURCE = "Sanctions Control Ownership"

# Values of ``entry_flag``.
FROM_FEED, BY_HAND = "D", "M"


@dataclass(frozen=True)
class RunStamp:
    """A run's audit user and timestamp. The timestamp is passed in so that retries write the same values."""

    at_utc: datetime
    local_zone: str = "+08:00"
    actor: str = "System Admin"

    def utc(self) -> Column:
        return timestamp_ntz_literal(self.at_utc)

    def local(self) -> Column:
        return convert_timezone(lit("UTC"), lit(self.local_zone), self.utc())

    def of_deletion(self) -> dict[str, Column]:
        """Return the audit column values set by a soft delete."""
        return {
            **dict.fromkeys(("deleted_by", "del_approved_by"), lit(self.actor)),
            **dict.fromkeys(("deleted_at", "del_approved_at"), self.local()),
            "deleted_at_utc": self.utc(),
        }

    def of_audit_row(self) -> dict[str, Column]:
        return {
            "action_at": self.utc(),
            "action_at_utc": self.utc(),
            "action_by": lit(self.actor),
        }


class ListUpdate(NamedTuple):
    """The full watchlist after a run, and that run's audit log rows."""

    entries: DataFrame
    log: DataFrame


def with_feed_keys(names: DataFrame) -> DataFrame:
    """Add the ``ref_key`` and ``name_key`` merge key columns to feed names."""
    return names.withColumns(
        {"ref_key": col("entity_id").cast("string"), "name_key": normalize_text("name")}
    )


def _replicate_to_groups(snapshot: DataFrame, group_ids: Sequence[int]) -> DataFrame:
    exploded_group_id = explode(lit(sorted(set(group_ids))).cast("array<bigint>"))
    return with_feed_keys(snapshot).withColumn("group_id", exploded_group_id)


def compare_snapshot(
    snapshot: DataFrame, entries: DataFrame, group_id: int
) -> DataFrame:
    """Reconcile a snapshot with one watchlist group without applying any changes."""
    target = with_entry_keys(entries.filter(in_groups([group_id])))
    return reconcile(
        _replicate_to_groups(snapshot, [group_id]), target, MERGE_KEYS, "entry_id"
    )


def preview_changes(
    candidates: DataFrame, entries: DataFrame, group_id: int
) -> DataFrame:
    """Return one row per change that syncing the group would make. Inserts have a null ``entry_id``."""
    is_insert = col("action") == INSERT
    changes = compare_snapshot(candidates, entries, group_id).filter(
        isnotnull("action")
    )
    return changes.select(
        "entry_id",
        when(is_insert, col("ref_key"))
        .otherwise(col("entity_ref"))
        .alias("entity_ref"),
        when(is_insert, incoming("name")).otherwise(col("name")).alias("name"),
        "action",
        action_code().alias("action_code"),
        col("version").alias("old_version"),
        incoming("version").alias("new_version"),
    )


def _build_merge_rules(
    stamp: RunStamp,
    details: dict[str, Column],
    insert_only: dict[str, Column],
    refresh_only: dict[str, Column],
) -> MergeRules:
    """Combine the merge rules shared by both watchlists with list-specific column assignments."""
    actor = lit(stamp.actor)
    utc_ts = stamp.utc()
    local_ts = stamp.local()
    upsert_values = {
        "del_flag": lit("N"),
        "entry_flag": lit(FROM_FEED),
        "version": incoming("version"),
        **details,
    }
    key_values = {"name": incoming("name"), "entity_ref": col("ref_key")}
    creation_audit = {
        **dict.fromkeys(("created_by", "approved_by"), actor),
        **dict.fromkeys(("created_at", "approved_at"), local_ts),
        **dict.fromkeys(("created_at_utc", "approved_at_utc"), utc_ts),
    }
    deletion_audit = stamp.of_deletion()
    return MergeRules(
        keys=MERGE_KEYS,
        id_column="entry_id",
        on_insert={**key_values, **upsert_values, **creation_audit, **insert_only},
        on_refresh={
            **upsert_values,
            **dict.fromkeys(deletion_audit, lit(None)),
            "updated_at_utc": utc_ts,
            **refresh_only,
        },
        on_soft_delete={"del_flag": lit("Y"), **deletion_audit},
    )


def get_main_detail_mapping() -> dict[str, Column]:
    """Map the main list's detail columns to their snapshot values. ``state`` holds the city."""
    copied_columns = ("address", "country", "id_type", "id_number", "dob", "gender")
    return {
        **{column: incoming(column) for column in copied_columns},
        "state": coalesce(incoming("city"), lit("")),
    }


def build_main_merge_rules(stamp: RunStamp) -> MergeRules:
    """Build the merge rules for the main list.

    For consistency with existing entries, inserts populate the deletion audit columns and write local
    time to ``updated_at_utc``. The first update resets both.
    """
    return _build_merge_rules(
        stamp,
        details=get_main_detail_mapping(),
        insert_only={
            **dict.fromkeys(("deleted_by", "del_approved_by"), lit(stamp.actor)),
            **dict.fromkeys(
                ("deleted_at", "del_approved_at", "updated_at_utc"), stamp.local()
            ),
        },
        refresh_only={},
    )


def build_ownership_merge_rules(stamp: RunStamp, source: str) -> MergeRules:
    """Build the ownership list's merge rules. Entries store reference titles in ``address`` and no personal details."""
    null_string = lit(None).cast("string")
    empty_string = lit("")
    return _build_merge_rules(
        stamp,
        details={
            "address": incoming("address"),
            "state": empty_string,
            **dict.fromkeys(("country", "id_type", "dob"), null_string),
        },
        insert_only={
            "entry_id": incoming("entry_id"),
            "source": lit(source),
            "updated_at_utc": stamp.utc(),
            **dict.fromkeys(
                ("id_number", "tax_id", "tax_id_code", "issued_by"), empty_string
            ),
        },
        refresh_only={"id_number": null_string},
    )


def merge_main(
    details: DataFrame,
    entries: DataFrame,
    group_ids: Sequence[int],
    stamp: RunStamp,
    bucketed_entries: DataFrame | None = None,
) -> MergeResult:
    """Merge the main list details into each group. New ids start after the maximum id in the whole list.

    Pass those groups' entries from a bucketed store as ``bucketed_entries`` to avoid shuffling them.
    """
    new_ids = NewIds(
        highest_id(entries, "entry_id"),
        ["group_id", col("ref_key").cast("bigint"), "name_key"],
    )
    target = with_entry_keys(bucketed_entries or entries.filter(in_groups(group_ids)))
    snapshot = _replicate_to_groups(
        enforce_schema(details, MAIN_SNAPSHOT_SCHEMA), group_ids
    )
    return snapshot_merge(snapshot, target, build_main_merge_rules(stamp), new_ids)


def merge_ownership(
    details: DataFrame,
    entries: DataFrame,
    group_id: int,
    stamp: RunStamp,
    source: str = OWNERSHIP_SOURCE,
    bucketed_entries: DataFrame | None = None,
) -> MergeResult:
    """Merge the ownership details into one group, using their preassigned ids."""
    target = with_entry_keys(bucketed_entries or entries.filter(in_groups([group_id])))
    snapshot = _replicate_to_groups(
        enforce_schema(details, OWNERSHIP_SNAPSHOT_SCHEMA), [group_id]
    )
    return snapshot_merge(snapshot, target, build_ownership_merge_rules(stamp, source))


def build_list_update(
    merge_result: MergeResult,
    entries: DataFrame,
    group_ids: Sequence[int],
    stamp: RunStamp,
) -> ListUpdate:
    """Union the merged groups with the remaining groups and add audit columns to the change log."""
    merged = merge_result.next_state().select(
        *entries.columns, *slot_columns(merge_result.unchanged)
    )
    return ListUpdate(
        entries=union_all([merged, entries.filter(~in_groups(group_ids))]),
        log=merge_result.change_log().withColumns(stamp.of_audit_row()),
    )
