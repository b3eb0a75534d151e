"""Definitions of the two watchlists, with their entry and audit log schemas."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull

from vigilist.functions.text import normalize_text
from vigilist.sources.schemas import SCHEMAS, Schema

MERGE_KEYS = ("group_id", "ref_key", "name_key")


@dataclass(frozen=True)
class Watchlist:
    """A watchlist definition. ``feed_group`` is the feed's default target group; others are maintained manually."""

    name: str
    feed_group: int
    entry_schema: Schema
    log_schema: Schema

    def entries_in(self, list_entries: DataFrame) -> DataFrame:
        """Select this list's rows and columns from the table shared by both lists."""
        return list_entries.filter(col("list_name") == self.name).select(
            *self.entry_schema
        )


def in_groups(group_ids: Iterable[int]) -> Column:
    """Return a predicate for membership in the given groups; false when ``group_id`` is null."""
    return isnotnull("group_id") & col("group_id").isin(list(group_ids))


def with_entry_keys(entries: DataFrame) -> DataFrame:
    """Add normalized ``ref_key`` and ``name_key``. References compare as strings, so '007' does not match entity 7."""
    return entries.withColumns(
        {"ref_key": normalize_text("entity_ref"), "name_key": normalize_text("name")}
    )


def _exclude_columns(schema: Schema, *columns: str) -> dict[str, str]:
    return {column: dtype for column, dtype in schema.items() if column not in columns}


_MAIN_ENTRY_SCHEMA = _exclude_columns(SCHEMAS["list_entries"], "list_name", "issued_by")
_OWNERSHIP_ENTRY_SCHEMA = _exclude_columns(
    SCHEMAS["list_entries"], "list_name", "gender"
)

MAIN = Watchlist(
    name="main",
    feed_group=1,
    entry_schema=_MAIN_ENTRY_SCHEMA,
    log_schema=SCHEMAS["main_log_archive"],
)

OWNERSHIP = Watchlist(
    name="ownership",
    feed_group=27,
    entry_schema=_OWNERSHIP_ENTRY_SCHEMA,
    log_schema={
        **_exclude_columns(
            _OWNERSHIP_ENTRY_SCHEMA, "created_at", "created_at_utc", "updated_at_utc"
        ),
        "action_code": "string",
        "action_at": "timestamp_ntz",
        "action_at_utc": "timestamp_ntz",
        "action_by": "string",
    },
)
