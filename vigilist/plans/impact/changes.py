"""Row-level reports explaining pending changes and the differences that the sync will not resolve."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from vigilist.functions.flags import is_active, is_deleted
from vigilist.functions.text import normalize_text, is_one_of
from vigilist.operators.grouping import first_row_per_key
from vigilist.operators.joins import (
    add_match_flag,
    having_partner,
    lacking_partner,
    skew_join,
)
from vigilist.operators.merge import INSERT, SOFT_DELETE, is_refresh
from vigilist.operators.similarity import edit_distance_pairs
from vigilist.plans.sync.merging import (
    BY_HAND,
    compare_snapshot,
    get_main_detail_mapping,
    with_feed_keys,
)
from vigilist.sources.scratch import pin
from vigilist.sources.watchlists import in_groups, with_entry_keys


def entry_field_diffs(
    details: DataFrame, entries: DataFrame, group_id: int
) -> DataFrame:
    """Return one row per matched entry and field that differs from the feed, using exact comparison.

    ``applied`` is false when the version is unchanged, meaning the sync will not update the field.
    """
    fields = [
        struct(
            lit(field).alias("field"),
            col(field).alias("list_value"),
            value.alias("feed_value"),
        )
        for field, value in get_main_detail_mapping().items()
    ]
    matched = compare_snapshot(details, entries, group_id).filter(
        isnotnull("entry_id") & isnotnull("incoming")
    )
    is_applied = coalesce(is_refresh(), lit(False))
    field_values = matched.select(
        "entry_id", inline(array(*fields)), is_applied.alias("applied")
    )
    return field_values.filter(~col("list_value").eqNullSafe(col("feed_value")))


def soft_delete_reasons(
    candidates: DataFrame, names: DataFrame, entries: DataFrame, group_id: int
) -> DataFrame:
    """Return the reason each entry pending soft delete has no candidate, checked against all feed name rows."""
    soft_deletes = compare_snapshot(candidates, entries, group_id).filter(
        col("action") == SOFT_DELETE
    )
    feed_names = with_feed_keys(names)
    soft_deletes = add_match_flag(
        soft_deletes, feed_names, ["ref_key"], "entity_in_feed"
    )
    soft_deletes = add_match_flag(
        soft_deletes, feed_names, ["ref_key", "name_key"], "name_in_feed"
    )
    reason = (
        when(is_one_of("entry_flag", BY_HAND), "hand_entered")
        .when(~col("entity_in_feed"), "entity_not_in_feed")
        .when(~col("name_in_feed"), "name_not_in_feed")
        .otherwise("not_eligible")
    )
    return soft_deletes.select("entry_id", "entity_ref", "name", reason.alias("reason"))


def unbacked_entries(
    candidates: DataFrame, entries: DataFrame, group_id: int
) -> DataFrame:
    """Return the group's entries with no matching candidate. ``fate`` is 'stuck' if no sync will ever delete them."""
    group_entries = with_entry_keys(entries.filter(in_groups([group_id])))
    outcome = (
        when(is_active(), SOFT_DELETE)
        .when(is_deleted(), "already_deleted")
        .otherwise("stuck")
    )
    return lacking_partner(
        group_entries, with_feed_keys(candidates), ["ref_key", "name_key"]
    ).select(
        "entry_id", "entity_ref", "name", "version", "del_flag", outcome.alias("fate")
    )


def renamed_entries(changes: DataFrame, max_edits: int = 2) -> DataFrame:
    """Detect renames by pairing each soft delete with the same entity's closest insert within ``max_edits``."""
    normalized = changes.select(
        "action",
        "entry_id",
        "name",
        normalize_text("entity_ref").alias("entity_ref"),
        normalize_text("name").alias("name_key"),
    )
    normalized = pin(normalized.filter(col("action").isin(INSERT, SOFT_DELETE)))
    inserts = normalized.filter(col("action") == INSERT).select(
        "entity_ref", col("name").alias("new_name"), col("name_key").alias("new_key")
    )
    soft_deletes = normalized.filter(col("action") == SOFT_DELETE)

    rename_candidates = having_partner(soft_deletes, inserts, ["entity_ref"])
    matches = edit_distance_pairs(
        rename_candidates,
        "name_key",
        inserts,
        "new_key",
        max_edits,
        within=["entity_ref"],
    )
    join_keys = ["entity_ref", "name_key"]
    best_matches = first_row_per_key(
        matches.join(inserts, ["entity_ref", "new_key"]),
        join_keys,
        ["distance", "new_name"],
    )
    return skew_join(soft_deletes, best_matches, join_keys).select(
        "entry_id", "entity_ref", col("name").alias("old_name"), "new_name", "distance"
    )
