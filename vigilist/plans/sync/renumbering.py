"""Resolve duplicate entry ids in a list.

An ownership sync can insert an entry that reuses the id of an existing entry with a padded reference.
Repairs, reconciliations and downstream systems all require unique ids.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from vigilist.operators.grouping import find_duplicate_keys
from vigilist.operators.joins import skew_join, union_all
from vigilist.operators.merge import UPDATED
from vigilist.operators.sequences import highest_id, number_rows
from vigilist.plans.sync.merging import ListUpdate, RunStamp
from vigilist.sources.list_store import ListStore
from vigilist.sources.schemas import schema_to_ddl
from vigilist.sources.scratch import pin, scratch_scope

ID_MAP_SCHEMA = {
    **dict.fromkeys(("old_id", "new_id"), "bigint"),
    **{
        "name": "string",
        "entity_ref": "string",
        "group_id": "bigint",
        "version": "string",
        "del_flag": "string",
    },
    "keeper_ref": "string",
}
_RENUMBER_SORT_COLUMNS = ("entry_id", "created_at_utc", "entity_ref")


def renumber(entries: DataFrame, stamp: RunStamp) -> tuple[ListUpdate, DataFrame]:
    """Reassign duplicate ids and return the list update (entries and audit rows) and the old-to-new id mapping.

    Among entries with the same id, regardless of group or state, the first by creation time and then reference
    (nulls first) keeps it. The rest get new ids after the list's maximum and are logged with their previous values.
    """
    duplicate_ids = pin(find_duplicate_keys(entries, ["entry_id"]).select("entry_id"))
    sort_columns = [
        *_RENUMBER_SORT_COLUMNS,
        *(column for column in entries.columns if column not in _RENUMBER_SORT_COLUMNS),
    ]
    duplicates = number_rows(
        skew_join(entries, duplicate_ids, ["entry_id"], "left_semi"),
        "place",
        0,
        sort_columns,
    )
    first_entry = F.min(struct("place", "entity_ref")).alias("keeper")
    with_first_entry = skew_join(
        duplicates, duplicates.groupBy("entry_id").agg(first_entry), ["entry_id"]
    )

    keeps_id = col("place") == col("keeper.place")
    renumbered = number_rows(
        with_first_entry.filter(~keeps_id),
        "new_id",
        highest_id(entries, "entry_id"),
        ["place"],
    )
    non_duplicates = skew_join(entries, duplicate_ids, ["entry_id"], "left_anti")
    all_entries = union_all(
        [
            non_duplicates,
            with_first_entry.filter(keeps_id),
            renumbered.withColumn("entry_id", col("new_id")),
        ]
    )
    audit_log = renumbered.withColumns(
        {"action_code": lit(UPDATED), **stamp.of_audit_row()}
    )
    id_map = renumbered.withColumns(
        {"old_id": col("entry_id"), "keeper_ref": col("keeper.entity_ref")}
    )
    return ListUpdate(all_entries.select(*entries.columns), audit_log), id_map.select(
        *ID_MAP_SCHEMA
    )


def renumber_list(store: ListStore, stamp: RunStamp) -> DataFrame:
    """Renumber a stored list in one audited, idempotent run and return the run's stored id mapping."""
    run_id = f"renumber-{stamp.at_utc.isoformat()}"
    if not store.has_run(run_id):
        run = store.begin(run_id, stamp.at_utc)
        with scratch_scope(store.spark):
            update, id_map = renumber(store.entries(), stamp)
            store.write_log(run, update.log)
            store.write_entries(run, update.entries)
            id_map.write.parquet(store.id_map_path(run))
        store.commit(run)
    return store.spark.read.schema(schema_to_ddl(ID_MAP_SCHEMA)).parquet(
        store.id_map_path(store.run(run_id))
    )
