"""Merge a full snapshot into a table with soft deletes, and capture the changes.

Both sides have the key columns and ``version``; the target also has ``del_flag``.

======================  ================  ==========  ===========  ====
target row              in the snapshot   versions    action       code
======================  ================  ==========  ===========  ====
none                    yes                           insert       01
flagged 'Y'             yes               any         reactivate   01
any other flag          yes               differ      update       02
flagged 'N'             no                            soft_delete  03
======================  ================  ==========  ===========  ====

No other case counts as a change, even if other columns differ. Null keys never match, null versions
never count as different, and target rows with duplicate keys are evaluated independently. The snapshot
must be complete: rows missing from it are soft-deleted. A bucketed target is merged without shuffling it.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from vigilist.functions.flags import is_active, is_deleted
from vigilist.functions.text import ColumnOrName, normalize_text
from vigilist.operators.joins import full_join_to_unique, skew_join, union_all
from vigilist.operators.sequences import number_rows
from vigilist.operators.slots import (
    SLOT,
    get_bucket_count,
    bucketed_full_join,
    bucketed_anti_join,
    slot_columns,
)
from vigilist.sources.scratch import pin

INSERT = "insert"
UPDATE = "update"
REACTIVATE = "reactivate"
SOFT_DELETE = "soft_delete"

# Action codes used in the audit logs.
ADDED, UPDATED, REMOVED = "01", "02", "03"

Assignments = Mapping[str, Column]


def incoming(column: str) -> Column:
    """Return a column of the snapshot row matched to a target row."""
    return col(f"incoming.{column}")


def is_refresh() -> Column:
    """Check whether the action overwrites an existing row with the snapshot's values."""
    return col("action").isin(UPDATE, REACTIVATE)


def action_code() -> Column:
    action = col("action")
    return (
        when(action.isin(INSERT, REACTIVATE), ADDED)
        .when(action == UPDATE, UPDATED)
        .when(action == SOFT_DELETE, REMOVED)
    )


def action_for_target_row(in_snapshot: Column, snapshot_version: Column) -> Column:
    """Return the merge action for an existing row, or null if it is unchanged."""
    return (
        when(in_snapshot & is_deleted(), REACTIVATE)
        .when(
            in_snapshot
            & (normalize_text("version") != normalize_text(snapshot_version)),
            UPDATE,
        )
        .when(~in_snapshot & is_active(), SOFT_DELETE)
    )


def reconcile(
    snapshot: DataFrame, target: DataFrame, keys: Sequence[str], id_column: str
) -> DataFrame:
    """Full outer join the target to the snapshot and add each row's merge ``action``.

    The snapshot row is attached as the struct ``incoming``. Duplicate snapshot keys fail at
    execution time, since they could apply conflicting changes to the same target row.
    """
    value_columns = [column for column in snapshot.columns if column not in keys]
    source = snapshot.select(*keys, struct(*value_columns).alias("incoming"))
    sides = target.withColumn("_in_target", lit(True)), source
    joined = (
        bucketed_full_join(*sides, keys)
        if get_bucket_count(target)
        else full_join_to_unique(*sides, keys, id_column)
    )
    target_action = action_for_target_row(isnotnull("incoming"), incoming("version"))
    return joined.withColumn(
        "action", when(col("_in_target"), target_action).otherwise(INSERT)
    ).drop("_in_target")


@dataclass(frozen=True)
class MergeRules:
    """Merge keys and column assignments for a table type. Assignments may reference ``incoming`` and the keys.

    Columns omitted from ``on_insert`` are null; columns omitted from the other assignments keep their values.
    """

    keys: Sequence[str]
    id_column: str
    on_insert: Assignments
    on_refresh: Assignments
    on_soft_delete: Assignments


@dataclass(frozen=True)
class NewIds:
    """Settings for assigning consecutive ids to inserts, starting at ``after + 1`` and sorted by ``order``."""

    after: int
    order: Sequence[ColumnOrName]


@dataclass(frozen=True)
class MergeResult:
    """The result of a merge. Changes are materialized to keep the next state and the change log consistent.

    ``changed`` holds the pre-merge values of changed target rows and the final values of inserts, each
    with its ``action``. The ``unchanged`` rows are read directly from the target.
    """

    changed: DataFrame
    unchanged: DataFrame
    rules: MergeRules

    def next_state(self) -> DataFrame:
        """Return all rows after the merge, each with its ``action``."""
        is_refreshed = is_refresh()
        is_soft_deleted = col("action") == SOFT_DELETE
        updates = {
            name: when(is_refreshed, expr).otherwise(col(name))
            for name, expr in self.rules.on_refresh.items()
        }
        for name, expr in self.rules.on_soft_delete.items():
            updates[name] = when(is_soft_deleted, expr).otherwise(
                updates.get(name, col(name))
            )
        changed = self.changed.withColumns(updates).drop("incoming")
        n_buckets = get_bucket_count(self.unchanged)
        return union_all(
            [
                changed.repartition(n_buckets, SLOT) if n_buckets else changed,
                self.unchanged,
            ]
        )

    def change_log(self) -> DataFrame:
        """Return one row per change with its ``action_code``: new values for inserts, old values otherwise."""
        return self.changed.withColumn("action_code", action_code()).drop("incoming")


def _get_unchanged_rows(
    target: DataFrame, changed: DataFrame, rules: MergeRules
) -> DataFrame:
    """Return target rows not in ``changed``. Ids may repeat, so all columns that determine the action are compared."""
    state_columns = [*rules.keys, "version", "del_flag"]
    join_keys = {
        "_id": coalesce(rules.id_column, lit(0)),
        "_state": xxhash64(*state_columns, *map(isnull, state_columns)),
    }
    if get_bucket_count(target):
        return bucketed_anti_join(
            target.withColumns(join_keys), changed.withColumns(join_keys), "_state"
        ).select(*target.columns)
    unchanged = skew_join(
        target.withColumns(join_keys),
        changed.withColumns(join_keys).select(*join_keys),
        list(join_keys),
        "left_anti",
    )
    return unchanged.select(*target.columns)


def snapshot_merge(
    snapshot: DataFrame,
    target: DataFrame,
    rules: MergeRules,
    new_ids: NewIds | None = None,
) -> MergeResult:
    """Merge a snapshot into the target, which must not change concurrently. Duplicate snapshot keys raise an error.

    Without ``new_ids``, ``rules.on_insert`` must supply the id of each insert.
    """
    is_insert = col("action") == INSERT
    actions = pin(
        reconcile(snapshot, target, rules.keys, rules.id_column).filter(
            isnotnull("action")
        )
    )
    key_columns = *rules.keys, *slot_columns(target)
    existing = actions.filter(~is_insert)
    inserts = actions.filter(is_insert).select(*key_columns, "action", "incoming")
    if new_ids:
        inserts = number_rows(inserts, rules.id_column, new_ids.after, new_ids.order)
    changed = union_all([existing, inserts.withColumns(dict(rules.on_insert))])
    return MergeResult(changed, _get_unchanged_rows(target, existing, rules), rules)
