"""Joins against a bucketed table that shuffle only the non-bucketed side.

The table is bucketed by one column, the slot, which is a hash of the row's key and salt. A regular key has one
salt value. A hot or null key has many, which spreads its rows across buckets and tasks. Spark uses bucketing only
when the bucket column is the sole equi-join key, so the keys themselves are compared with ``between``.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, struct, xxhash64

from vigilist.operators.joins import (
    SALT,
    LANE_SIZE,
    replicate_across_salts,
    add_salt,
    compute_hot_key_salts,
    require_unique_keys,
)

SLOT = "_key_slot"
SLOT_COLUMNS = {SALT: "bigint", SLOT: "bigint"}


def with_slots(rows: DataFrame, keys: Sequence[str], row_id: str) -> DataFrame:
    """Add the salt and slot columns used for bucketing. The input is read twice."""
    salted = add_salt(rows, keys, row_id, compute_hot_key_salts(rows, keys, LANE_SIZE))
    return salted.withColumn(SLOT, xxhash64(*keys, SALT))


def with_bucket_metadata(rows: DataFrame, buckets: int) -> DataFrame:
    """Record the source table's bucket count in the slot column's metadata."""
    return rows.withMetadata(SLOT, {"buckets": buckets})


def get_bucket_count(rows: DataFrame) -> int | None:
    return rows.schema[SLOT].metadata.get("buckets") if SLOT in rows.columns else None


def slot_columns(rows: DataFrame) -> list[str]:
    """Return the bucketing columns required to write to the same table, or an empty list if it is not bucketed."""
    return list(SLOT_COLUMNS) if get_bucket_count(rows) else []


def _join_on_slot(
    rows: DataFrame, lookup: DataFrame, columns: Sequence[str], how: str
) -> DataFrame:
    """Join on the slot and ``columns``, nesting the lookup row in the struct ``_other``."""
    lookup_row = col("_other")
    conditions = [
        col(name).between(lookup_row[name], lookup_row[name]) for name in columns
    ]
    nested = lookup.select(col(SLOT).alias("_other_slot"), struct("*").alias("_other"))
    # A broadcast join would lose the bucket partitioning and force a shuffle when the rows are written back.
    return rows.join(
        nested.hint("merge"),
        reduce(and_, conditions, col(SLOT) == col("_other_slot")),
        how,
    )


def bucketed_full_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join bucketed rows like ``full_join_to_unique``, deriving hot keys from stored salts instead of recounting."""
    n_salts = (F.max(SALT) + 1).alias("_lanes")
    hot_keys = (
        rows.filter(col(SALT) > 0).groupBy(struct(*keys).alias("_key")).agg(n_salts)
    )
    replicated = replicate_across_salts(lookup, keys, hot_keys).withColumn(
        SLOT, xxhash64(*keys, SALT)
    )
    validated = require_unique_keys(
        replicated.repartition(get_bucket_count(rows), SLOT), keys, [SLOT, *keys, SALT]
    )

    lookup_row = col("_other")
    joined = _join_on_slot(rows, validated, [*keys, SALT], "full").filter(
        isnotnull(SLOT) | isnull(lookup_row["_lanes"])
    )
    coalesced_keys = {
        name: coalesce(name, lookup_row[name]) for name in (*keys, *SLOT_COLUMNS)
    }
    return joined.withColumns(
        {name: lookup_row[name] for name in lookup.columns} | coalesced_keys
    ).drop("_other")


def bucketed_anti_join(rows: DataFrame, lookup: DataFrame, column: str) -> DataFrame:
    """Return the rows with no match in ``lookup`` on the slot and ``column``, preserving their bucketing."""
    excluded_keys = (
        lookup.select(SLOT, column).repartition(get_bucket_count(rows), SLOT).distinct()
    )
    return _join_on_slot(rows, excluded_keys, [column], "left_anti")
