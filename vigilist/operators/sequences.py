"""Row numbering, running totals and gap detection without shuffling a whole group into one partition."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    from_json,
    get,
    inline,
    isnotnull,
    isnull,
    lead,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from vigilist.functions.text import ColumnOrName, as_column
from vigilist.operators.joins import skew_join, union_all
from vigilist.sources.scratch import pin

_SLICE = "_slice"
_SLOT = "_slot"

# These bit shifts group ids into three levels of blocks, so no window holds more than 2**22 rows.
_BLOCK_SHIFTS = (20, 42, None)


def highest_id(rows: DataFrame, id_column: str) -> int:
    """Return the maximum id, or 0 if there are no rows."""
    return rows.agg(F.max(id_column)).first()[0] or 0


def number_rows(
    rows: DataFrame, id_column: str, last_id: int, order: Sequence[ColumnOrName]
) -> DataFrame:
    """Assign the consecutive ids ``last_id + 1``, ``last_id + 2``, ... in the given order.

    Rows are sorted into range partitions and numbered locally. Only one summary row per partition is
    collected to compute offsets. The numbering is materialized, so ids are stable across reads.
    """
    index_columns = {_SLICE: spark_partition_id(), _SLOT: monotonically_increasing_id()}
    indexed = pin(rows.orderBy(*order).withColumns(index_columns))
    partition_stats = sorted(
        indexed.groupBy(_SLICE).agg(F.min(_SLOT), count("*")).collect()
    )

    offsets = [0] * (partition_stats[-1][_SLICE] + 1 if partition_stats else 0)
    next_id = last_id + 1
    for partition_id, first_index, row_count in partition_stats:
        offsets[partition_id] = next_id - first_index
        next_id += row_count
    offset = get(from_json(lit(json.dumps(offsets)), "array<bigint>"), col(_SLICE))
    return indexed.withColumn(id_column, col(_SLOT) + offset).drop(*index_columns)


def assign_ids(
    rows: DataFrame, id_column: str, last_id: int, order: Sequence[ColumnOrName]
) -> DataFrame:
    """Fill null ids with consecutive values starting at ``last_id + 1``, preserving existing ids."""
    rows, needs_id = pin(rows), isnull(id_column)
    return rows.filter(~needs_id).unionByName(
        number_rows(rows.filter(needs_id), id_column, last_id, order)
    )


def with_successors(
    rows: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Add the 1-based rank (``place``) and next value (``successor``) among each non-null key's distinct values.

    Rows are numbered globally and self-joined on the next row number, so a key's rows never
    have to fit in a single partition.
    """
    numbered = number_rows(rows, "_number", 0, [*keys, value_column])
    row_number = col("_number")
    group_starts = numbered.groupBy(*keys).agg(F.min(row_number).alias("_first"))
    successors = numbered.select(
        *keys, (row_number - 1).alias("_number"), col(value_column).alias("successor")
    )
    joined = skew_join(numbered, group_starts, keys).join(
        successors, [*keys, "_number"], "left"
    )
    return joined.select(
        *rows.columns,
        (row_number - col("_first") + 1).cast("int").alias("place"),
        "successor"
    )


def running_total(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    value: ColumnOrName,
    total_column: str,
) -> DataFrame:
    """Add the cumulative sum of ``value`` per non-null key, up to and including the current row.

    Rows are range-partitioned evenly, so a hot key spans many partitions. Each partition computes a
    local running total, then adds the key's total from preceding partitions.
    """
    range_partitioned = rows.withColumn("_value", as_column(value)).repartitionByRange(
        key, *order
    )
    materialized = pin(range_partitioned.withColumn(_SLICE, spark_partition_id()))

    preceding_window = (
        Window.partitionBy(key)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        materialized.groupBy(key, _SLICE)
        .agg(F.sum("_value").alias("_value"))
        .select(key, _SLICE, F.sum("_value").over(preceding_window).alias("_carried"))
        .filter(isnotnull("_carried"))
    )
    local_window = (
        Window.partitionBy(key, _SLICE)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # Only a partition's first key can start in an earlier partition, so ``offsets`` has at most one row per partition.
    return (
        materialized.withColumn(total_column, F.sum("_value").over(local_window))
        .join(broadcast(offsets), [key, _SLICE], "left")
        .withColumn(total_column, col(total_column) + coalesce("_carried", lit(0)))
        .drop(_SLICE, "_value", "_carried")
    )


def count_covering_periods(
    points: DataFrame, periods: DataFrame, key: str, time_column: str, count_column: str
) -> DataFrame:
    """Add to each point the number of periods with the same key where ``starts <= time_column < ends``.

    A null ``starts`` or ``ends`` is unbounded; points must have a non-null key and time. A sweep line
    over the period starts, period ends and points in time order avoids a range join.
    """
    is_empty = coalesce(col("ends") <= col("starts"), lit(False))
    start_event = struct(col("starts").alias(time_column), lit(1).alias("_step"))
    end_event = struct(
        col("ends").alias(time_column), when(isnotnull("ends"), -1).alias("_step")
    )
    deltas = (
        periods.filter(isnotnull(key) & ~is_empty)
        .select(key, inline(array(start_event, end_event)))
        .filter(isnotnull("_step"))
        .groupBy(key, time_column)
        .agg(F.sum("_step").alias("_step"), lit(False).alias("_is_point"))
    )
    events = union_all(
        [points.withColumns({"_step": lit(0), "_is_point": lit(True)}), deltas]
    )
    tie_breakers = [
        column for column in points.columns if column not in (key, time_column)
    ]
    running_counts = running_total(
        events, key, [time_column, "_is_point", *tie_breakers], "_step", count_column
    )
    return running_counts.filter("_is_point").select(*points.columns, count_column)


def find_id_gaps(rows: DataFrame, key: str, id_column: str) -> DataFrame:
    """Return the ranges of missing ids, ``gap_start`` to ``gap_end``, between each key's minimum and maximum id.

    Gaps are first found within blocks of adjacent ids. Each block is then collapsed into a single
    range within a coarser block, until one block covers the whole key.
    """
    id_ranges = (
        rows.select(key, col(id_column).alias("low"))
        .distinct()
        .withColumn("high", col("low"))
    )
    gaps = []
    for shift in _BLOCK_SHIFTS:
        block_keys = [key] if shift is None else [key, shiftright("low", shift)]
        with_next = id_ranges.withColumn(
            "next_low", lead("low").over(Window.partitionBy(*block_keys).orderBy("low"))
        )
        gaps.append(
            with_next.filter(col("next_low") - 1 > col("high")).select(
                key,
                (col("high") + 1).alias("gap_start"),
                (col("next_low") - 1).alias("gap_end"),
            )
        )
        id_ranges = id_ranges.groupBy(*block_keys).agg(
            F.min("low").alias("low"), F.max("high").alias("high")
        )
    return union_all(gaps)
