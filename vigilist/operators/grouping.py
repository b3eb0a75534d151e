"""Grouped aggregations. Each operator reduces groups map-side before the shuffle, regardless of group size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    min_by,
    repeat,
    sequence,
    sort_array,
    struct,
    substr,
    when,
)

from vigilist.functions.text import ColumnOrName, trimmed_length
from vigilist.operators.joins import skew_join, repartition_for_fanout, union_all
from vigilist.operators.sequences import running_total

# The chunks of one concatenated string are distributed across tasks in batches of this size.
_PIECES_PER_BATCH = 4096


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row for each key in ascending order. Nulls are not filled from later rows."""
    values = struct(*[column for column in df.columns if column not in keys])
    return (
        df.groupBy(*keys)
        .agg(min_by(values, struct(*order_by)).alias("_first"))
        .select(*keys, "_first.*")
    )


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the top ``n`` rows per key, ranked from 1 in ``place``. Each task shuffles only its local top rows."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def mode_per_key(
    df: DataFrame, keys: Sequence[str], value: str, weight: Column | None = None
) -> DataFrame:
    """Return the most frequent non-null value per key and its ``frequency``. Ties go to the smallest value."""
    frequency = count("*") if weight is None else F.sum(weight)
    value_counts = (
        df.filter(isnotnull(value))
        .groupBy(*keys, value)
        .agg(frequency.alias("frequency"))
    )
    return first_row_per_key(value_counts, keys, [-col("frequency"), value])


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[ColumnOrName], *aggregates: Column
) -> DataFrame:
    """Return the keys that occur in more than one row, with ``row_count`` and any additional aggregates."""
    return (
        df.groupBy(*keys)
        .agg(count("*").alias("row_count"), *aggregates)
        .filter(col("row_count") > 1)
    )


def count_co_occurrences(
    df: DataFrame, items: str, weight: str, tile_size: int = 100
) -> DataFrame:
    """For each item pair ``a`` < ``b``, sum the weights of the sorted sets that contain both, as ``together``.

    Each set's pairs are split into tiles of at most ``tile_size`` by ``tile_size`` and distributed across tasks.
    Each task aggregates pairs as it generates them, so only partial sums are shuffled.
    """
    size = F.size(items)
    start_a = col("_first")
    start_b = col("_second")
    tiles = (
        df.filter(size > 1)
        .withColumn("_first", explode(sequence(lit(1), size, lit(tile_size))))
        .withColumn("_second", explode(sequence(start_a, size, lit(tile_size))))
        .select(
            F.slice(items, start_a, tile_size).alias("a"),
            F.slice(items, start_b, tile_size).alias("b"),
            weight,
        )
    )
    return (
        repartition_for_fanout(tiles, "a", "b")
        .withColumn("a", explode("a"))
        .withColumn("b", explode("b"))
        .filter(col("a") < col("b"))
        .groupBy("a", "b")
        .agg(F.sum(weight).alias("together"))
    )


def explode_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return a generator column that emits one row per true condition, containing that condition's label."""
    return explode(
        array_remove(
            array(*[when(c, label).otherwise("") for label, c in conditions.items()]),
            "",
        )
    )


def string_rollup(
    df: DataFrame, key: str, value: str, width: int, separator: str = ";"
) -> DataFrame:
    """Concatenate the sorted non-null values of each non-null key and split the result into chunks of ``width``.

    Returns the key, the 1-based ``piece_no``, the chunk as ``piece`` and the total ``text_length``. An empty string
    yields one empty chunk, and a key with only nulls yields one null chunk. The full string is never materialized,
    so it can be any length: a running total gives each value's offset, and the value is split across the chunks
    it overlaps.
    """
    if not separator or width < 1:
        raise ValueError(
            "the separator must not be empty and the width must be positive"
        )
    df = df.filter(isnotnull(key))
    lengths = df.groupBy(key).agg(
        (F.sum(length(value) + len(separator)) - len(separator)).alias("text_length")
    )

    # Prefix every value with the separator, then shift the offsets to skip the leading one.
    entry = concat(lit(separator), value)
    runs = (
        df.filter(isnotnull(value))
        .groupBy(key, value)
        .agg((count("*") * length(entry)).alias("_size"))
    )
    end = col("_total") - len(separator)
    start = end - col("_size")

    def clamped_div(dividend: Column, divisor: int) -> Column:
        return call_function("div", greatest(dividend, lit(0)), lit(divisor))

    first = clamped_div(start, width)
    last = clamped_div(end - 1, width)
    offset = col("_batch") * _PIECES_PER_BATCH
    batch_ids = sequence(
        clamped_div(first, _PIECES_PER_BATCH), clamped_div(last, _PIECES_PER_BATCH)
    )
    chunk_ids = sequence(
        greatest(first, offset), least(last, offset + _PIECES_PER_BATCH - 1)
    )
    low = greatest(start, col("_piece") * width)
    high = least(end, (col("_piece") + 1) * width)
    repeated = repeat(entry, (ceil(width / length(entry)) + 1).cast("int"))
    part = substr(
        repeated,
        ((low - start) % length(entry) + 1).cast("int"),
        (high - low).cast("int"),
    )

    batched_runs = running_total(runs, key, [value], "_size", "_total").withColumn(
        "_batch", explode(batch_ids)
    )
    chunks = (
        repartition_for_fanout(batched_runs, key, "_batch")
        .withColumn("_piece", explode(chunk_ids))
        .groupBy(key, "_batch", "_piece")
        .agg(
            array_join(
                sort_array(collect_list(struct(low, part.alias("part"))))["part"], ""
            ).alias("piece")
        )
    )
    return union_all(
        [skew_join(chunks, lengths, [key]), lengths.filter(isnull("text_length"))]
    ).select(
        key,
        (coalesce("_piece", lit(0)) + 1).cast("int").alias("piece_no"),
        "piece",
        "text_length",
    )


def bounded_string_rollup(
    df: DataFrame, key: str, value: str, limit: int, separator: str = ";"
) -> DataFrame:
    """Concatenate values like ``string_rollup``, but into a single string for a column with a length limit.

    Returns the key, ``value_count``, ``full_length`` (the total length excluding trailing spaces)
    and ``text``, which is null if there are no values or ``full_length`` reaches the limit. The
    length is aggregated first, so at most ``limit`` values are ever collected per key.
    """
    if not separator or separator.endswith(" "):
        raise ValueError("the separator must end in a character other than a space")
    last_value = F.max(value)
    trailing_spaces = length(last_value) - trimmed_length(last_value)
    separator_chars = (count(value) - 1) * len(separator)
    key_stats = df.groupBy(key).agg(
        count(value).alias("value_count"),
        (F.sum(length(value)) + separator_chars - trailing_spaces).alias("full_length"),
    )
    return (
        skew_join(df.select(key, value), key_stats, [key])
        .withColumn("_piece", when(col("full_length") < limit, col(value)))
        .groupBy(key, "value_count", "full_length")
        .agg(sort_array(collect_list("_piece")).alias("_pieces"))
        .withColumn(
            "text", when(col("full_length") < limit, array_join("_pieces", separator))
        )
        .drop("_pieces")
    )
