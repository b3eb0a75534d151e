"""Skew-resistant equi-joins for data where one key holds a large share of the rows."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    raise_error,
    row_number,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from vigilist.functions.text import any_of
from vigilist.session import get_shuffle_partitions

KeyPairs = Sequence[tuple[str, str]]
Join = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]

SALT = "_lane"
LANE_SIZE = 20_000

_KEY_HASH = "_key_hash"

# Caps the broadcast list of salted keys. Any key past the cap has under 0.1% of the work and is joined unsalted.
_MAX_HOT_KEYS = 1000

# Enough salts per partition to balance a hot key; more would only increase replication of its smaller side.
_SALTS_PER_PARTITION = 32


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def repartition_for_fanout(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all shuffle partitions before a fan-out step, regardless of input size."""
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def skew_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join that stays eligible for Spark's skew join optimization.

    Adaptive query execution splits a skewed partition only when both inputs come directly from
    their own shuffle and no later step relies on the join's partitioning. Aggregating the lookup by
    the key just before the join, or grouping by the key afterwards, silently disables this. Joining on
    the keys *and* their hash gives the join its own partitioning, so the optimization always applies.
    Spark still broadcasts the lookup if it is small enough.
    """
    for key in keys:
        if (
            rows.schema[key].dataType.simpleString()
            != lookup.schema[key].dataType.simpleString()
        ):
            raise TypeError(
                f"join key {key} must have the same type on both sides, or its hashes differ"
            )
    key_hash = xxhash64(*keys)
    joined = rows.withColumn(_KEY_HASH, key_hash).join(
        lookup.withColumn(_KEY_HASH, key_hash), [_KEY_HASH, *keys], how
    )
    return joined.drop(_KEY_HASH)


def having_partner(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose keys exist in ``lookup`` (semi join). Multiple matches do not duplicate rows."""
    return skew_join(rows, lookup.select(*keys).distinct(), keys, "left_semi")


def lacking_partner(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose keys do not exist in ``lookup`` (anti join). Null keys never match."""
    return skew_join(rows, lookup.select(*keys).distinct(), keys, "left_anti")


def add_match_flag(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], flag_column: str
) -> DataFrame:
    """Add a boolean column indicating whether each row's keys exist in ``lookup``."""
    lookup_keys = lookup.select(*keys).distinct().withColumn(flag_column, lit(True))
    return skew_join(rows, lookup_keys, keys, "left").withColumn(
        flag_column, isnotnull(flag_column)
    )


def compute_hot_key_salts(
    rows: DataFrame, keys: Sequence[str], lane_size: int
) -> DataFrame:
    """Return the salt count (``_lanes``) for each ``_key`` with more than ``lane_size`` rows, including null keys."""
    return (
        rows.groupBy(*keys)
        .agg(ceil(count("*") / lane_size).alias("_lanes"))
        .filter(col("_lanes") > 1)
        .orderBy(desc("_lanes"), *keys)
        .limit(_MAX_HOT_KEYS)
        .select(struct(*keys).alias("_key"), "_lanes")
    )


def _with_salt_counts(
    rows: DataFrame, keys: Sequence[str], hot_keys: DataFrame
) -> DataFrame:
    return (
        rows.withColumn("_key", struct(*keys))
        .join(broadcast(hot_keys), "_key", "left")
        .drop("_key")
    )


def add_salt(
    rows: DataFrame, keys: Sequence[str], row_id: str, hot_keys: DataFrame
) -> DataFrame:
    salt = pmod(xxhash64(row_id), coalesce("_lanes", lit(1)))
    return _with_salt_counts(rows, keys, hot_keys).withColumn(SALT, salt).drop("_lanes")


def replicate_across_salts(
    rows: DataFrame, keys: Sequence[str], hot_keys: DataFrame
) -> DataFrame:
    """Replicate each row for every salt value it could match. ``_lanes`` is null unless its key is hot."""
    return (
        _with_salt_counts(rows, keys, hot_keys)
        .withColumn("_lanes", when(~any_of(map(isnull, keys)), col("_lanes")))
        .withColumn(SALT, explode(sequence(lit(0), coalesce("_lanes", lit(1)) - 1)))
    )


def require_unique_keys(
    rows: DataFrame, keys: Sequence[str], join_columns: Sequence[str]
) -> DataFrame:
    """Add a uniqueness check on ``join_columns`` that fails at execution time, reporting the duplicate key."""
    error_message = concat(
        lit("a key that must be unique occurs twice: "), to_json(struct(*keys))
    )
    numbered = rows.withColumn(
        "_holders", row_number().over(Window.partitionBy(*join_columns).orderBy(SALT))
    )
    return numbered.filter(
        when(col("_holders") > 1, raise_error(error_message)).otherwise(True)
    ).drop("_holders")


def full_join_to_unique(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    row_id: str,
    lane_size: int = LANE_SIZE,
) -> DataFrame:
    """Full outer join to a lookup with unique keys. Duplicate lookup keys fail at execution time.

    Spark cannot split skewed partitions in a full outer join, so keys that occur in ``rows`` more than
    ``lane_size`` times, including null keys, are salted by ``row_id``, and the matching lookup row is
    replicated for each salt value. The uniqueness check shares the join's shuffle and sort.
    """
    hot_keys = compute_hot_key_salts(rows, keys, lane_size)
    join_columns = [*keys, SALT]
    salted = add_salt(rows, keys, row_id, hot_keys).withColumn("_dealt", lit(True))
    replicated = require_unique_keys(
        replicate_across_salts(lookup, keys, hot_keys), keys, join_columns
    )
    # A hot key always has rows, so a replica whose salt value is unused must not count as unmatched.
    joined = salted.join(replicated, join_columns, "full").filter(
        col("_dealt") | isnull("_lanes")
    )
    return joined.drop(SALT, "_lanes", "_dealt")


def anti_join_on_any_key(
    left: DataFrame, right: DataFrame, key_pairs: KeyPairs
) -> DataFrame:
    """Return the left rows with no match on any of the (left column, right column) pairs."""
    for left_key, right_key in key_pairs:
        left = lacking_partner(
            left, right.select(col(right_key).alias(left_key)), [left_key]
        )
    return left


def fan_out_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], lane_size: int = 50_000
) -> DataFrame:
    """Perform a many-to-many inner join, salting high fan-out keys. Both inputs are read more than once.

    Spark detects skew from a join's input size, so it misses keys whose *output* is huge. Each key that
    produces more than ``lane_size`` pairs is salted on its larger side, and its smaller side is
    replicated for every salt value. The remaining keys use ``skew_join``.
    """
    spark, keys = left.sparkSession, list(keys)
    tagged_keys = left.select(*keys, lit(True).alias("_left")).union(
        right.select(*keys, lit(False))
    )
    n_left = count_if("_left").cast("double")
    n_right = count_if(~col("_left"))
    hot_keys = (
        tagged_keys.dropna()
        .groupBy(*keys)
        .agg(
            ceil(n_left * n_right / lane_size).alias("_lanes"),
            (n_left >= n_right).alias("_deals_left"),
        )
        .filter(col("_lanes") > 1)
        .orderBy(desc("_lanes"), *keys)
        .limit(_MAX_HOT_KEYS)
        .toArrow()
    )
    if not len(hot_keys):
        return skew_join(left, right, keys)
    hot_keys_df = broadcast(spark.createDataFrame(hot_keys))
    n_salts = least("_lanes", lit(_SALTS_PER_PARTITION * get_shuffle_partitions(spark)))

    def salt_side(df: DataFrame, is_larger_side: Column) -> DataFrame:
        row_salt = array(pmod(xxhash64(*df.columns), n_salts))
        all_salts = sequence(lit(0), n_salts - 1)
        salts = when(is_larger_side, row_salt).otherwise(all_salts)
        # An explicit partition count stops Spark from coalescing the shuffle into fewer tasks.
        return repartition_for_fanout(
            df.join(hot_keys_df, keys).select(
                *df.columns, explode(salts).alias("_lane")
            ),
            *keys,
            "_lane",
        )

    salted = salt_side(left, col("_deals_left")).join(
        salt_side(right, ~col("_deals_left")), [*keys, "_lane"]
    )
    unsalted = skew_join(
        left.join(hot_keys_df, keys, "left_anti"),
        right.join(hot_keys_df, keys, "left_anti"),
        keys,
    )
    return unsalted.unionByName(salted.drop("_lane"))


def join_on_any_key(
    left: DataFrame,
    right: DataFrame,
    key_pairs: KeyPairs,
    keep_unmatched: bool = False,
    join: Join = fan_out_join,
    unique_key: str | None = None,
) -> DataFrame:
    """Join rows that match on at least one (left column, right column) pair.

    An OR in the join condition would force a nested loop join. Instead, each key gets its own
    equi-``join``, which excludes pairs matched by an earlier key. A pair that matches on several keys
    is therefore returned once, while duplicate input rows are preserved. Column names must differ
    between the two sides. If one side is small, pass ``skew_join`` to avoid counting the keys. The left
    side's ``unique_key`` cannot cause fan-out, so it is never counted.
    """
    results = []
    already_matched = lit(False)
    for left_key, right_key in key_pairs:
        sides = left.withColumn("_link", col(left_key)), right.withColumn(
            "_link", col(right_key)
        )
        joined = (skew_join if left_key == unique_key else join)(*sides, ["_link"])
        results.append(joined.filter(~already_matched).drop("_link"))
        already_matched = already_matched | coalesce(
            col(left_key) == col(right_key), lit(False)
        )
    if keep_unmatched:
        results.append(anti_join_on_any_key(left, right, key_pairs))
    return union_all(results)
