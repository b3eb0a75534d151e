"""DataFrame utilities shared by the operators."""

import re
import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from itertools import accumulate
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    lit,
    log2,
    octet_length,
    regexp_extract_all,
    sha2,
    struct,
    substring,
    transform,
    unhex,
    xxhash64,
)

from vigilist.operators.joins import skew_join
from vigilist.sources.scratch import pin

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

Built = TypeVar("Built")

_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "6m",
}
_materialize_lock = threading.Lock()
_materialize_thread_counts: Counter[SparkSession] = Counter()
_saved_conf: dict[SparkSession, dict[str, str]] = {}


def split_words(text: Column | str) -> Column:
    """Split text into an array of words. Null text yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise recompute it per inner array element."""
    return transform(array(value), func)[0]


def fingerprint(text: Column | str) -> Column:
    """Return a 128-bit hash that identifies a text within a corpus, or null for null text."""
    return unhex(substring(sha2(text, 256), 1, 32))


def document_key() -> dict[str, Column]:
    """Return a non-null composite key that identifies and orders documents, even with null or duplicate IDs.

    Null IDs sort last, and documents that share an ID are distinguished by their text hash.
    """
    return {
        "doc_rank": coalesce(col("doc_id").cast("bigint"), lit(2**63 - 1)),
        "text_tag": xxhash64("text"),
    }


def alias_key_columns(key: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in key.items()]


def pack_rows(rows: DataFrame, key: Mapping[str, Column]) -> DataFrame:
    """Select the key columns and pack the input columns into a ``row`` struct to avoid name collisions."""
    return rows.select(*alias_key_columns(key), struct("*").alias("row"))


def unpack_rows(rows: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Restore the columns packed by ``pack_rows`` and add ``results``, replacing columns of the same name."""
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in rows.schema["row"].dataType.names
    }
    return rows.select(
        *(
            columns | {name: column.alias(name) for name, column in results.items()}
        ).values()
    )


def annotate(
    rows: DataFrame,
    key: Mapping[str, Column],
    lookup: DataFrame,
    results: Mapping[str, Column],
) -> DataFrame:
    """Left join ``lookup`` (at most one row per key) and add ``results``, computed from its columns and ``row``."""
    return unpack_rows(
        skew_join(pack_rows(rows, key), lookup, list(key), "left"), results
    )


def group_count(docs: DataFrame, group_bytes: int) -> int:
    """Return how many groups to split the documents into so each covers at most ``group_bytes`` of text."""
    total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    return max(
        -(-total_bytes // group_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )


def group_by_sized_partitions(
    rows: DataFrame, key: str, num_groups: int, group_bytes: int
) -> GroupedData:
    """Group by a key with about ``num_groups`` distinct values, sizing partitions to fit ``maxPartitionBytes``."""
    spark = rows.sparkSession
    amount, unit = re.match(
        r"(\d+)([kmgt]?)", spark.conf.get("spark.sql.files.maxPartitionBytes").lower()
    ).groups()
    groups_per_task = max(
        int(amount) * 1024 ** ["", *"kmgt"].index(unit) // group_bytes, 1
    )
    return rows.repartition(
        max(num_groups // groups_per_task, spark.sparkContext.defaultParallelism), key
    ).groupBy(key)


def collect_top_rows(
    rows: DataFrame, weight_col: str, limit: int
) -> tuple[pa.Table, bool]:
    """Return up to ``limit`` materialized rows with the highest positive weights, and whether all rows fit.

    Tied rows are included or excluded together. The cutoff comes from a histogram, which avoids sorting the rows.
    """
    bucket = floor(8 * log2(weight_col))
    histogram = sorted(rows.groupBy(bucket).count().collect(), reverse=True)
    buckets_within_limit = sum(
        total <= limit for total in accumulate(count for _, count in histogram)
    )
    if buckets_within_limit == len(histogram):
        return rows.toArrow(), True
    return rows.filter(bucket > histogram[buckets_within_limit][0]).toArrow(), False


def broadcast_with_task_init(
    spark: SparkSession, factory: Callable[..., Built], *tables: object
) -> Callable[[], Built]:
    """Broadcast bounded-size tables and return a getter that lazily calls ``factory(*tables)`` once per task."""
    broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(tables))
    cache = []

    def get_or_create() -> Built:
        if not cache:
            cache.append(factory(*cloudpickle.loads(broadcast.value)))
        return cache[0]

    return get_or_create


@contextmanager
def _materialize_context(spark: SparkSession) -> Iterator[None]:
    """Apply the materialization config to a session and restore the previous values when the last thread exits."""

    def swap_conf(settings: Mapping[str, str]) -> dict[str, str]:
        previous = {name: spark.conf.get(name) for name in settings}
        for name, value in settings.items():
            spark.conf.set(name, value)
        return previous

    with _materialize_lock:
        if not _materialize_thread_counts[spark]:
            _saved_conf[spark] = swap_conf(_MATERIALIZE_CONF)
        _materialize_thread_counts[spark] += 1
    try:
        yield
    finally:
        with _materialize_lock:
            _materialize_thread_counts[spark] -= 1
            if not _materialize_thread_counts[spark]:
                del _materialize_thread_counts[spark]
                swap_conf(_saved_conf.pop(spark))


def settle(rows: DataFrame) -> DataFrame:
    """Materialize the rows with ``pin`` and delete upstream shuffle files without waiting for garbage collection.

    Python workers receive small Arrow batches while this runs, since several copies of each are in memory at once.
    """
    with _materialize_context(rows.sparkSession):
        return pin(rows)
