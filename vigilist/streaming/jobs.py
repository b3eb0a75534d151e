"""The Parquet streaming source and the job types that write a stream to storage."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from vigilist.session import using_shuffle_partitions
from vigilist.sources.files import Folder
from vigilist.sources.schemas import SCHEMAS, Schema, schema_to_ddl
from vigilist.sources.scratch import scratch_scope
from vigilist.sources.upsert_table import UpsertTable

# Compaction fan-in: this many history folders with the same batch count are copied into one.
_FOLDERS_PER_MERGE = 16


def read_parquet_stream(
    spark: SparkSession, input_dir: str, table: str, batch_bytes: int = 16 * 2**30
) -> DataFrame:
    """Stream the Parquet files under ``input_dir`` recursively, using the table's declared schema.

    A backlog is processed in batches of ``batch_bytes``, which also bounds the data a hot key can send to one task.
    """
    reader = spark.readStream.schema(schema_to_ddl(SCHEMAS[table]))
    return reader.options(
        recursiveFileLookup=True, maxBytesPerTrigger=batch_bytes
    ).parquet(input_dir)


@dataclass(frozen=True)
class StreamJob(ABC):
    """Base class for jobs that write a stream of ``rows``, with the output table and checkpoint in ``folder``."""

    rows: DataFrame
    folder: str

    def start(
        self, every: str | None = None, partitions: int | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as '1 minute', or process the available data and stop.

        ``partitions`` overrides the session's shuffle partition count for this job. The state store fixes
        that count permanently, and each partition adds overhead to every batch even when empty.
        """
        writer = self._writer().option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        with using_shuffle_partitions(self.rows.sparkSession, partitions):
            return writer.start()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    @abstractmethod
    def _writer(self) -> DataStreamWriter: ...


@dataclass(frozen=True)
class AppendJob(StreamJob):
    """Appends the stream to a Parquet table with exactly-once semantics."""

    partition_by: Sequence[str] = ()

    def result(self) -> DataFrame:
        output_df = self.rows.sparkSession.read.schema(self.rows.schema).parquet(
            f"{self.folder}/table"
        )
        return output_df.select(*self.rows.columns)

    def _writer(self) -> DataStreamWriter:
        writer = self.rows.writeStream.format("parquet").option(
            "path", f"{self.folder}/table"
        )
        return writer.partitionBy(*self.partition_by)


def _get_batch_ranges(num_batches: int) -> list[range]:
    """Return the batch id range of each history folder. Their number grows logarithmically with ``num_batches``."""
    if not num_batches:
        return []
    size = 1
    while num_batches % (size * _FOLDERS_PER_MERGE) == 0:
        size *= _FOLDERS_PER_MERGE
    return [
        *_get_batch_ranges(num_batches - size),
        range(num_batches - size, num_batches),
    ]


@dataclass(frozen=True)
class HistoryJob(StreamJob):
    """Processes each batch against the full stream history, kept in Parquet, and appends the output exactly once.

    ``added_rows`` maps a batch and all earlier rows to output rows with ``schema``. The history uses no
    memory between batches. Completed folders are committed by rename, so directory renames must be atomic.
    """

    schema: StructType
    added_rows: Callable[[DataFrame, DataFrame], DataFrame]

    def result(self) -> DataFrame:
        return (
            self.rows.sparkSession.read.schema(self.schema)
            .parquet(f"{self.folder}/table")
            .drop("batch")
        )

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        folder = Folder(spark, self.folder)

        def write_if_absent(name: str, build_df: Callable[[], DataFrame]) -> str:
            if not folder.has(name):
                staging_name = f"_draft-{uuid.uuid4().hex}"
                build_df().write.parquet(f"{folder.path}/{staging_name}")
                folder.rename(staging_name, name)
            return f"{folder.path}/{name}"

        def materialize_history(id_ranges: Sequence[range]) -> DataFrame:
            paths = [
                write_if_absent(
                    f"history/{ids[0]}-{ids[-1]}", partial(build_range_df, ids)
                )
                for ids in id_ranges
            ]
            return spark.read.schema(batch_df.schema).parquet(*paths)

        def build_range_df(ids: range) -> DataFrame:
            if batch_id in ids:
                return batch_df
            if len(ids) == 1:
                raise FileNotFoundError(
                    f"batch {ids[0]} is missing from the history in {folder.path}"
                )
            size = len(ids) // _FOLDERS_PER_MERGE
            return materialize_history(
                [range(start, start + size) for start in ids[::size]]
            )

        current_df = materialize_history([range(batch_id, batch_id + 1)])
        history_df = (
            materialize_history(_get_batch_ranges(batch_id))
            if batch_id
            else current_df.limit(0)
        )
        write_if_absent(
            f"table/batch={batch_id}", lambda: self.added_rows(current_df, history_df)
        )

    def _writer(self) -> DataStreamWriter:
        Folder(self.rows.sparkSession, self.folder).make_subfolder("table")
        return self.rows.writeStream.foreachBatch(self.store_batch)


@dataclass(frozen=True)
class UpsertJob(StreamJob):
    """Upserts each micro-batch into an ``UpsertTable``.

    ``changed_rows`` maps a batch and the target table to the rows to upsert; if omitted, the batch
    is upserted unchanged. A new table is seeded with the ``initial`` rows.
    """

    schema: Schema
    keys: Sequence[str]
    changed_rows: Callable[[DataFrame, UpsertTable], DataFrame] | None = None
    initial: DataFrame | None = None
    id_column: str | None = None

    def result(self) -> DataFrame:
        return self._table(self.rows.sparkSession).read()

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        table = self._table(batch_df.sparkSession)
        if table.has_batch(batch_id):
            # A replayed batch must still be evaluated so that upstream stateful operators commit their state.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(batch_df.sparkSession):
            table.upsert(
                batch_id,
                self.changed_rows(batch_df, table) if self.changed_rows else batch_df,
            )

    def _table(self, spark: SparkSession) -> UpsertTable:
        return UpsertTable(
            spark,
            f"{self.folder}/table",
            self.schema,
            self.keys,
            id_column=self.id_column,
        )

    def _writer(self) -> DataStreamWriter:
        if self.initial is not None:
            self._table(self.rows.sparkSession).seed(self.initial)
        return self.rows.writeStream.outputMode("update").foreachBatch(self.store_batch)


def run_concurrently(
    jobs: Sequence[StreamJob], every: str | None = None, partitions: int | None = None
) -> None:
    """Start the jobs and wait for all to terminate. If one fails, stop the others and raise its error."""
    active_queries: list[StreamingQuery] = []
    try:
        for job in jobs:
            active_queries.append(job.start(every, partitions))
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=5)
            ]
    finally:
        for query in active_queries:
            query.stop()
