"""Run streaming jobs over stored tables, to backfill history or to test a job before deployment."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor

from vigilist.session import get_shuffle_partitions
from vigilist.sources.files import Folder
from vigilist.sources.scratch import new_scratch_path
from vigilist.sources.tables import read_table
from vigilist.streaming.jobs import StreamJob, read_parquet_stream, run_concurrently

_ROWS_PER_PARTITION = 100_000


class Replay:
    """Replays whole tables through streaming jobs in batches, each holding the next range of rows from every file."""

    def __init__(self, spark: SparkSession, data_dir: str, num_batches: int = 3):
        self._spark = spark
        self._data_dir = data_dir
        self._deliveries = num_batches
        self._root = Folder(spark, new_scratch_path(spark, "replay"))
        self._row_counts: dict[str, int] = {}

    def stream(self, table: str, without: Sequence[str] = ()) -> DataFrame:
        """Stage the table and return the stream that reads it during ``run``. Columns in ``without`` are read as null."""
        source_df = read_table(self._spark, self._data_dir, table)
        row_index = col("_metadata.row_index")
        row_count, max_row_index = source_df.agg(count("*"), F.max(row_index)).first()
        staged_df = source_df.withColumn(
            "delivery", floor(row_index * self._deliveries / ((max_row_index or 0) + 1))
        )
        staged_df.drop(*without).write.partitionBy("delivery").parquet(
            f"{self._root.path}/waiting/{table}"
        )
        self._row_counts[table] = row_count
        return read_parquet_stream(
            self._spark, self._root.make_subfolder(f"inbox/{table}"), table
        )

    def folder(self, job_name: str) -> str:
        """Return the path for a job's output table and checkpoint."""
        return f"{self._root.path}/jobs/{job_name}"

    def run(self, job: StreamJob, *side_jobs: StreamJob) -> DataFrame:
        """Run all jobs and return ``job``'s final table. Jobs stop after each batch and resume from their checkpoints."""
        for batch_index in range(self._deliveries):
            for table in self._row_counts:
                staging_path = f"waiting/{table}/delivery={batch_index}"
                if self._root.has(staging_path):
                    self._root.rename(
                        staging_path, f"inbox/{table}/delivery-{batch_index}"
                    )
            run_concurrently([job, *side_jobs], partitions=self._partitions())
        return job.result()

    def _partitions(self) -> int:
        """Return the session's shuffle partition count, or a lower count for small inputs."""
        target_partitions = max(
            sum(self._row_counts.values()) // _ROWS_PER_PARTITION,
            self._spark.sparkContext.defaultParallelism,
        )
        return min(target_partitions, get_shuffle_partitions(self._spark))
