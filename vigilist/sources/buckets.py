"""Read and write bucketed Parquet directories.

Spark only supports bucketing through its catalog, so each directory is temporarily registered as an external
table. The table is dropped afterwards and only the files persist.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from vigilist.sources.files import Folder
from vigilist.sources.schemas import Schema, schema_to_ddl

_ROWS_PER_BUCKET = 1_000_000


def estimate_bucket_count(df: DataFrame) -> int:
    """Estimate a bucket count that uses all cores and limits the number of rows per task."""
    return max(
        -(-df.count() // _ROWS_PER_BUCKET),
        df.sparkSession.sparkContext.defaultParallelism,
    )


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"vigilist_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_buckets(
    spark: SparkSession,
    writer: DataFrameWriter,
    path: str,
    bucket_column: str,
    num_buckets: int,
) -> None:
    with _temporary_table_name(spark) as table_name:
        writer.bucketBy(num_buckets, bucket_column).saveAsTable(
            table_name, "parquet", path=Folder(spark, path).absolute
        )


def read_buckets(
    spark: SparkSession, schema: Schema, path: str, bucket_column: str, num_buckets: int
) -> DataFrame:
    location = Folder(spark, path).absolute.replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table_name(spark) as table_name:
        bucket_clause = f"CLUSTERED BY ({bucket_column}) INTO {num_buckets} BUCKETS"
        spark.sql(
            f"CREATE TABLE {table_name} ({schema_to_ddl(schema)}) USING parquet {bucket_clause} LOCATION '{location}'"
        )
        return spark.table(table_name)
