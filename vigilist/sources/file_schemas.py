"""Validate that every file of a Parquet table has the declared columns.

Validation runs on the executors using Spark's own reader, so it works on any file system that Spark supports.
"""

from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from vigilist.sources.schemas import (
    SCHEMAS,
    SchemaError,
    schema_to_ddl,
    require_declared_columns,
)

# A sentinel SQL literal for each data type, chosen from the extreme end of its range.
_SENTINEL_LITERALS = {
    "int": "-2147483647",
    "bigint": "-9223372036854775807L",
    "string": "'\U0010ffff'",
    "timestamp_ntz": "TIMESTAMP_NTZ '9999-12-31 23:59:58'",
}


def _read_with_merged_schema(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read the table with schema merging, raising ``SchemaError`` if its files have conflicting column types."""
    try:
        return spark.read.option("mergeSchema", True).parquet(path)
    except Py4JJavaError as exc:
        if "CANNOT_MERGE" not in str(exc):
            raise
        raise SchemaError(
            f"{table}: its files hold a column in different types"
        ) from exc


def _find_files_with_sentinels(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Find files that may lack a column by reading missing columns as sentinel values instead of null.

    Parquet statistics rule out the sentinels for files that have every column, so usually only the footer is read.
    """
    sentinels = {
        column: _SENTINEL_LITERALS[data_type]
        for column, data_type in SCHEMAS[table].items()
    }
    fields = [
        StructField(
            field.name,
            field.dataType,
            metadata={"EXISTS_DEFAULT": sentinels[field.name]},
        )
        for field in StructType.fromDDL(schema_to_ddl(SCHEMAS[table]))
    ]
    has_sentinel = " OR ".join(
        f"`{column}` = {sentinel}" for column, sentinel in sentinels.items()
    )
    sentinel_rows = (
        spark.read.schema(StructType(fields)).parquet(path).filter(has_sentinel)
    )
    return sentinel_rows.select("_metadata.file_path").distinct()


def require_columns_in_every_file(spark: SparkSession, path: str, table: str) -> None:
    """Raise ``SchemaError`` if a declared column has the wrong type in any file or is missing from a non-empty file."""
    merged = _read_with_merged_schema(spark, path, table)
    require_declared_columns(table, merged.schema)
    if len(merged.inputFiles()) > 1:
        for (file_uri,) in _find_files_with_sentinels(
            spark, path, table
        ).toLocalIterator():
            try:
                require_declared_columns(
                    table, spark.read.parquet(unquote(file_uri)).schema
                )
            except SchemaError as exc:
                raise SchemaError(f"{exc}, in {unquote(file_uri)}") from None
