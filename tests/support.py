"""Helpers for building small tables and for comparing results."""

import os
from collections import Counter
from collections.abc import Sequence
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from vigilist.sources.schemas import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_DUCKDB_TO_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}

DEFAULT_SETTINGS = [
    {"module": "feed", "setting_key": "strength_mask", "setting_value": "6"},
    {"module": "id_method", "setting_key": "04", "setting_value": "Y"},
]


def sample_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def _to_arrow_table(schema: dict[str, str], rows: list[dict]) -> pa.Table:
    unknown_columns = {column for row in rows for column in row} - set(schema)
    assert not unknown_columns, f"no such columns: {unknown_columns}"
    return pa.Table.from_pylist(
        rows,
        pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in schema.items()]),
    )


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the named input table's schema. Columns missing from a row are null."""
    return spark.createDataFrame(
        _to_arrow_table(SCHEMAS[name], rows),
        ", ".join(map(" ".join, SCHEMAS[name].items())),
    )


def frame(spark: SparkSession, ddl: str, rows: list[tuple]) -> DataFrame:
    schema = dict(column.split() for column in ddl.split(", "))
    return spark.createDataFrame(
        _to_arrow_table(schema, [dict(zip(schema, row)) for row in rows]), ddl
    )


def write_tables(
    data_dir: Path, without: Sequence[str] = (), **rows: list[dict]
) -> str:
    """Write all input tables except those in ``without`` as Parquet and return the directory path.

    Unspecified tables are empty, except for ``sync_settings``, which defaults to ``DEFAULT_SETTINGS``.
    """
    rows_by_table = {"sync_settings": DEFAULT_SETTINGS, **rows}
    for name in SCHEMAS.keys() - without:
        write_file(data_dir / f"{name}.parquet", name, rows_by_table.get(name, []))
    return str(data_dir)


def write_file(path: Path, table_name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(SCHEMAS[table_name], rows), path)


def to_multiset(rows) -> Counter:
    """Convert rows to a multiset, rounding floats to nine decimal places."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(
            float(f"{value:.9f}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def assert_same_rows(actual, expected) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    extra = list((actual - expected).items())
    missing = list((expected - actual).items())
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:3]}\n{len(missing)} lacking: {missing[:3]}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the result has the same columns, types and rows as the query run in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        types = [
            _DUCKDB_TO_SPARK_TYPES.get(str(dtype), str(dtype).lower())
            for dtype in expected.types
        ]
        assert result.dtypes == list(zip(expected.columns, types))
        assert_same_rows(result, expected.fetchall())


def get_executed_plan(rows: DataFrame) -> str:
    """Execute the DataFrame and return the final physical plan chosen by adaptive query execution (AQE)."""
    rows.collect()
    with redirect_stdout(StringIO()) as output:
        rows.explain()
    return output.getvalue().partition("\n+- == Initial Plan ==")[0]


def largest_partition_share(rows: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_counts_df = rows.mapInArrow(
        lambda batches: [pa.record_batch({"rows": [sum(map(len, batches))]})],
        "rows bigint",
    )
    counts = [row.rows for row in partition_counts_df.collect()]
    return max(counts) / sum(counts)
