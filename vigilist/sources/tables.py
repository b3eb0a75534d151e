"""Access to the input tables by name.

Jobs that need several tables accept any mapping from table name to DataFrame, so tables from a
catalog or a JDBC source can be passed through ``validate_and_cast_tables`` instead of being read from a folder.
"""

from collections.abc import Iterable, Iterator, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from vigilist.concurrency import run_concurrently
from vigilist.sources.file_schemas import require_columns_in_every_file
from vigilist.sources.schemas import (
    SCHEMAS,
    Schema,
    schema_to_ddl,
    require_declared_columns,
)

Tables = Mapping[str, DataFrame]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a folder, with its declared schema."""
    return spark.read.schema(schema_to_ddl(SCHEMAS[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def validate_and_cast_tables(tables: Tables) -> dict[str, DataFrame]:
    """Validate tables from any source and select their declared columns, widening narrower types."""
    for name, df in tables.items():
        require_declared_columns(name, df.schema, allow_widening=True)
    return {
        name: df.select(
            *[df[column].cast(dtype) for column, dtype in SCHEMAS[name].items()]
        )
        for name, df in tables.items()
    }


def empty_table(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .selectExpr(
            *[f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in schema.items()]
        )
        .limit(0)
    )


class TableFolder(Mapping[str, DataFrame]):
    """A mapping of the Parquet tables in a folder, each loaded lazily on first access."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir
        self._opened: dict[str, DataFrame] = {}
        self._verified: set[str] = set()

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = read_table(self._spark, self._data_dir, name)
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)

    def verified(self, names: Iterable[str]) -> "TableFolder":
        """Validate every file of the given tables against the declared schema.

        A column missing from a Parquet file is read as nulls, so a sync would treat that file's names as
        removed from the feed and soft-delete them. Every job that writes a list therefore validates first.
        """
        unverified_names = sorted(set(names) - self._verified)
        run_concurrently(
            self._spark, [partial(self._verify, name) for name in unverified_names]
        )
        self._verified.update(unverified_names)
        return self

    def _verify(self, name: str) -> None:
        require_columns_in_every_file(
            self._spark, f"{self._data_dir}/{name}.parquet", name
        )
