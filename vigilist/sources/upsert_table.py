"""A merge-on-read Parquet table for streaming upserts, committed once per micro-batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from vigilist.operators.joins import lacking_partner, union_all
from vigilist.operators.sequences import highest_id
from vigilist.sources.commits import CommitLog
from vigilist.sources.schemas import Schema, schema_to_ddl
from vigilist.sources.tables import empty_table

_NO_BATCH = -1


class UpsertTable:
    """A table in which each batch replaces all earlier rows with the same key, using null-safe equality.

    Each batch is written as a delta layer and merged with the older layers on read. Once there are more
    than ``max_layers``, they are compacted into a new base to limit read amplification.
    The maximum of ``id_column`` is recorded in each commit, so looking it up requires no scan.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: Schema,
        keys: Sequence[str],
        max_layers: int = 16,
        id_column: str | None = None,
    ):
        self._spark = spark
        self._schema = schema
        self._keys = keys
        self._max_layers = max_layers
        self._id_column = id_column
        self._commits = CommitLog(spark, root)

    @property
    def highest_id(self) -> int:
        return self._commits.latest.get("highest_id", 0)

    @property
    def _folders(self) -> list[str]:
        return self._commits.latest.get("folders", [])

    def has_batch(self, batch_id: int) -> bool:
        return batch_id <= self._commits.latest.get("batch_id", _NO_BATCH)

    def read(self) -> DataFrame:
        return self._layered(self._folders)

    def seed(self, df: DataFrame) -> None:
        """Write the initial rows of a new table. No-op if the table has already been written."""
        if not self._folders:
            self._add(_NO_BATCH, df)

    def upsert(self, batch_id: int, df: DataFrame) -> None:
        """Store a batch's rows. Does nothing if that batch is already stored."""
        if not self.has_batch(batch_id):
            self._add(batch_id, df)

    def _add(self, batch_id: int, df: DataFrame) -> None:
        folders = [*self._folders, self._write(df)]
        batch_max_id = (
            highest_id(self._layered(folders[-1:]), self._id_column)
            if self._id_column
            else 0
        )
        if len(folders) > self._max_layers:
            folders = [self._write(self._layered(folders))]
        max_id = max(self.highest_id, batch_max_id)
        self._commits.commit(
            {"batch_id": batch_id, "folders": folders, "highest_id": max_id}
        )

    def _write(self, df: DataFrame) -> str:
        folder = self._commits.new_folder()
        df.select(*self._schema).write.parquet(self._commits.path(folder))
        return folder

    def _layered(self, folders: list[str]) -> DataFrame:
        if not folders:
            return empty_table(self._spark, self._schema)
        base, *deltas = [
            self._spark.read.schema(schema_to_ddl(self._schema)).parquet(
                self._commits.path(f)
            )
            for f in folders
        ]
        if not deltas:
            return base
        key = struct(*self._keys)
        changes = union_all(
            df.withColumns({"_key": key, "_layer": lit(i)})
            for i, df in enumerate(deltas)
        )
        latest = changes.withColumn(
            "_top", F.max("_layer").over(Window.partitionBy("_key"))
        ).filter("_layer = _top")
        unchanged = lacking_partner(base.withColumn("_key", key), changes, ["_key"])
        return unchanged.select(*self._schema).unionByName(latest.select(*self._schema))
