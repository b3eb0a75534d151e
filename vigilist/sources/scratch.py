"""Scratch storage in the cluster's shared checkpoint directory, so intermediate results survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from vigilist.sources.files import TemporaryFolder

_application_folders: dict[tuple[str, str], TemporaryFolder] = {}
_lock = threading.Lock()
_scope: ContextVar[TemporaryFolder | None] = ContextVar("scratch_scope", default=None)
_pinned_locations: WeakKeyDictionary[DataFrame, tuple[TemporaryFolder, str]] = (
    WeakKeyDictionary()
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may do without one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


def _get_application_folder(spark: SparkSession) -> TemporaryFolder:
    with _lock:
        checkpoint_dir = get_checkpoint_dir(spark)
        cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
        if cache_key not in _application_folders:
            _application_folders[cache_key] = TemporaryFolder(
                spark, checkpoint_dir, "vigilist"
            )
        return _application_folders[cache_key]


def _get_current_folder(spark: SparkSession) -> TemporaryFolder:
    return _scope.get() or _get_application_folder(spark)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is cleaned up when the enclosing ``scratch_scope`` or the application ends."""
    return f"{_get_current_folder(spark).path}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so that repeated work does not accumulate temporary files."""
    folder = TemporaryFolder(spark, _get_application_folder(spark).path, "scope")
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def pin(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame to scratch storage and return a DataFrame that reads it back.

    This truncates the lineage and freezes any non-deterministic results. The data is stored as
    Parquet, so downstream steps benefit from column pruning and accurate size statistics.
    """
    spark = df.sparkSession
    folder = _get_current_folder(spark)
    name = f"pinned-{uuid.uuid4().hex}"
    df.write.parquet(f"{folder.path}/{name}")
    pinned_df = spark.read.schema(df.schema).parquet(f"{folder.path}/{name}")
    _pinned_locations[pinned_df] = folder, name
    return pinned_df


def unpin(*pinned_dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``pin``. They must not be read afterwards."""
    for df in pinned_dfs:
        folder, name = _pinned_locations.pop(df)
        folder.remove_subfolder(name)
