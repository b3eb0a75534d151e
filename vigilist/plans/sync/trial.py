"""Setup for trial runs: production jobs with a fixed timestamp, writing to a scratch directory deleted on exit."""

from datetime import datetime

from pyspark.sql import SparkSession

from vigilist.plans.sync.merging import RunStamp
from vigilist.plans.sync.nightly import (
    MAIN_INPUTS,
    OWNERSHIP_INPUTS,
    SyncJob,
    open_store,
)
from vigilist.sources.list_store import ListStore
from vigilist.sources.scratch import new_scratch_path
from vigilist.sources.settings import Settings, read_settings
from vigilist.sources.tables import TableFolder, Tables
from vigilist.sources.watchlists import MAIN, OWNERSHIP

RUN_TIME = datetime(2026, 7, 1)
TRIAL_JOB = SyncJob(RunStamp(RUN_TIME))


def prepare_main_trial(
    spark: SparkSession, data_dir: str
) -> tuple[Tables, Settings, ListStore]:
    """Return the validated main sync inputs and a new store seeded from the main list in ``data_dir``."""
    tables = TableFolder(spark, data_dir).verified(MAIN_INPUTS)
    settings = read_settings(tables["sync_settings"])
    return (
        tables,
        settings,
        open_store(spark, new_scratch_path(spark, "lists"), MAIN, tables),
    )


def prepare_ownership_trial(
    spark: SparkSession, data_dir: str
) -> tuple[Tables, ListStore]:
    """Return the validated ownership sync inputs and a new store seeded from the ownership list in ``data_dir``."""
    tables = TableFolder(spark, data_dir).verified(OWNERSHIP_INPUTS)
    return tables, open_store(
        spark, new_scratch_path(spark, "lists"), OWNERSHIP, tables
    )
