"""End-to-end tests for the nightly job: stored output, input validation and failure recovery."""

from dataclasses import replace
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.messy_tables import generate_messy_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    table,
    write_file,
    write_tables,
)
from vigilist.catalog import expected_sql
from vigilist.plans.sync import nightly, queries, repair
from vigilist.plans.sync.merging import RunStamp
from vigilist.plans.sync.staging import REPORT_COLUMNS, StagingError
from vigilist.plans.sync.trial import RUN_TIME, TRIAL_JOB, prepare_main_trial
from vigilist.sources.list_store import ListStore
from vigilist.sources.schemas import SchemaError
from vigilist.sources.settings import SettingsError
from vigilist.sources.tables import TableFolder
from vigilist.sources.watchlists import MAIN, OWNERSHIP

HOUR = timedelta(hours=1)


class SimulatedCrash(Exception):
    pass


def make_job_failing_before(*failing_steps: tuple[str, str]) -> nightly.SyncJob:
    def before_step(list_name: str, step: str) -> None:
        if (list_name, step) in failing_steps:
            raise SimulatedCrash

    return replace(TRIAL_JOB, before_step=before_step)


def open_stores(spark, store_dir):
    return [ListStore(spark, store_dir, watchlist) for watchlist in (MAIN, OWNERSHIP)]


def assert_synced_once(spark, store_dir, data_dir):
    for store in open_stores(spark, store_dir):
        assert_matches_sql(
            store.entries(), expected_sql(f"{store.watchlist.name}_list_sync"), data_dir
        )
        assert_matches_sql(
            store.log(), expected_sql(f"{store.watchlist.name}_audit_log"), data_dir
        )


@pytest.mark.parametrize("masks", [[], [None], ["six"], ["6.0"], ["6", "7"]])
def test_invalid_strength_mask_fails_before_any_write(spark, tmp_path, masks):
    settings = [
        {"module": "feed", "setting_key": "strength_mask", "setting_value": mask}
        for mask in masks
    ]
    settings.append(
        {"module": "screening", "setting_key": "strength_mask", "setting_value": "15"}
    )
    data_dir = write_tables(tmp_path / "data", sync_settings=settings)
    with pytest.raises(SettingsError):
        nightly.sync_both_lists(spark, data_dir, str(tmp_path / "store"), TRIAL_JOB)
    assert not (tmp_path / "store").exists()


@pytest.mark.parametrize(
    "version", [None, pa.array([], pa.int32())], ids=["missing", "of another type"]
)
def test_schema_drift_fails_before_any_write(spark, tmp_path, version):
    data_dir = write_tables(tmp_path / "data")
    path = f"{data_dir}/feed_names.parquet"
    names_table = pq.read_table(path).drop_columns("version")
    pq.write_table(
        (
            names_table
            if version is None
            else names_table.append_column("version", version)
        ),
        path,
    )
    with pytest.raises(SchemaError, match="feed_names: version"):
        nightly.sync_both_lists(spark, data_dir, str(tmp_path / "store"), TRIAL_JOB)
    with pytest.raises(SchemaError, match="feed_names: version"):
        queries.staging_violations(spark, data_dir)
    assert not (tmp_path / "store").exists()


@pytest.mark.parametrize("bad_file", ["0 first", "9 last"])
@pytest.mark.parametrize(
    "name_bits", [None, pa.array([1], pa.int64())], ids=["missing", "retyped"]
)
def test_schema_mismatch_in_one_file_fails_every_sync_and_preview(
    spark, tmp_path, bad_file, name_bits
):
    data_dir = write_tables(tmp_path, without=["feed_names"])
    names_dir = tmp_path / "feed_names.parquet"
    write_file(names_dir / "5.parquet", "feed_names", [{"entity_id": 1}])
    invalid_table = pq.read_table(names_dir / "5.parquet").drop_columns("name_bits")
    pq.write_table(
        (
            invalid_table.append_column("name_bits", name_bits)
            if name_bits
            else invalid_table
        ),
        names_dir / f"{bad_file}.parquet",
    )

    previews = queries.main_changes, queries.ownership_changes
    for job in (
        queries.staging_violations,
        queries.main_list_sync,
        queries.ownership_list_sync,
        *previews,
    ):
        with pytest.raises(SchemaError, match="feed_names"):
            job(spark, data_dir)
    with pytest.raises(SchemaError, match="feed_names"):
        nightly.sync_both_lists(spark, data_dir, str(tmp_path / "store"), TRIAL_JOB)
    assert not (tmp_path / "store").exists()


def test_schema_validation_accepts_nulls_and_extreme_values(spark, tmp_path):
    extreme_row = {
        "entry_id": -(2**63) + 1,
        "name": "\U0010ffff",
        "created_at": datetime(9999, 12, 31, 23, 59, 58),
    }
    for file_index, rows in enumerate([[{}], [extreme_row], []]):
        write_file(
            tmp_path / "list_entries.parquet" / f"{file_index}.parquet",
            "list_entries",
            rows,
        )
    assert (
        TableFolder(spark, str(tmp_path))
        .verified(["list_entries"])["list_entries"]
        .count()
        == 2
    )


def test_repair_sets_deletion_audit_fields_and_is_idempotent(spark, tmp_path):
    base_entry = {
        "list_name": "main",
        "group_id": 1,
        "name": "Acme",
        "entity_ref": "007",
    }
    del_flags = {1: "Y", 2: "N", 3: "n "}
    rows = [
        {**base_entry, "entry_id": entry_id, "del_flag": flag, "deleted_by": "clerk"}
        for entry_id, flag in del_flags.items()
    ]
    entries_df = MAIN.entries_in(
        table(
            spark, "list_entries", [*rows, {**base_entry, "entry_id": 4, "group_id": 2}]
        )
    )
    store = ListStore(spark, str(tmp_path), MAIN, lambda: entries_df)
    for run_time_utc in (RUN_TIME, RUN_TIME, RUN_TIME + timedelta(days=1)):
        repair.repair_list(store, 1, RunStamp(run_time_utc, actor="job"))

    expected = [
        (1, "duplicate of 2", "Y", "clerk"),
        (2, "7", "N", "clerk"),
        (3, "duplicate of 2", "Y", "job"),
    ]
    stored_df = store.entries().select(
        "entry_id", "entity_ref", "del_flag", "deleted_by"
    )
    assert_same_rows(stored_df, [*expected, (4, "007", None, None)])
    log_df = store.log().select("entry_id", "entity_ref", "del_flag", "action_code")
    assert_same_rows(
        log_df, [(1, "007", "Y", "03"), (2, "007", "N", "02"), (3, "007", "n ", "03")]
    )


def test_invalid_rows_are_quarantined_intact_or_fail_in_strict_mode(
    spark, tmp_path, caplog
):
    valid_row = {
        "entity_id": 1,
        "alt_id": 4,
        "name": "Acme",
        "version": "1",
        "name_bits": 1,
        "strength_bits": 2,
    }
    tables, settings, store = prepare_main_trial(
        spark,
        write_tables(tmp_path, feed_names=[valid_row, {**valid_row, "version": None}]),
    )
    with pytest.raises(StagingError, match="1 missing, 0 too long"):
        nightly.sync_main_list(tables, settings, store, replace(TRIAL_JOB, strict=True))
    assert not store.runs

    run_id = nightly.sync_main_list(tables, settings, store, TRIAL_JOB)
    quarantined_df = spark.read.parquet(store.quarantine_path(store.run(run_id)))
    expected = [("version", "missing", 1, 4, "Acme", None, 1, 2)]
    assert_same_rows(
        quarantined_df.select("column_name", "problem", *valid_row), expected
    )
    assert "1 missing" in caplog.text
    assert store.entries().count() == 1


def test_truncated_value_does_not_fail_strict_validation(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        feed_addresses=[{"row_id": 3, "city": "c" * 101, "country": "c" * 100}],
    )
    violations_df = queries.staging_violations(spark, data_dir, strict=True)
    assert_same_rows(violations_df, [("feed_addresses", 3, None, "city", "cut", 101)])


def test_initial_load_needs_no_existing_list_and_logs_every_entry(spark, tmp_path):
    feed = {
        name: rows
        for name, rows in generate_messy_tables(seed=2).items()
        if name != "list_entries"
    }
    data_dir = write_tables(tmp_path / "data", without=["list_entries"], **feed)
    nightly.sync_both_lists(
        spark, data_dir, str(tmp_path / "store"), TRIAL_JOB, adopt_entries=False
    )
    for store in open_stores(spark, str(tmp_path / "store")):
        entry_ids = range(1, store.entries().count() + 1)
        assert entry_ids
        assert_same_rows(
            store.log().select("entry_id", "action_code"),
            [(entry_id, "01") for entry_id in entry_ids],
        )
