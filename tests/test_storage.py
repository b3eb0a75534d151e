"""Tests for schema validation, commits, the upsert table and the checkpoint directory."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import assert_same_rows, frame, table
from vigilist.concurrency import run_concurrently
from vigilist.sources.commits import CommitLog, ConcurrentCommitError
from vigilist.sources.list_store import ListStore
from vigilist.sources.schemas import SchemaError
from vigilist.sources.scratch import pin, scratch_scope, get_checkpoint_dir, unpin
from vigilist.sources.tables import validate_and_cast_tables
from vigilist.sources.upsert_table import UpsertTable
from vigilist.sources.watchlists import MAIN


def test_schema_validation_widens_types_and_rejects_incompatible_schemas(spark):
    narrow_df = spark.sql(
        "SELECT 'Owned' AS category, false AS deleted, 7 AS entity_id, 'x' AS extra"
    )
    widened_df = validate_and_cast_tables({"feed_categories": narrow_df})[
        "feed_categories"
    ]
    assert widened_df.dtypes == [
        ("entity_id", "bigint"),
        ("category", "string"),
        ("deleted", "int"),
    ]
    assert_same_rows(widened_df, [(7, "Owned", 0)])
    with pytest.raises(
        SchemaError,
        match="entity_id should be bigint but is string; deleted .* is missing",
    ):
        validate_and_cast_tables(
            {"feed_categories": narrow_df.selectExpr("category", "extra AS entity_id")}
        )


def test_commit_log_finds_latest_commit_as_log_grows(spark, tmp_path):
    for i in range(10):
        commit_log = CommitLog(spark, str(tmp_path))
        assert commit_log.latest.get("text", "") == "é" * i
        commit_log.commit({"text": "é" * (i + 1)})


def test_commit_log_rejects_conflicting_concurrent_commit(spark, tmp_path):
    first_writer = CommitLog(spark, str(tmp_path))
    second_writer = CommitLog(spark, str(tmp_path))
    first_writer.commit({"by": "faster"})
    with pytest.raises(ConcurrentCommitError):
        second_writer.commit({"by": "slower"})
    assert CommitLog(spark, str(tmp_path)).latest == {"by": "faster"}


def test_list_store_enforces_run_order(spark, tmp_path):
    entries = MAIN.entries_in(
        table(spark, "list_entries", [{"entry_id": 1, "list_name": "main"}])
    )
    ListStore(spark, tmp_path.as_uri(), MAIN).adopt(entries, datetime(2026, 2, 1))

    store = ListStore(spark, tmp_path.as_uri(), MAIN)
    assert_same_rows(store.entries(), entries)
    assert store.log().isEmpty()
    with pytest.raises(ValueError, match="older than the last"):
        store.begin("late", datetime(2026, 1, 1))
    with pytest.raises(ValueError, match="already stored"):
        store.adopt(entries, datetime(2026, 3, 1))
    with pytest.raises(LookupError, match="no run"):
        store.log("unknown")


def test_run_rewrites_only_its_group_partitions(spark, tmp_path):
    store, state, snapshots = (
        ListStore(spark, str(tmp_path), MAIN),
        {1: "old", 2: "old", None: "old"},
        {},
    )
    for run_id, groups in {
        "a": [1],
        "b": [1, 2],
        "c": [1],
        "d": [1],
        "e": [3],
        "f": [4],
    }.items():
        state |= {group: run_id for group in groups if group != 4}
        run = store.begin(run_id, datetime(2026, 1, 1), groups)
        rows = [
            {"group_id": group, "version": version} for group, version in state.items()
        ]
        store.write_entries(run, table(spark, "list_entries", rows))
        store.commit(run)
        snapshots[run_id] = list(state.items())

    store = ListStore(spark, str(tmp_path), MAIN)
    for run_id, expected in snapshots.items():
        assert_same_rows(store.entries(run_id).select("group_id", "version"), expected)
    partition_dirs = (tmp_path / "main" / store.run("c").folder / "entries").glob(
        "group_id=*"
    )
    assert [path.name for path in partition_dirs] == ["group_id=1"]


def test_upsert_replaces_by_key_across_compactions_and_replays(spark, tmp_path):
    def open_table():
        return UpsertTable(
            spark, str(tmp_path), {"k": "int", "v": "int"}, ["k"], max_layers=3
        )

    state = [(1, 0), (2, 0), (None, 0), (9, 0)]
    open_table().seed(frame(spark, "k int, v int", state))
    for batch_id, rows in enumerate(
        [[(1, 1), (1, 2), (None, 1)], [(1, 3)], [], [(None, 4), (3, 4)], [(2, 5)]]
    ):
        open_table().upsert(batch_id, frame(spark, "k int, v int", rows))
        open_table().upsert(batch_id, frame(spark, "k int, v int", [(9, -1)]))
        open_table().seed(frame(spark, "k int, v int", []))
        state = [row for row in state if row[0] not in dict(rows)] + rows
        assert_same_rows(open_table().read(), state)


def test_pin_writes_to_checkpoint_dir(spark):
    files = pin(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_scope_deletes_only_its_own_checkpoints(spark):
    outer_df = pin(spark.range(3))
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, [lambda: pin(outer_df)])
        assert scoped_df.count() == 3
    assert not any(
        Path(file.removeprefix("file://")).exists() for file in scoped_df.inputFiles()
    )
    assert pin(outer_df).count() == 3


def test_unpin_deletes_only_given_checkpoint(spark):
    previous_df = pin(spark.range(3))
    current_df = pin(previous_df)
    unpin(previous_df)
    assert not any(
        Path(file.removeprefix("file://")).exists() for file in previous_df.inputFiles()
    )
    assert current_df.count() == 3
    with pytest.raises(KeyError):
        unpin(spark.read.parquet(*current_df.inputFiles()))


def test_checkpoint_dir_defaults_to_temp_dir_in_local_mode(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    local_context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    assert (
        get_checkpoint_dir(SimpleNamespace(sparkContext=local_context, conf={}))
        == tmp_path.as_uri()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_checkpoint_dir_is_required_on_cluster(master):
    cluster_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=cluster_context, conf={}))
