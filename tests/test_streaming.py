"""Tests for late data, restarts and batch replays. Each ``deliver`` call runs a new job instance."""

import uuid
from datetime import datetime, timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import input_file_name

from tests.support import (
    assert_same_rows,
    to_multiset,
    connect_duckdb,
    table,
    write_file,
)
from vigilist.catalog import expected_sql
from vigilist.sources.files import Folder
from vigilist.sources.upsert_table import UpsertTable
from vigilist.sources.watchlists import MAIN
from vigilist.streaming import hits, messages, names, pairs, queries
from vigilist.streaming.jobs import AppendJob, read_parquet_stream, run_concurrently


def at(minutes: float) -> datetime:
    return datetime(2026, 6, 10) + timedelta(minutes=minutes)


class StreamTestHarness:
    def __init__(self, spark, root):
        self.spark = spark
        self.root = root
        self.folder = str(root / "job")

    def stream(self, table_name):
        (self.root / table_name).mkdir(exist_ok=True)
        return read_parquet_stream(self.spark, str(self.root / table_name), table_name)

    def deliver(self, make_job, **tables):
        for table_name, rows in tables.items():
            write_file(
                self.root / table_name / f"{uuid.uuid4().hex}.parquet", table_name, rows
            )
        job = make_job()
        job.start().awaitTermination()
        return job.result()


@pytest.fixture
def harness(spark, tmp_path, configured):
    configured({"spark.sql.shuffle.partitions": "2"})
    return StreamTestHarness(spark, tmp_path)


@pytest.fixture
def crash_after_next_upsert(monkeypatch):
    """Return a helper that makes the next micro-batch fail after its upsert but before its checkpoint commit."""

    def inject_failure():
        original_upsert = UpsertTable.upsert

        def upsert_and_crash(*args):
            original_upsert(*args)
            monkeypatch.undo()
            raise RuntimeError("crashed on purpose")

        monkeypatch.setattr(UpsertTable, "upsert", upsert_and_crash)
        return pytest.raises(Exception, match="crashed on purpose")

    return inject_failure


def test_intake_partitions_late_messages_by_day_and_quarantines_invalid_rows(
    spark, harness
):
    def make_job():
        return messages.build_message_intake_job(
            harness.stream("messages"), harness.folder
        )

    valid = {"created_at": at(0), "payload": "<Document></Document>"}
    harness.deliver(
        make_job,
        messages=[
            {**valid, "message_id": 1},
            {**valid, "message_id": 2, "payload": "<Docum"},
        ],
    )
    harness.deliver(
        make_job,
        messages=[{**valid, "message_id": 3, "created_at": at(-1)}, {"message_id": 4}],
    )

    table_dir = harness.root / "job" / "table"
    assert sorted(day.name for day in (table_dir / "shelf=stored").iterdir()) == [
        "day=2026-06-09",
        "day=2026-06-10",
    ]
    quarantine_df = spark.read.parquet(str(table_dir / "shelf=quarantine")).select(
        "message_id", "payload", "status"
    )
    assert_same_rows(quarantine_df, [(2, "<Docum", "cut_off"), (4, None, "no_time")])


def test_job_failure_stops_concurrent_jobs(spark, harness):
    write_file(harness.root / "messages" / "1.parquet", "messages", [{"message_id": 1}])
    healthy = AppendJob(harness.stream("messages"), f"{harness.folder}/healthy")
    failing = AppendJob(
        harness.stream("messages").filter("raise_error('broken on purpose') IS NULL"),
        harness.folder,
    )
    with pytest.raises(Exception, match="broken on purpose"):
        run_concurrently([failing, healthy], every="1 second")
    assert not spark.streams.active


def test_deduplicates_hits_across_restarts(harness):
    def make_job():
        return hits.distinct_hits(harness.stream("screening_hits"), harness.folder)

    old_hit = {"txn_ref": "a", "screened_at": at(0)}
    null_hit = {}
    harness.deliver(
        make_job,
        screening_hits=[
            old_hit,
            old_hit,
            null_hit,
            {"txn_ref": "b", "screened_at": at(10**6)},
        ],
    )
    result_df = harness.deliver(
        make_job, screening_hits=[old_hit, null_hit, {**old_hit, "txn_ref": "A"}]
    )
    assert_same_rows(result_df.select("txn_ref"), [("a",), ("A",), ("b",), (None,)])


def test_hourly_counts_are_idempotent_on_replay_and_include_late_hits(
    harness, crash_after_next_upsert
):
    def make_job():
        return hits.build_hourly_rule_hits_job(
            harness.stream("screening_hits"), harness.folder
        )

    with crash_after_next_upsert():
        harness.deliver(
            make_job,
            screening_hits=[
                {"screened_at": at(59), "hit_result": "True"},
                {"screened_at": at(6000)},
            ],
        )
    harness.deliver(make_job)
    result_df = harness.deliver(
        make_job, screening_hits=[{"screened_at": at(0), "hit_result": "false "}]
    )
    assert_same_rows(result_df, [(at(0), None, 2, 1, 1), (at(6000), None, 1, 0, 0)])


def test_late_hit_merges_two_bursts(harness, crash_after_next_upsert):
    def make_job():
        return hits.build_hit_bursts_job(
            harness.stream("screening_hits"), harness.folder
        )

    def make_hits(name, *minutes):
        return [
            {"detected_name": name, "screened_at": at(minute)} for minute in minutes
        ]

    assert (
        harness.deliver(
            make_job,
            screening_hits=make_hits("Acme", 0, 60, 90.001) + make_hits("Other", 5),
        ).count()
        == 4
    )
    with crash_after_next_upsert():
        harness.deliver(make_job, screening_hits=make_hits("ACME ", 30, 30))
    expected = [
        ("acme", at(0), at(60), 4, 0),
        ("acme", at(90.001), at(90.001), 1, 0),
        ("other", at(5), at(5), 1, 0),
    ]
    assert_same_rows(harness.deliver(make_job), expected)


@pytest.mark.parametrize(
    ("max_lateness", "late_pairs"), [(None, [(1, 7)]), ("1 day", [])]
)
def test_stream_join_matches_rows_in_either_arrival_order(
    harness, max_lateness, late_pairs
):
    salt_bucket_counts = iter([3, 1, 5])

    def make_job():
        streams = harness.stream("messages"), harness.stream("screening_hits")
        options = {
            "max_lateness": max_lateness,
            "reference_lanes": next(salt_bucket_counts),
            "id_lanes": 2,
        }
        return pairs.message_hit_pairs(*streams, harness.folder, **options)

    def make_hit(rule_id, minutes, **join_keys):
        return {"rule_id": rule_id, "screened_at": at(minutes), **join_keys}

    early_hits = [
        make_hit(1, 50, txn_ref="r", origin_id=1),
        make_hit(2, 110, txn_ref="R "),
        make_hit(2, 110, txn_ref="R "),
    ]
    harness.deliver(
        make_job,
        screening_hits=[
            *early_hits,
            make_hit(3, 49.99, origin_id=1),
            make_hit(4, 110.01, origin_id=1),
        ],
    )
    message_rows = [
        {"message_id": 1, "client_ref": "r", "created_at": at(50)},
        {"message_id": 2, "created_at": at(10**5)},
    ]
    harness.deliver(
        make_job,
        messages=message_rows,
        screening_hits=[make_hit(5, 60, txn_ref="1"), make_hit(6, 10**5, origin_id=2)],
    )
    result_df = harness.deliver(make_job, screening_hits=[make_hit(7, 70, origin_id=1)])
    assert_same_rows(
        result_df.select("message_id", "rule_id"),
        [(1, 1), (1, 2), (1, 2), (2, 6), *late_pairs],
    )


def test_stream_join_distributes_newly_skewed_reference_across_tasks(
    harness, configured
):
    configured({"spark.sql.shuffle.partitions": "8"})

    def make_job():
        return pairs.message_hit_pairs(
            harness.stream("messages"), harness.stream("screening_hits"), harness.folder
        )

    harness.deliver(
        make_job, screening_hits=[{"txn_ref": "later", "screened_at": at(1)}]
    )
    skewed_messages = [
        {"message_id": n, "client_ref": "later", "created_at": at(0)}
        for n in range(800)
    ]
    rows_per_task = to_multiset(
        harness.deliver(make_job, messages=skewed_messages).select(input_file_name())
    ).values()
    assert sum(rows_per_task) == 800 and max(rows_per_task) < 400


def test_stream_join_distributes_hits_for_one_message_across_tasks(harness, configured):
    configured({"spark.sql.shuffle.partitions": "13"})

    def make_job():
        return pairs.message_hit_pairs(
            harness.stream("messages"), harness.stream("screening_hits"), harness.folder
        )

    skewed_hits = [
        {"origin_id": 1, "rule_id": n, "screened_at": at(1)} for n in range(800)
    ]
    result_df = harness.deliver(
        make_job,
        messages=[{"message_id": 1, "created_at": at(0)}],
        screening_hits=skewed_hits,
    )
    assert_same_rows(
        result_df.select("message_id", "rule_id"), [(1, n) for n in range(800)]
    )
    assert max(to_multiset(result_df.select(input_file_name())).values()) < 480


@pytest.mark.parametrize("tasks", [1, 8, 200, 8000])
def test_estimated_salt_bucket_count_is_near_optimal(tasks):
    def max_task_load(num_buckets):
        return 1 / 3 / num_buckets + num_buckets / tasks

    assert max_task_load(pairs.estimate_salt_buckets(tasks)) <= 1.1 * min(
        map(max_task_load, range(1, tasks + 1))
    )


def test_stream_join_rejects_zero_salt_buckets(harness):
    streams = harness.stream("messages"), harness.stream("screening_hits")
    with pytest.raises(ValueError, match="at least one lane"):
        pairs.message_hit_pairs(*streams, harness.folder, id_lanes=0)


def make_pairs_job_factory(harness, **options):
    streams = harness.stream("messages"), harness.stream("screening_hits")
    return lambda: pairs.message_hit_pairs(*streams, harness.folder, **options)


def test_stream_join_stores_each_row_once_without_streaming_state(spark, harness):
    message_rows = [
        {"message_id": n, "client_ref": f"r{n}", "created_at": at(n)}
        for n in range(100)
    ]
    hit_rows = [
        {"origin_id": n, "txn_ref": f"r{n}", "screened_at": at(n + 30)}
        for n in range(100)
    ]
    write_file(harness.root / "messages" / "1.parquet", "messages", message_rows)
    write_file(
        harness.root / "screening_hits" / "1.parquet", "screening_hits", hit_rows
    )
    job = make_pairs_job_factory(harness)()
    query = job.start()
    query.awaitTermination()
    assert_same_rows(job.result().select("message_id"), [(n,) for n in range(100)])
    assert not query.lastProgress.stateOperators
    assert (
        spark.read.parquet(
            f"{harness.folder}/history", recursiveFileLookup=True
        ).count()
        == 200
    )


@pytest.mark.parametrize("renamed", [False, True])
@pytest.mark.parametrize("step", ["history", "table"])
def test_stream_join_writes_pairs_exactly_once_after_mid_batch_crash(
    harness, monkeypatch, step, renamed
):
    make_job = make_pairs_job_factory(harness)
    original_rename = Folder.rename

    def rename_and_crash(folder, name, new_name):
        if renamed or not new_name.startswith(step):
            original_rename(folder, name, new_name)
        if new_name.startswith(step):
            raise RuntimeError("crashed on purpose")

    hit = {"origin_id": 1, "screened_at": at(1)}
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="crashed on purpose"
    ):
        patch.setattr(Folder, "rename", rename_and_crash)
        harness.deliver(
            make_job,
            messages=[{"message_id": 1, "created_at": at(0)}],
            screening_hits=[{**hit, "rule_id": 1}],
        )
    result_df = harness.deliver(make_job, screening_hits=[{**hit, "rule_id": 2}])
    assert_same_rows(result_df.select("message_id", "rule_id"), [(1, 1), (1, 2)])


def test_stream_join_matches_rows_in_compacted_history(harness, monkeypatch):
    monkeypatch.setattr("vigilist.streaming.jobs._FOLDERS_PER_MERGE", 2)
    make_job = make_pairs_job_factory(harness)
    assert harness.deliver(
        make_job, messages=[{"message_id": 9, "client_ref": "r"}]
    ).isEmpty()
    for n in range(4):
        message = {"message_id": n, "client_ref": "r", "created_at": at(59)}
        hit = {"rule_id": n, "txn_ref": "r", "screened_at": at(119)}
        result_df = harness.deliver(make_job, messages=[message], screening_hits=[hit])
    assert (harness.root / "job" / "history" / "0-3").is_dir()
    assert_same_rows(
        result_df.select("message_id", "rule_id"),
        [(m, n) for m in range(4) for n in range(4)],
    )


def test_existing_stateful_job_keeps_using_streaming_state(spark, harness):
    folder = Folder(spark, harness.folder)
    make_job = make_pairs_job_factory(harness)
    folder.publish_text("lanes.json", "[2, 2]")
    harness.deliver(make_job, messages=[{"message_id": 1, "created_at": at(0)}])
    assert (
        harness.deliver(
            make_job, screening_hits=[{"origin_id": 1, "screened_at": at(1)}]
        ).count()
        == 1
    )
    assert folder.has("checkpoint/state") and not folder.has("history")


def test_stream_join_rejects_max_lateness_when_history_exists(harness):
    harness.deliver(
        make_pairs_job_factory(harness),
        messages=[{"message_id": 1, "created_at": at(0)}],
    )
    with pytest.raises(ValueError, match="needs a new folder"):
        harness.deliver(make_pairs_job_factory(harness, max_lateness="1 day"))


def test_upsert_scans_stored_list_once_per_batch(spark, tmp_path):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    entry_rows = [
        {"entry_id": n, "list_name": "main", "entity_ref": str(n), "name": "Acme"}
        for n in range(50)
    ]
    entries = MAIN.entries_in(table(spark, "list_entries", entry_rows))
    target_table = SimpleNamespace(
        read=lambda: entries.mapInArrow(count_rows, entries.schema), highest_id=49
    )
    feed_row = {"name": "Acme", "version": "1", "name_bits": 1, "strength_bits": 2}
    batch_df = table(
        spark,
        "feed_names",
        [{**feed_row, "entity_id": entity_id} for entity_id in (7, 99)],
    )
    upserted_df = names.upserted_entries(
        batch_df, target_table, strength_mask=6, group_id=1, reserved_ids=0
    )
    assert_same_rows(
        upserted_df.select("entry_id", "entity_ref"), [(7, "7"), (50, "99")]
    )
    assert rows_scanned.value == len(entry_rows)


def test_upsert_never_deletes_entries_downgrades_versions_or_reassigns_ids(
    spark, harness, crash_after_next_upsert
):
    base_row = {
        "list_name": "main",
        "group_id": 1,
        "name": "Acme",
        "version": "5",
        "del_flag": "N",
    }
    rows = [
        {**base_row, "entry_id": 1, "entity_ref": "1", "del_flag": "Y"},
        {**base_row, "entry_id": 2, "entity_ref": "2"},
    ]
    entries = MAIN.entries_in(
        table(
            spark, "list_entries", [*rows, {**base_row, "entry_id": 70, "group_id": 2}]
        )
    )

    def make_job():
        return names.build_main_list_upsert_job(
            harness.stream("feed_names"), entries, 6, harness.folder
        )

    def make_quarantine_job():
        return names.build_name_quarantine_job(
            harness.stream("feed_names"), f"{harness.folder}/quarantine"
        )

    def make_feed_row(entity_id, version):
        return {
            "entity_id": entity_id,
            "name": "ACME",
            "version": version,
            "name_bits": 1,
            "strength_bits": 2,
        }

    with crash_after_next_upsert():
        harness.deliver(
            make_job,
            feed_names=[
                make_feed_row(1, "4"),
                make_feed_row(4, "7"),
                make_feed_row(None, "1"),
            ],
        )
    harness.deliver(make_job)
    result_df = harness.deliver(
        make_job, feed_names=[make_feed_row(3, "1"), make_feed_row(4, "6")]
    )
    assert_same_rows(
        result_df.select("entry_id", "entity_ref", "version", "del_flag"),
        [
            (1, "1", "5", "N"),
            (2, "2", "5", "N"),
            (71, "4", "7", "N"),
            (72, "3", "1", "N"),
        ],
    )
    assert_same_rows(
        harness.deliver(make_quarantine_job).select("column_name", "problem"),
        [("entity_id", "missing")],
    )


def test_streaming_upsert_matches_single_batch_result(spark, messy_dir):
    def normalize(text):
        return None if text is None else text.rstrip(" ").lower()

    with connect_duckdb(messy_dir) as connection:
        candidates = connection.sql(expected_sql("main_candidates")).fetchall()
        columns = "entry_id, group_id, entity_ref, name, version, del_flag"
        entries = connection.sql(
            f"SELECT {columns} FROM list_entries WHERE list_name = 'main'"
        ).fetchall()
    feed_versions = {
        (str(entity_id), normalize(name)): version
        for entity_id, name, version in candidates
    }
    inserts, expected = dict(feed_versions), []
    for entry_id, group_id, entity_ref, name, version, del_flag in entries:
        key = (normalize(entity_ref), normalize(name))
        if group_id == 1 and key in feed_versions:
            inserts.pop(key, None)
            expected.append(
                (
                    entry_id,
                    entity_ref,
                    key[1],
                    max(version or "", feed_versions[key]),
                    "N",
                )
            )
        elif group_id == 1:
            expected.append((entry_id, entity_ref, key[1], version, del_flag))
    expected += [("new", *key, version, "N") for key, version in inserts.items()]

    actual = queries.stream_main_list_upsert(spark, messy_dir).collect()
    max_existing_id = max(entries)[0]
    assert inserts and set(to_multiset(row[:1] for row in actual).values()) == {1}
    assert_same_rows(
        [("new" if row[0] > max_existing_id else row[0], *row[1:]) for row in actual],
        expected,
    )
