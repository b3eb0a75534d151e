"""Tests for the CLI, run in-process with the test Spark session."""

from datetime import datetime

import pytest

from tests.support import assert_same_rows, write_file, write_tables
from vigilist.cli import main

NAME_ROW = {
    "entity_id": 1,
    "name": "Acme",
    "version": "20260101",
    "name_bits": 1,
    "strength_bits": 2,
}


def test_sync_then_rollback_then_as_of_query(spark, tmp_path, capsys):
    data_dir = write_tables(tmp_path / "data", feed_names=[NAME_ROW])
    store_dir = str(tmp_path / "store")
    options = [
        "--time",
        "2026-07-01T02:00+02:00",
        "--zone",
        "Europe/Oslo",
        "--actor",
        "robot",
        "--groups",
        "5",
    ]
    assert main(["sync", "--data", data_dir, "--store", store_dir, *options]) == 0
    capsys.readouterr()

    assert main(["runs", "--store", store_dir]) == 0
    run_id = capsys.readouterr().out.split("\t")[1]
    assert (
        main(
            ["rollback", "--store", store_dir, "--run", run_id, "--time", "2026-07-02"]
        )
        == 0
    )
    assert (
        main(
            [
                "export",
                "main",
                "--log",
                "--store",
                store_dir,
                "--output",
                f"{tmp_path}/log",
                "--format",
                "csv",
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "as-of",
                "--store",
                store_dir,
                "--time",
                "2026-07-01T12:00",
                "--output",
                f"{tmp_path}/past",
            ]
        )
        == 0
    )

    assert_same_rows(
        spark.read.csv(f"{tmp_path}/log", header=True).select("action_code"),
        [("01",), ("03",)],
    )
    as_of_df = spark.read.parquet(f"{tmp_path}/past").select(
        "group_id", "del_flag", "created_by", "created_at"
    )
    assert_same_rows(as_of_df, [(5, "N", "robot", datetime(2026, 7, 1, 2))])


def test_query_accepts_typed_parameters(spark, tmp_path):
    timestamps = [datetime(2020, 1, 1), datetime(2021, 1, 1)]
    rows = [
        {"message_id": n, "created_at": timestamp, "payload": "URGENT"}
        for n, timestamp in enumerate(timestamps)
    ]
    options = [
        "--data",
        write_tables(tmp_path / "data", messages=rows),
        "--output",
        f"{tmp_path}/found",
    ]
    options += ["--set", "since=2020-06-01", "--set", "keywords=late,urgent"]
    assert main(["query", "search_message_payloads", *options]) == 0
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/found"), [(None, timestamps[1], "URGENT")]
    )


def test_backfill_then_verify(spark, tmp_path, capsys):
    path_options = [
        "--data",
        write_tables(tmp_path / "data", feed_names=[NAME_ROW]),
        "--store",
        f"{tmp_path}/store",
    ]
    assert main(["backfill", *path_options, "--times", "2026-01-01", "2025-12-31"]) == 0
    pre_delivery_run_id, delivery_run_id = capsys.readouterr().out.split()
    for run_id, expect_insert in [
        (pre_delivery_run_id, False),
        (delivery_run_id, True),
    ]:
        assert main(["verify", *path_options, "--run", run_id]) == 0
        assert (
            "|new|insert|true|1|" in capsys.readouterr().out.replace(" ", "")
        ) == expect_insert


@pytest.mark.parametrize(
    ("job", "telling_column"),
    [
        ("intake", "status"),
        ("keyword-alerts", "occurrences"),
        ("listed-parties", "first_entry_id"),
        ("pairs", "screened_at"),
        ("distinct-hits", "txn_ref"),
        ("hourly-hits", "hour_start"),
        ("bursts", "first_at"),
        ("names", "entity_ref"),
    ],
)
def test_streaming_job_processes_input_files(
    spark, configured, tmp_path, job, telling_column
):
    configured({"spark.sql.shuffle.partitions": "1"})
    # Synthetic test payload.
    event_time = datetime(2026, 1, 1)
    payload = "<CdtTrfTxInf><Dbtr><Nm>Acme</Nm></CdtTrfTxInf>False Hit</Document>"
    input_rows = {
        "messages": {"message_id": 7, "created_at": event_time, "payload": payload},
        "screening_hits": {
            "origin_id": 7,
            "screened_at": event_time,
            "detected_name": "Acme",
        },
        "feed_names": NAME_ROW,
    }
    for table, row in input_rows.items():
        write_file(tmp_path / "in" / table / "1.parquet", table, [row])
    list_entry = {
        "entry_id": 1,
        "list_name": "ownership",
        "name": "Acme",
        "del_flag": "N",
    }
    data_dir = write_tables(tmp_path / "data", list_entries=[list_entry])

    assert (
        main(
            [
                "stream",
                job,
                "--inbox",
                f"{tmp_path}/in",
                "--data",
                data_dir,
                "--output",
                f"{tmp_path}/out",
            ]
        )
        == 0
    )
    output_df = spark.read.parquet(
        *map(str, (tmp_path / "out" / "table").rglob("part-*.parquet"))
    )
    assert output_df.select(telling_column).count() == 1


def test_queries_are_listed_with_their_parameters(capsys):
    assert main(["queries"]) == 0
    assert (
        "recent_screening_hits [since] [reference_text] [row_count]"
        in capsys.readouterr().out
    )


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["query", "nothing"], "there is no query nothing"),
        (["query", "top_n", "--set", "colour=red"], "no parameter colour"),
        (["query", "main_changes"], "strength_mask is missing"),
    ],
)
def test_invalid_input_fails_with_error_message(
    spark, tmp_path, capsys, arguments, complaint
):
    assert main([*arguments, "--data", write_tables(tmp_path, sync_settings=[])]) == 1
    assert complaint in capsys.readouterr().err


def test_export_of_missing_store_fails_without_writing_output(spark, tmp_path, capsys):
    assert (
        main(
            ["export", "main", "--store", str(tmp_path), "--output", f"{tmp_path}/out"]
        )
        == 1
    )
    assert "no main list is stored" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()
