"""Test the DataFrame helpers shared by the operators."""

import pytest

from tests.support import frame
from vigilist.concurrency import run_concurrently
from vigilist.llm.frames import collect_top_rows, settle


@pytest.mark.parametrize(
    ("limit", "expected"),
    [(0, []), (2, [900]), (4, [900, 50, 50]), (5, [900, 50, 50, 1, 1])],
)
def test_collect_top_rows_respects_limit_without_splitting_ties(spark, limit, expected):
    top_rows, is_complete = collect_top_rows(
        frame(spark, "weight bigint", [(1,), (50,), (900,), (50,), (1,)]),
        "weight",
        limit,
    )
    assert sorted(
        top_rows["weight"].to_pylist(), reverse=True
    ) == expected and is_complete == (len(expected) == 5)


def test_concurrent_settle_calls_restore_session_config(spark, configured):
    settings = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "false"}
    settings["spark.sql.execution.arrow.maxBytesPerBatch"] = "77m"
    configured(settings)
    run_concurrently(spark, [lambda: settle(spark.range(10))] * 6)
    assert {name: spark.conf.get(name) for name in settings} == settings
