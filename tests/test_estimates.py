"""Tests that compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, floor, rand, sqrt, when

from tests.support import connect_duckdb, sample_dir
from vigilist.catalog import expected_sql
from vigilist.plans.screening import estimates, queries


@pytest.fixture(params=["sample", "messy"])
def data_dir(request, messy_dir):
    return sample_dir("sf0.1") if request.param == "sample" else messy_dir


def exact(data_dir, sql):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def test_approx_distinct_parties_are_within_five_percent(spark, data_dir):
    names_by_day = defaultdict(set)
    for created_at, name in exact(
        data_dir,
        f"SELECT created_at, name_key FROM ({expected_sql('transfer_parties')})",
    ):
        if created_at:
            names_by_day[created_at.date()].add(name)

    estimated = queries.approx_distinct_parties(spark, data_dir).collect()
    assert sorted(row.day for row in estimated) == sorted(names_by_day)
    for day, parties, parties_30d in estimated:
        names_30d = set().union(
            *[
                names
                for other_day, names in names_by_day.items()
                if 0 <= (day - other_day).days < 30
            ]
        )
        assert parties == pytest.approx(len(names_by_day[day]), rel=0.05, abs=2)
        assert parties_30d == pytest.approx(len(names_30d), rel=0.05, abs=2)


def test_delay_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    delay_expr = "epoch_us(screened_at) - epoch_us(created_at)"
    join_sql = f"messages JOIN screening_hits ON origin_id = message_id AND {delay_expr} IS NOT NULL"
    delays_sql = f"SELECT lower(rtrim(channel, ' ')), list_sort(list({delay_expr})) FROM {join_sql} GROUP BY 1"
    delays_by_channel = dict(exact(data_dir, delays_sql))

    estimated = queries.approx_screening_delay(spark, data_dir).collect()
    assert Counter(row.channel_key for row in estimated) == Counter(
        list(delays_by_channel)
    )
    for channel, hit_count, max_delay, *quantiles in estimated:
        delays = delays_by_channel[channel]
        assert (hit_count, max_delay) == (len(delays), delays[-1])
        for probability, value in zip((0.5, 0.95, 0.99), quantiles):
            assert value in delays
            assert bisect_right(delays, value) / hit_count >= probability - 0.005
            assert bisect_left(delays, value) / hit_count <= probability + 0.005


def assert_heavy_hitters_reported(reported, exact_counts: Counter):
    total = exact_counts.total()
    estimates_by_name = {row.name_key: row.hits for row in reported}
    assert {row.total_hits for row in reported} == {total}
    assert {
        name for name, count in exact_counts.items() if count > 0.002 * total
    } <= set(estimates_by_name)
    for name, estimate in estimates_by_name.items():
        assert exact_counts[name] >= 0.001 * total
        assert abs(estimate - exact_counts[name]) <= 0.001 * total


def test_frequent_names_are_reported(spark, data_dir):
    names = exact(
        data_dir,
        "SELECT lower(rtrim(detected_name, ' ')) FROM screening_hits WHERE detected_name NOT NULL",
    )
    reported = queries.approx_frequent_hit_names(spark, data_dir).collect()
    assert_heavy_hitters_reported(reported, Counter(name for (name,) in names))


def test_frequent_names_are_reported_when_sketch_capacity_is_exceeded(spark):
    rand_col = col("draw")
    name_col = (
        when(rand_col < 0.1, floor(sqrt(rand_col * 36_000)))
        .otherwise(col("id") + 100)
        .cast("string")
    )
    hits = (
        spark.range(300_000, numPartitions=5)
        .withColumn("draw", rand(1))
        .select(name_col.alias("detected_name"))
    )
    exact_counts = Counter(hits.toPandas()["detected_name"])
    assert (
        len(exact_counts) > 250_000
        and sum(count > 600 for count in exact_counts.values()) > 10
    )
    assert_heavy_hitters_reported(
        estimates.frequent_names(hits).collect(), exact_counts
    )
