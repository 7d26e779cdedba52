"""The hourly stream against DuckDB, and independence from batch cuts and restarts."""

from __future__ import annotations

import os

import pytest

from panelcast.plans import stream_jobs as S
from panelcast.runs import new_run_dir
from panelcast.streaming.hourly import read_days, start_hourly_stream
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_matches_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(S.hourly_to_daily_stream(spark, data_dir), duck(data_dir, S.HOURLY_TO_DAILY_STREAM_SQL), ["node_id", "ds"])


def test_check_matches_sql(spark, sf001):
    assert_same(S.hourly_vs_daily_check(spark, sf001), duck(sf001, S.HOURLY_VS_DAILY_CHECK_SQL), ["node_id", "ds"])


def _cut_feed(spark, odd_dir, pieces):
    """Copy the feed, in arrival order, into several files of a new folder."""
    from pyspark.sql import functions as F

    from panelcast.sources.tables import HOURLY_PRICES

    folder = new_run_dir(spark, "feed-pieces")
    rows = spark.read.schema(HOURLY_PRICES).parquet(os.path.join(odd_dir, "hourly_prices.parquet")).coalesce(1)
    rows = rows.withColumn("_i", F.monotonically_increasing_id()).cache()
    n = rows.count()
    size = -(-n // pieces)
    for i in range(pieces):
        part = rows.filter((F.col("_i") >= i * size) & (F.col("_i") < (i + 1) * size)).drop("_i")
        part.coalesce(1).write.parquet(f"{folder}/piece={i:03d}")
    rows.unpersist()
    return folder


def test_result_independent_of_batches_and_restart(spark, odd_dir):
    # The odd feed is not in arrival order, so batches also arrive out of order.
    expected = duck(odd_dir, S.HOURLY_TO_DAILY_STREAM_SQL)
    folder = _cut_feed(spark, odd_dir, 5)
    run = new_run_dir(spark, "stream-test")
    q = start_hourly_stream(spark, f"{folder}/piece=*", f"{run}/msgs", f"{run}/out", f"{run}/cp", max_files_per_trigger=1)
    q.awaitTermination()
    assert_same(read_days(spark, f"{run}/out"), expected, ["node_id", "ds"])
    # Restart on the same checkpoint: nothing is counted twice.
    q = start_hourly_stream(spark, f"{folder}/piece=*", f"{run}/msgs", f"{run}/out", f"{run}/cp", max_files_per_trigger=1)
    q.awaitTermination()
    assert_same(read_days(spark, f"{run}/out"), expected, ["node_id", "ds"])


def test_monitor_matches_sql_in_any_order_and_after_a_restart(spark, odd_dir):
    key = ["node_id", "model", "ds"]
    expected = duck(odd_dir, S.LIVE_FORECAST_MONITOR_SQL)
    assert len(expected)
    folder, run = _cut_feed(spark, odd_dir, 4), new_run_dir(spark, "monitor-test")
    S.monitor.in_force(S.Submissions(spark, odd_dir).submitted).write.parquet(f"{run}/in_force")
    for _ in range(2):
        query = S.monitor.start_monitor(spark, f"{folder}/piece=*", f"{run}/in_force", run, max_files_per_trigger=1)
        query.awaitTermination()
        assert_same(S.monitor.read_monitor(spark, run), expected, key)


def test_monitor_job_matches_sql(spark, sf001):
    assert_same(S.live_forecast_monitor(spark, sf001), duck(sf001, S.LIVE_FORECAST_MONITOR_SQL), ["node_id", "model", "ds"])
