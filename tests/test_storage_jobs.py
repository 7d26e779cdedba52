"""Split stores, reusable stages and the incremental price table."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelcast.plans import storage_jobs as S
from panelcast.plans.study import Study
from panelcast.runs import new_run_dir
from panelcast.sources import stores, tables
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_store_splits_round_trip(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = S.store_splits(spark, data_dir)
    assert_same(got, duck(data_dir, S.STORE_SPLITS_SQL), ["frequency", "node_id", "ds"])


def test_empty_split_keeps_schema(spark, sf001):
    out = new_run_dir(spark, "splits-test")
    stores.write_splits(spark, S.split_rows(Study(spark, sf001)), out)
    empty = spark.read.parquet(f"{out}/frequency=D/split=test")
    assert empty.count() == 0 and set(empty.columns) == {"node_id", "ds", "y"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_upsert_matches_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(S.upsert_daily_prices(spark, data_dir), duck(data_dir, S.UPSERT_DAILY_PRICES_SQL), ["node_id", "ds"])


def feed(spark, rows):
    """A small price feed made up for the tests: (delivery day, price, publication time)."""
    data = [(1, "A", "AAA", day, price, dt.datetime.fromisoformat(at), "f", None) for day, price, at in rows]
    return spark.createDataFrame(data, tables.SCHEMAS["price_daily"])


def standing(spark, folder, root):
    return {(str(r.ds), r.y, r.n_updates) for r in S.upsert_prices(spark, folder, root, rows_per_commit=1).collect()}


def test_upsert_merges_batches_that_arrive_in_a_committed_year(spark):
    folder, root = new_run_dir(spark, "feed"), new_run_dir(spark, "standing-test")
    path = tables.table_path(folder, "price_daily")
    feed(spark, [("2025-01-01", 1.0, "2025-01-02 00:00"), ("2025-01-02", 2.0, "2025-01-03 00:00")]).write.parquet(path)
    assert standing(spark, folder, root) == {("2025-01-01", 1.0, 0), ("2025-01-02", 2.0, 0)}
    # A new day, and a late row of a day that was merged before.
    feed(spark, [("2025-01-01", 5.0, "2025-02-01 00:00"), ("2025-01-03", 3.0, "2025-01-03 10:00")]).write.mode("append").parquet(path)
    grown = {("2025-01-01", 5.0, 1), ("2025-01-02", 2.0, 0), ("2025-01-03", 3.0, 0)}
    assert standing(spark, folder, root) == grown
    versions = spark.read.json(f"{root}/_progress").select("version").distinct().count()
    assert standing(spark, folder, root) == grown
    assert spark.read.json(f"{root}/_progress").select("version").distinct().count() == versions == 4


def test_upsert_follows_a_day_republished_with_as_many_rows(spark):
    root = new_run_dir(spark, "standing-test")

    def published(*rows):
        folder = new_run_dir(spark, "feed")
        feed(spark, rows).write.parquet(tables.table_path(folder, "price_daily"))
        return standing(spark, folder, root)

    early = ("2025-01-01", 1.0, "2025-01-02 00:00")
    assert published(early, ("2025-01-01", 9.0, "2025-01-03 00:00")) == {("2025-01-01", 9.0, 1)}
    # The later price is corrected downwards, then turns out to be another month's, then comes back.
    assert published(early, ("2025-01-01", 4.0, "2025-01-03 00:00")) == {("2025-01-01", 4.0, 1)}
    moved = {("2025-01-01", 1.0, 0), ("2025-03-01", 4.0, 0)}
    assert published(early, ("2025-03-01", 4.0, "2025-01-03 00:00")) == moved
    assert published(early, ("2025-01-01", 9.0, "2025-01-03 00:00")) == {("2025-01-01", 9.0, 1)}


def test_upsert_restarts_after_a_stop_in_mid_write(spark, monkeypatch):
    folder, root = new_run_dir(spark, "feed"), new_run_dir(spark, "standing-test")
    rows = [("2024-05-01", 1.0, "2024-05-02 00:00"), ("2025-01-02", 2.0, "2025-01-03 00:00")]
    feed(spark, rows).write.parquet(tables.table_path(folder, "price_daily"))
    write = stores.write_standing_months

    def stopped(rows, path):
        write(rows.limit(0), path)
        raise RuntimeError("stopped")

    monkeypatch.setattr(stores, "write_standing_months", stopped)
    with pytest.raises(RuntimeError, match="stopped"):
        S.upsert_prices(spark, folder, root)
    monkeypatch.setattr(stores, "write_standing_months", write)
    assert standing(spark, folder, root) == {("2024-05-01", 1.0, 0), ("2025-01-02", 2.0, 0)}


def test_a_grown_feed_recomputes_the_stage(spark):
    folder = new_run_dir(spark, "feed")
    path = tables.table_path(folder, "price_daily")
    feed(spark, [("2024-01-01", 1.0, "2024-01-02 00:00")]).write.parquet(path)
    assert S.stage_reuse(spark, folder).count() == 1
    feed(spark, [("2024-02-01", 1.0, "2024-02-02 00:00")]).write.mode("append").parquet(path)
    assert S.stage_reuse(spark, folder).count() == 2


def test_a_partitioned_write_runs_its_plan_once(spark):
    calls = spark.sparkContext.accumulator(0)

    def fit(pdf):
        calls.add(1)
        return pdf

    rows = spark.range(12).selectExpr("id as node_id", "id % 2 as split").groupBy("node_id").applyInPandas(fit, "node_id long, split long")
    stores.spread(rows, "split").write.partitionBy("split").parquet(new_run_dir(spark, "spread-test"))
    assert calls.value == 12


def test_uncommitted_version_is_ignored(spark, sf001):
    root = new_run_dir(spark, "standing-partial")
    first = S.upsert_prices(spark, sf001, root).toPandas()
    # A version folder written without a progress record, as a stopped run would leave it.
    S.read_standing_table(spark, root).drop("version").limit(5).withColumn("y", F.lit(-999.0)).write.partitionBy(
        "month").parquet(f"{root}/versions/version=99999")
    again = S.read_standing_table(spark, root).select(*first.columns).toPandas()
    key = ["node_id", "ds"]
    assert first.sort_values(key).reset_index(drop=True).equals(again.sort_values(key).reset_index(drop=True))
