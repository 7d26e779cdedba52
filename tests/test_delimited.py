"""Text files with awkward fields: nothing is lost, moved or changed."""

from __future__ import annotations

import pytest

from panelcast.runs import new_run_dir
from panelcast.sources import delimited

# Remarks made up for the test.
REMARKS = ['a, "quoted" one', "two\nlines", "carriage\r\nreturn\rhere", " blanks ", '"', "back\\slash", "x" * 40_000, "", None, "é, ü"]


def test_fields_survive_and_files_reconcile(spark):
    rows = [(str(i), "2024-01-02", "1.5", remark, "f1") for i, remark in enumerate(REMARKS)]
    rows += [("90", " 2024-1-2", "1", None, "f2"), ("91", None, "EUR 3", "no date", "f2"), ("92", "2024-02-30", None, None, "f2"),
             ("93", "2024-02-29", "EUR 3.5", "x", "f2"), ("94", "2024-03-01", None, None, "f2"), ("95", "2024-03-02", "NaN", None, "f2"),
             ("96", "2024-03-03", "-1e1", None, "f2"), ("97", "2024-03-03", "1d", None, "f3")]
    feed = spark.createDataFrame(rows, "node_id string, `Date` string, `Price (EUR/MWhe)` string, remark string, source_file string")
    feed = feed.selectExpr("*", "'Austria' as Country", "'AUT' as `ISO3 Code`", "'2024-03-04T05:06:07' as published_at")
    out = new_run_dir(spark, "feed-test")
    feed.write.options(**delimited.DELIMITED).csv(f"{out}/feed")
    report = {row.source_file: row for row in delimited.load_price_feed(spark, f"{out}/feed", out).collect()}
    loaded = {row.node_id: row for row in spark.read.parquet(f"{out}/loaded").collect()}
    assert [loaded[i].remark for i in range(len(REMARKS))] == REMARKS
    assert tuple(report["f2"])[1:5] == (7, 3, 3, 1) and report["f2"].mean_price == -10.0
    assert tuple(report["f3"])[1:] == (1, 0, 0, 1, None, None, None)
    rejected = {row.node_id: (row.price_eur_mwhe, row.reason) for row in spark.read.parquet(f"{out}/rejected").collect()}
    assert rejected == {"90": ("1", "bad_date"), "91": ("EUR 3", "bad_date"), "92": (None, "bad_date"), "93": ("EUR 3.5", "bad_price"), "97": ("1d", "bad_price")}


def test_wide_files_keep_each_value_with_its_model(spark):
    folder = new_run_dir(spark, "wide-test")
    first = spark.createDataFrame([(1, "2025-01-01", 1.0, None, 9.0), (2, "2025-01-01", 3.0, 4.0, 9.0)], "unique_id long, ds string, A double, `b.c` double, y double")
    first.write.options(**delimited.DELIMITED).csv(f"{folder}/base_daily_val")
    first.select("`b.c`", "ds", "A", "unique_id").write.options(**delimited.DELIMITED).csv(f"{folder}/ml_monthly_test")
    rows = delimited.import_wide_forecasts(spark, folder, f"{folder}-out").collect()
    assert {(r.node_id, r.model, r.yhat, r.family, r.frequency, r.split) for r in rows} == {
        (node, model, yhat, *labels)
        for labels in (("base", "D", "val"), ("ml", "MS", "test"))
        for node, model, yhat in ((1, "A", 1.0), (1, "b.c", None), (2, "A", 3.0), (2, "b.c", 4.0))
    }
    with pytest.raises(ValueError, match="base_daily_val"):
        delimited.read_wide_forecasts(spark, f"{folder}/ml_monthly_test")
