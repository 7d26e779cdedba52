"""Readers: a CSV export of the raw feed reads back to the same rows as the Parquet table."""

from __future__ import annotations

from pyspark.sql import functions as F

from panelcast.runs import new_run_dir
from panelcast.sources import tables
from tests.oracle import assert_same


def test_csv_round_trip_of_raw_prices(spark, odd_dir):
    raw = tables.load(spark, odd_dir, "price_daily")
    out = new_run_dir(spark, "csv-test")
    raw.write.option("header", True).option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").option(
        "ignoreLeadingWhiteSpace", False
    ).option(
        "ignoreTrailingWhiteSpace", False
    ).csv(out)
    # Text files cannot tell an empty field from a missing one, so blank dates compare as blanks.
    blank = F.coalesce(F.col("price_date"), F.lit(""))
    back = tables.load_csv(spark, out, "price_daily").withColumn("price_date", blank)
    raw = raw.withColumn("price_date", blank)
    key = ["node_id", "price_date", "published_at", "source_file", "price_eur_mwhe", "remark"]
    assert_same(back, raw.toPandas(), key)
