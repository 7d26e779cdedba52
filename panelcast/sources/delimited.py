"""Files as users hold them: the raw delimited price feed, and forecasts with one column per model."""

from __future__ import annotations

import os
import re
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.panel import clean_price, parse_price_rows

# A field may hold delimiters, line breaks and doubled quotes, and keeps its blanks. Rows end with \n alone.
DELIMITED = {
    "header": True, "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}
# Headings of the feed that differ from the names of the price table.
FEED_HEADINGS = {"Country": "country", "ISO3 Code": "iso3_code", "Date": "price_date", "Price (EUR/MWhe)": "price_eur_mwhe"}
NUMBER = r"^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)\s*$"
FILE_SET = re.compile(r"(?P<family>[a-z]+)_(?P<frequency>daily|monthly)_(?P<split>train|val|test)")
FREQUENCY = {"daily": "D", "monthly": "MS"}


def read_delimited(spark: SparkSession, path: str) -> DataFrame:
    """Every field as text, under the names in the header; an empty field is null, a quoted one ("") is not.

    Files are read whole by a task, since a line break may be part of a field: feeds arrive as many files.
    Files whose headers differ are refused, so no value can move to another column.
    """
    # No text stands for null; by default an empty one would.
    return spark.read.options(**DELIMITED, multiLine=True, enforceSchema=False, nullValue="\x01").csv(path)


def read_price_feed(spark: SparkSession, path: str) -> DataFrame:
    """The feed's rows as received, with ``ds``, ``price`` and ``reason``: bad_date, bad_price or null.

    An empty price is null and a NaN a number; any other text that is not a number is a bad price.
    """
    raw = read_delimited(spark, path).withColumnsRenamed(FEED_HEADINGS)
    text = F.when(F.trim("price_eur_mwhe") != "", F.col("price_eur_mwhe"))
    number = F.when(text.rlike(NUMBER), text.try_cast("double"))
    bad_price = F.when(text.isNotNull() & number.isNull(), F.lit("bad_price"))
    dated = parse_price_rows(raw)
    reason = F.when(F.col("reason").isNotNull(), F.lit("bad_date")).otherwise(bad_price)
    return dated.withColumn("price", number).withColumn("reason", reason)


def load_price_feed(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Load a delimited price feed into typed and rejected rows, and account for every feed file.

    ``<out_dir>/loaded`` gets the price table's columns with ``ds``; ``<out_dir>/rejected`` the others as
    received, with their reason. The files are parsed once; the account is drawn from what was written.
    """
    rows = read_price_feed(spark, path)
    rows.write.partitionBy("reason").parquet(f"{out_dir}/parsed")
    parsed = spark.read.schema(rows.schema).parquet(f"{out_dir}/parsed")
    typed = parsed.filter("reason is null").select(
        F.col("node_id").cast("long"), "country", "iso3_code", "ds", F.col("price").alias("price_eur_mwhe"),
        F.col("published_at").cast("timestamp_ntz"), "source_file", "remark",
    )
    typed.write.parquet(f"{out_dir}/loaded")
    parsed.filter("reason is not null").drop("ds", "price").write.parquet(f"{out_dir}/rejected")
    loaded = F.col("reason").isNull()
    return parsed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(loaded).alias("n_loaded"),
        F.count_if(F.col("reason") == "bad_date").alias("n_bad_date"),
        F.count_if(F.col("reason") == "bad_price").alias("n_bad_price"),
        F.min(F.when(loaded, F.col("ds"))).alias("first_ds"), F.max(F.when(loaded, F.col("ds"))).alias("last_ds"),
        F.avg(F.when(loaded, clean_price(F.col("price")))).alias("mean_price"),
    )


def _long(wide: DataFrame, family: Column, frequency: Column, split: Column) -> DataFrame:
    """One row per row and model column of ``wide``; every column but unique_id, ds and y is a model."""
    models = [name for name in wide.columns if name not in ("unique_id", "ds", "y")]
    values = F.array(*[F.struct(F.lit(name).alias("model"), F.col(f"`{name}`").cast("double").alias("yhat")) for name in models])
    return wide.select(
        F.col("unique_id").cast("long").alias("node_id"), F.to_date("ds").alias("ds"), F.inline(values),
        family.alias("family"), frequency.alias("frequency"), split.alias("split"),
    )


def read_wide_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """(node_id, ds, model, yhat, family, frequency, split) from all file sets in ``folder``.

    A file set is a folder or file named like ``base_daily_val``; its name says what it holds and its own
    header which models. An empty value gives a row with a null yhat.
    """
    # Only names are read here; there are as many sets as families, frequencies and splits.
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder).select("path")
    root = re.escape(os.path.basename(folder.rstrip("/")))
    entry = F.regexp_extract("path", rf"/{root}/([^/]+)", 1)
    sets = [unquote(row[0]) for row in files.select(entry).distinct().collect()]
    parts = []
    for name in sorted(sets):
        if found := FILE_SET.match(name):
            labels = F.lit(found["family"]), F.lit(FREQUENCY[found["frequency"]]), F.lit(found["split"])
            parts.append(_long(read_delimited(spark, f"{folder}/{name}"), *labels))
    if not parts:
        raise ValueError(f"no forecast files named like base_daily_val in {folder}")
    return reduce(DataFrame.unionByName, parts)


def import_wide_forecasts(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Store the forecasts of wide files as one long table by family, frequency and split, and return it."""
    rows = read_wide_forecasts(spark, folder)
    rows.write.partitionBy("family", "frequency", "split").parquet(out_dir)
    return spark.read.schema(rows.schema).parquet(out_dir)
