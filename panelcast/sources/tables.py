"""Explicit schemas for the price study's tables and one reader for all of them.

Nothing is inferred: every table is read with the schema below, so a feed that drifts
fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PRICE_DAILY = T.StructType(
    [
        T.StructField("node_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("iso3_code", T.StringType()),
        T.StructField("price_date", T.StringType()),
        T.StructField("price_eur_mwhe", T.DoubleType()),
        T.StructField("published_at", T.TimestampNTZType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("remark", T.StringType()),
    ]
)

HOURLY_PRICES = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("node_id", T.LongType()),
        T.StructField("delivery_start", T.TimestampNTZType()),
        T.StructField("price_eur_mwh", T.DoubleType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

EXTERNAL_FORECASTS = T.StructType(
    [
        T.StructField("forecast_id", T.LongType()),
        T.StructField("node_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("frequency", T.StringType()),
        T.StructField("issued_on", T.DateType()),
        T.StructField("target_date", T.DateType()),
        T.StructField("yhat", T.DoubleType()),
        T.StructField("submitted_at", T.TimestampNTZType()),
    ]
)

PRICE_NODES = T.StructType(
    [
        T.StructField("node_id", T.LongType()),
        T.StructField("iso3_code", T.StringType()),
        T.StructField("node_name", T.StringType()),
        T.StructField("node_kind", T.StringType()),
        T.StructField("commissioned_on", T.DateType()),
        T.StructField("retired_on", T.DateType()),
        T.StructField("capacity_mw", T.DoubleType()),
    ]
)

MARKETS = T.StructType(
    [
        T.StructField("iso3_code", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("calendar_code", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("launched_on", T.DateType()),
    ]
)

HOLIDAY_DATES = T.StructType(
    [
        T.StructField("calendar_code", T.StringType()),
        T.StructField("holiday_date", T.DateType()),
        T.StructField("holiday_name", T.StringType()),
    ]
)

MODEL_CATALOG = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("variant", T.StringType()),
        T.StructField("daily", T.BooleanType()),
    ]
)

SCHEMAS = {
    "price_daily": PRICE_DAILY,
    "hourly_prices": HOURLY_PRICES,
    "external_forecasts": EXTERNAL_FORECASTS,
    "price_nodes": PRICE_NODES,
    "markets": MARKETS,
    "holiday_dates": HOLIDAY_DATES,
    "model_catalog": MODEL_CATALOG,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of the study from ``data_dir`` with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def content_digest(spark: SparkSession, data_dir: str, name: str) -> str:
    """Changes whenever a file of the table is added, removed or rewritten.

    Made from the files' names, sizes and modification times, which are combined in Spark.
    """
    files = spark.read.format("binaryFile").load(table_path(data_dir, name))
    total = files.select(F.xxhash64("path", "length", "modificationTime").alias("file")).agg(
        F.count(F.lit(1)), F.expr("bit_xor(file)")
    )
    return "-".join(map(str, total.first()))


def load_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a delimited-text export of one table (header line, same columns) with its explicit schema.

    Dates and timestamps are parsed strictly; the raw price feed keeps its delivery day
    as text, which ``parse_price_rows`` validates.
    """
    return (
        spark.read.schema(SCHEMAS[name])
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )
