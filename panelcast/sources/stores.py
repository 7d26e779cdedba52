"""Partitioned Parquet stores for panels, splits, forecasts and metrics.

Every store is written with Spark's commit protocol and read back with an explicit
schema, so a reader never infers types from whatever files happen to be present.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def spread(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Gather rows by the output partition columns before a partitioned write, in tasks of even size.

    A rebalance brings a month or split together but divides one that is too large for a
    task. It runs the plan behind ``df`` once, where range partitioning would run it a
    second time to sample its keys.
    """
    return df.hint("rebalance", *partition_cols)

DAILY_PANEL = T.StructType(
    [
        T.StructField("node_id", T.LongType()),
        T.StructField("ds", T.DateType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("iso3_code", T.StringType()),
        T.StructField("published_at", T.TimestampNTZType()),
        T.StructField("n_versions", T.IntegerType()),
        T.StructField("month", T.DateType()),
    ]
)

QUARANTINE = T.StructType(
    [
        T.StructField("node_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("iso3_code", T.StringType()),
        T.StructField("price_date", T.StringType()),
        T.StructField("price_eur_mwhe", T.DoubleType()),
        T.StructField("published_at", T.TimestampNTZType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("remark", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

MONTHLY_PANEL = T.StructType(
    [
        T.StructField("node_id", T.LongType()),
        T.StructField("ds", T.DateType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("n_days", T.IntegerType()),
        T.StructField("split", T.StringType()),
    ]
)


def write_daily_panel(panel: DataFrame, path: str) -> None:
    """Store the daily panel partitioned by month, so date-range reads prune files."""
    (
        spread(panel.withColumn("month", F.trunc("ds", "month")), "month")
        .write.mode("errorifexists")
        .partitionBy("month")
        .parquet(path)
    )


def read_daily_panel(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DAILY_PANEL).parquet(path).drop("month")


def write_quarantine(rows: DataFrame, path: str) -> None:
    rows.write.mode("errorifexists").parquet(path)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(QUARANTINE).parquet(path)


def write_monthly_panel(monthly: DataFrame, path: str) -> None:
    """Store the monthly panel partitioned by split."""
    spread(monthly, "split").write.mode("errorifexists").partitionBy("split").parquet(path)


def read_monthly_panel(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MONTHLY_PANEL).parquet(path).select("node_id", "ds", "y", "n_days", "split")

FORECASTS = T.StructType(
    [
        T.StructField("node_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("issued_on", T.DateType()),
        T.StructField("ds", T.DateType()),
        T.StructField("yhat", T.DoubleType()),
        T.StructField("family", T.StringType()),
        T.StructField("frequency", T.StringType()),
        T.StructField("split", T.StringType()),
    ]
)

METRICS = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("mae", T.DoubleType()),
        T.StructField("rmse", T.DoubleType()),
        T.StructField("mape", T.DoubleType()),
        T.StructField("wape", T.DoubleType()),
        T.StructField("family", T.StringType()),
        T.StructField("frequency", T.StringType()),
        T.StructField("split", T.StringType()),
    ]
)

FORECAST_PARTITIONS = ["family", "frequency", "split"]


def write_forecasts(forecasts: DataFrame, path: str) -> None:
    """Store forecasts without actuals, replacing only the family/frequency/split partitions written."""
    (
        spread(forecasts.select(*[f.name for f in FORECASTS.fields]), *FORECAST_PARTITIONS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*FORECAST_PARTITIONS)
        .parquet(path)
    )


def read_forecasts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FORECASTS).parquet(path)


def write_metrics(metrics: DataFrame, path: str) -> None:
    """Store a metrics table partitioned by family, frequency and split."""
    (
        metrics.select(*[f.name for f in METRICS.fields])
        .repartition(*FORECAST_PARTITIONS, "model")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*FORECAST_PARTITIONS)
        .parquet(path)
    )


def read_metrics(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(METRICS).parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """A delimited text export with a header line."""
    df.write.mode("errorifexists").option("header", True).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).option("header", True).option("enforceSchema", False).csv(path)

SPLIT_ROWS = T.StructType(
    [
        T.StructField("node_id", T.LongType()),
        T.StructField("ds", T.DateType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("frequency", T.StringType()),
        T.StructField("split", T.StringType()),
    ]
)
SPLIT_NAMES = ("train", "val", "test")


def write_splits(spark: SparkSession, rows: DataFrame, path: str, frequencies=("D", "MS")) -> None:
    """Store ``frequency, split, node_id, ds, y`` partitioned by frequency and split.

    Every split of every frequency is given a schema-only file as well, so a split
    with no rows still exists and reads back empty with the full schema.
    """
    data_cols = ["node_id", "ds", "y"]
    spread(rows.select(*data_cols, "frequency", "split"), "frequency", "split").write.mode(
        "errorifexists"
    ).partitionBy("frequency", "split").parquet(path)
    empty = spark.createDataFrame([], T.StructType([f for f in SPLIT_ROWS.fields if f.name in data_cols]))
    for freq in frequencies:
        for split in SPLIT_NAMES:
            empty.coalesce(1).write.mode("append").parquet(f"{path}/frequency={freq}/split={split}")


def read_splits(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SPLIT_ROWS).parquet(path)


STANDING = T.StructType(
    [
        T.StructField("node_id", T.LongType()),
        T.StructField("ds", T.DateType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("published_at", T.TimestampNTZType()),
        T.StructField("first_published_at", T.TimestampNTZType()),
        T.StructField("n_updates", T.IntegerType()),
        T.StructField("month", T.DateType()),
    ]
)


def read_standing(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STANDING).parquet(path)


def write_standing_months(rows: DataFrame, path: str) -> None:
    """Write complete months of the standing table, partitioned by month, to a new folder."""
    (
        spread(rows.withColumn("month", F.trunc("ds", "month")), "month")
        .write.mode("errorifexists")
        .partitionBy("month")
        .parquet(path)
    )

MODEL_FORECASTS = T.StructType(
    [
        T.StructField("node_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("step", T.IntegerType()),
        T.StructField("ds", T.DateType()),
        T.StructField("yhat", T.DoubleType()),
        T.StructField("family", T.StringType()),
        T.StructField("frequency", T.StringType()),
        T.StructField("split", T.StringType()),
    ]
)


def write_model_forecasts(forecasts: DataFrame, path: str) -> None:
    """Store forecasts without actuals, partitioned by family, frequency and split."""
    (
        spread(forecasts.select(*MODEL_FORECASTS.fieldNames()), *FORECAST_PARTITIONS)
        .write.mode("errorifexists")
        .partitionBy(*FORECAST_PARTITIONS)
        .parquet(path)
    )


def read_model_forecasts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MODEL_FORECASTS).parquet(path)
