"""Hourly price messages to daily means, as a restartable Structured Streaming job.

Each micro-batch is merged into two Parquet tables partitioned by delivery day:

* a message table, which keeps every distinct ``msg_id`` once: a batch's messages are
  anti-joined against the stored messages of the days they touch, so a repeated
  message, even one arriving months later or in a replayed batch, is never stored
  twice;
* a day-update table, to which the batch appends the recomputed aggregate of every
  day it touched, tagged with the batch id. The daily result is the latest version of
  each day.

The stream keeps no per-key state of its own: what a batch needs is read from the
partitions of the days it touches. The result is therefore exact for any arrival
order and any cut of the stream into batches, and a restart from the checkpoint
replays at most the last batch, which changes nothing.

A message is late, and left out of the mean, when it arrives more than 48 hours after
the end of its delivery day; late messages are counted per day in ``n_late``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from panelcast.sources.tables import HOURLY_PRICES

MESSAGES = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("node_id", T.LongType()),
        T.StructField("delivery_start", T.TimestampNTZType()),
        T.StructField("price_eur_mwh", T.DoubleType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("late", T.BooleanType()),
        T.StructField("ds", T.DateType()),
    ]
)

DAY_UPDATES = T.StructType(
    [
        T.StructField("node_id", T.LongType()),
        T.StructField("ds", T.DateType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("n_hours", T.IntegerType()),
        T.StructField("n_late", T.IntegerType()),
        T.StructField("n_kept", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def mark_late(messages: DataFrame, grace_hours: int = 48) -> DataFrame:
    """Add the delivery day ``ds`` and ``late``: received after the day's end plus the grace period."""
    ds = F.to_date("delivery_start")
    day_end = F.date_add(ds, 1).cast("timestamp_ntz")
    late = F.col("received_at") > day_end + F.expr(f"interval {grace_hours} hours")
    return messages.select(*HOURLY_PRICES.fieldNames(), late.alias("late"), ds.alias("ds"))


def day_aggregates(messages: DataFrame) -> DataFrame:
    """Per node and day over distinct messages: mean kept price, kept hours, late and kept counts."""
    kept = ~F.col("late")
    return messages.groupBy("node_id", "ds").agg(
        F.avg(F.when(kept, F.col("price_eur_mwh"))).alias("y"),
        F.count_distinct(F.when(kept, F.col("delivery_start"))).cast("int").alias("n_hours"),
        F.count(F.when(F.col("late"), 1)).cast("int").alias("n_late"),
        F.count(F.when(kept, 1)).alias("n_kept"),
    )


def _stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def merge_batch(spark: SparkSession, batch: DataFrame, batch_id: int, messages_path: str, updates_path: str) -> None:
    """Store the batch's new messages and append the recomputed days it touched."""
    marked = mark_late(batch).dropDuplicates(["msg_id"]).persist()
    days = [r.ds for r in marked.select("ds").distinct().collect()]
    if days:
        stored = _stored(spark, messages_path, MESSAGES).filter(F.col("ds").isin(days))
        new = marked.join(stored.select("ds", "msg_id"), ["ds", "msg_id"], "left_anti")
        new.select(*MESSAGES.fieldNames()).repartition("ds", "node_id").write.mode("append").partitionBy("ds").parquet(
            messages_path
        )
        touched = _stored(spark, messages_path, MESSAGES).filter(F.col("ds").isin(days))
        day_aggregates(touched).withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(
            updates_path
        )
    marked.unpersist()


def start_hourly_stream(
    spark: SparkSession,
    source: str,
    messages_path: str,
    updates_path: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream from Parquet files at ``source`` into the message and day-update tables."""
    reader = spark.readStream.schema(HOURLY_PRICES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch.sparkSession, batch, batch_id, messages_path, updates_path)

    writer = reader.parquet(source).writeStream.option("checkpointLocation", checkpoint).foreachBatch(on_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def latest_days(updates: DataFrame) -> DataFrame:
    """The final row of every node-day: its version from the latest batch.

    Days with no kept message (only late ones) are left out. A grouped maximum of a
    struct led by the batch id picks the row, so partial maxima are combined map-side
    however many batches touched a day.
    """
    newest = F.max(F.struct("batch_id", "y", "n_hours", "n_late", "n_kept")).alias("v")
    latest = updates.groupBy("node_id", "ds").agg(newest).select("node_id", "ds", "v.*")
    return latest.filter(F.col("n_kept") > 0).select("node_id", "ds", "y", "n_hours", "n_late")


def read_days(spark: SparkSession, updates_path: str) -> DataFrame:
    return latest_days(_stored(spark, updates_path, DAY_UPDATES))


def daily_from_hourly(spark: SparkSession, source: str, run_dir: str) -> DataFrame:
    """Run the stream over everything available at ``source`` and return the daily table."""
    messages, updates = f"{run_dir}/messages", f"{run_dir}/day_updates"
    query = start_hourly_stream(spark, source, messages, updates, f"{run_dir}/checkpoint")
    query.awaitTermination()
    return read_days(spark, updates)
