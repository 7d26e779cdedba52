"""Storage jobs: split stores, reusable stages and the incremental price table."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.operators import panel, upsert
from panelcast.plans.oracle_sql import with_panel
from panelcast.plans.study import Study
from panelcast.runs import new_run_dir, store_root
from panelcast.sources import stores, tables
from panelcast.sources.stage import StageStore


def split_rows(study: Study) -> DataFrame:
    """Daily (``D``) and monthly (``MS``) panel rows with their split labels."""
    daily = panel.time_split(study.daily_panel, study.calendar).select(
        F.lit("D").alias("frequency"), "split", "node_id", "ds", "y"
    )
    monthly = study.monthly_panel.select(F.lit("MS").alias("frequency"), "split", "node_id", "ds", "y")
    return daily.unionByName(monthly)


def store_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, val and test splits of both frequencies, written by frequency and split and read back."""
    study = Study(spark, data_dir)
    out = new_run_dir(spark, "splits")
    stores.write_splits(spark, split_rows(study), out)
    return stores.read_splits(spark, out).select("frequency", "split", "node_id", "ds", "y")


STORE_SPLITS_SQL = with_panel(
    """SELECT 'D' AS frequency, CASE WHEN ds < DATE '2025-01-01' THEN 'train' WHEN ds < DATE '2025-12-23' THEN 'val'
  ELSE 'test' END AS split, node_id, ds, y FROM panel
UNION ALL SELECT 'MS', split, node_id, ds, y FROM monthly"""
)


def monthly_stage_params(study: Study) -> dict:
    return {
        "stage": "monthly_panel",
        "source": tables.table_path(study.data_dir, "price_daily"),
        "content": tables.content_digest(study.spark, study.data_dir, "price_daily"),
        "val_start": study.calendar.val_start,
        "val_end": study.calendar.val_end - dt.timedelta(days=1),
        "monthly_val_last": study.calendar.monthly_val_last,
    }


def stage_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly panel, read from its committed stage when the parameters match, else rebuilt."""
    study = Study(spark, data_dir)
    store = StageStore(spark, store_root(spark, "stages"))
    return store.reuse_or_compute(
        "monthly_panel",
        monthly_stage_params(study),
        lambda: study.monthly_panel,
        stores.write_monthly_panel,
        stores.read_monthly_panel,
    )


STAGE_REUSE_SQL = with_panel("SELECT node_id, ds, y, n_days, split FROM monthly")


PROGRESS = T.StructType(
    [
        T.StructField("batch", T.DateType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("checksum", T.StringType()),
        T.StructField("months", T.ArrayType(T.DateType())),
        T.StructField("version", T.StringType()),
        T.StructField("version_path", T.StringType()),
        T.StructField("quarantine_path", T.StringType()),
        T.StructField("committed_at", T.TimestampNTZType()),
    ]
)


def _committed(spark: SparkSession, log: str) -> DataFrame:
    try:
        return spark.read.schema(PROGRESS).json(log)
    except AnalysisException:
        return spark.createDataFrame([], PROGRESS)


def read_standing_table(spark: SparkSession, root: str, months: list | None = None) -> DataFrame:
    """The standing table: for each month, its rows in the latest committed version.

    Every committed version holds complete months, so the newest version of a month is
    the whole truth for it; versions that were written but never committed are not read.
    """
    log = _committed(spark, f"{root}/_progress")
    paths = [r[0] for r in log.select("version_path").distinct().collect()]
    if not paths:
        return spark.createDataFrame([], stores.STANDING).withColumn("version", F.lit(""))
    schema = T.StructType(stores.STANDING.fields + [T.StructField("version", T.StringType())])
    versions = spark.read.schema(schema).option("basePath", f"{root}/versions").parquet(*paths)
    if months is not None:
        versions = versions.filter(F.col("month").isin(months))
    # A month that lost its last row has no rows in its newest version, only an entry in the log.
    written = versions.select("month", "version").union(log.select(F.explode("months"), "version"))
    newest = written.groupBy("month").agg(F.max("version").alias("version"))
    return versions.join(F.broadcast(newest), ["month", "version"], "left_semi")


def _pending_batches(raw: DataFrame, log: DataFrame, most_rows: int) -> list[list]:
    """Publication days whose rows are not the ones last committed; ``revised`` if others were.

    Rows are compared by their number and a sum of their hashes, whatever their order.
    Consecutive days are committed together up to ``most_rows`` rows.
    """
    checksum = F.sum(F.xxhash64(*raw.columns).cast("decimal(20,0)")).cast("string")
    days = raw.groupBy(F.to_date("published_at").alias("batch")).agg(
        F.count(F.lit(1)).alias("n_rows"), checksum.alias("checksum")
    )
    last = log.groupBy("batch").agg(F.max_by(F.struct("n_rows", "checksum"), "version").alias("last"))
    changed = days.join(last, "batch", "left").filter(~F.col("last").eqNullSafe(F.struct("n_rows", "checksum")))
    commits: list[list] = []
    size = most_rows
    for day in changed.withColumn("revised", F.col("last").isNotNull()).orderBy("batch").collect():
        if size + day.n_rows > most_rows:
            commits.append([])
            size = 0
        commits[-1].append(day)
        size += day.n_rows
    return commits


def _published_on(days: list) -> Column:
    """Whether a standing row's value or first publication is from one of ``days``."""
    return F.to_date("published_at").isin(days) | F.to_date("first_published_at").isin(days)


def upsert_prices(spark: SparkSession, data_dir: str, root: str, rows_per_commit: int = 100_000_000) -> DataFrame:
    """Merge the raw feed into the standing table under ``root``, oldest publication days first.

    Days are the merge batches; as many are committed together as hold ``rows_per_commit``
    rows. They are read with a range filter on ``published_at`` that Parquet can prune by.
    The merged months go to a new version folder, and only after that write succeeds are its days recorded
    in the progress log with the version and quarantine folders. A later run merges the
    days that are not in the log, or not with the rows they have now: what the table holds from
    such a revised day is withdrawn and found anew from the whole feed. Every attempt writes folders of its own, so a run that
    stopped midway hinders no other, and nothing already written is changed or removed.
    """
    log_path = f"{root}/_progress"
    raw = tables.load(spark, data_dir, "price_daily")
    log = _committed(spark, log_path)
    number = log.select("version").distinct().count()
    for days in _pending_batches(raw, log, rows_per_commit):
        lo = dt.datetime.combine(days[0].batch, dt.time())
        hi = dt.datetime.combine(days[-1].batch, dt.time()) + dt.timedelta(days=1)
        part = panel.parse_price_rows(
            raw.filter((F.col("published_at") >= F.lit(lo)) & (F.col("published_at") < F.lit(hi)))
            .join(F.broadcast(spark.createDataFrame([(day.batch,) for day in days], "batch date")),
                  F.to_date("published_at") == F.col("batch"), "left_semi")
        )
        # Versions are compared as text: the number orders them, the rest keeps attempts apart.
        version = f"{number:08d}-{uuid.uuid4().hex}"
        number += 1
        quarantine_path = f"{root}/quarantine/version={version}"
        panel.quarantine_rows(part).write.mode("errorifexists").parquet(quarantine_path)
        incoming = upsert.batch_rows(part)
        revised = [day.batch for day in days if day.revised]
        touched = incoming.select("ds")
        if revised:
            withdrawn = read_standing_table(spark, root).filter(_published_on(revised)).select("node_id", "ds")
            touched = touched.union(withdrawn.select("ds"))
            every_row = upsert.batch_rows(panel.parse_price_rows(raw))
            incoming = incoming.union(every_row.join(withdrawn, ["node_id", "ds"], "left_semi").select(incoming.columns))
        months = [r.m for r in touched.select(F.trunc("ds", "month").alias("m")).distinct().collect()]
        stored = read_standing_table(spark, root, months).drop("month", "version")
        if revised:
            stored = stored.filter(~_published_on(revised))
        version_path = f"{root}/versions/version={version}"
        stores.write_standing_months(upsert.merge(stored, incoming), version_path)
        now = dt.datetime.now()
        records = [(day.batch, day.n_rows, day.checksum, months, version, version_path, quarantine_path, now) for day in days]
        spark.createDataFrame(records, PROGRESS).coalesce(1).write.mode("append").json(log_path)
    return read_standing_table(spark, root).select(*upsert.STANDING)


def upsert_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standing daily price table after merging every publication day of the feed."""
    return upsert_prices(spark, data_dir, new_run_dir(spark, "standing_prices"))


UPSERT_DAILY_PRICES_SQL = with_panel(
    """, firsts AS (SELECT node_id, ds, min(published_at) AS first_published_at,
  CAST(count(DISTINCT CAST(published_at AS DATE)) - 1 AS INTEGER) AS n_updates FROM valid GROUP BY 1, 2)
SELECT p.node_id, p.ds, p.y, p.published_at, f.first_published_at, f.n_updates
FROM panel p JOIN firsts f USING (node_id, ds)"""
)
