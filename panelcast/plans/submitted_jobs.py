"""Jobs over submitted model forecasts: import, store, score, rank, select, diagnose, export."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.operators import diagnostics, forecast_table, selection
from panelcast.plans.oracle_sql import with_panel
from panelcast.plans.study import Study
from panelcast.runs import new_run_dir
from panelcast.sources import stores

# Families in the order their models are laid out side by side.
FAMILY_ORDER = ("base", "stat", "ml", "dl")


class Submissions(Study):
    """A study whose forecasts come from the ``external_forecasts`` submissions."""

    @cached_property
    def catalog(self) -> DataFrame:
        return self.table("model_catalog")

    @cached_property
    def submitted(self) -> DataFrame:
        """Normalised, deduplicated submissions with family and split, before actuals."""
        return forecast_table.import_submissions(self.table("external_forecasts"), self.catalog, self.calendar.val_start)

    @cached_property
    def imported(self) -> DataFrame:
        act = forecast_table.actuals(self.daily_panel)
        return forecast_table.attach_actuals(self.submitted, act)

    @cached_property
    def scores(self) -> DataFrame:
        return forecast_table.score(self.imported, forecast_table.family_sizes(self.catalog))

    @cached_property
    def board(self) -> DataFrame:
        return selection.leaderboard(self.scores)

    def model_names(self) -> list[str]:
        """Catalogued model names in family order, plain variants before lag variants."""
        rows = self.catalog.select("model", "family", "variant").collect()
        rank = {f: i for i, f in enumerate(FAMILY_ORDER)}
        rows = sorted(rows, key=lambda r: (rank.get(r.family, len(rank)), r.family, r.variant != "plain", r.model))
        return [r.model for r in rows]


IMPORT_COLUMNS = ["node_id", "family", "model", "frequency", "split", "issued_on", "ds", "yhat", "y"]


def import_submitted_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submitted forecasts, normalised and deduplicated, with family, split and actuals.

    The table is stored without actuals, partitioned by family, frequency and split
    (overwriting only the partitions loaded), so the write never builds the price panel;
    actuals are attached once, to the reloaded rows.
    """
    subs = Submissions(spark, data_dir)
    out = new_run_dir(spark, "imported_forecasts")
    stores.write_forecasts(subs.submitted, out)
    reloaded = stores.read_forecasts(spark, out)
    act = forecast_table.actuals(subs.daily_panel)
    return forecast_table.attach_actuals(reloaded, act).select(*IMPORT_COLUMNS)


def store_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write imported forecasts family by family, then reload them with actuals reattached.

    Each family is written on its own with dynamic partition overwrite, so rewriting one
    family's partitions leaves the others as they were.
    """
    subs = Submissions(spark, data_dir)
    out = new_run_dir(spark, "forecast_store")
    families = [r.family for r in subs.catalog.select("family").distinct().collect()]
    for family in sorted(families):
        stores.write_forecasts(subs.submitted.filter(F.col("family") == family), out)
    reloaded = stores.read_forecasts(spark, out)
    act = forecast_table.actuals(subs.daily_panel)
    return forecast_table.attach_actuals(reloaded, act).select(*IMPORT_COLUMNS)


def complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast rows of periods where the actual and every model of the family have values."""
    subs = Submissions(spark, data_dir)
    flagged = forecast_table.complete_flag(subs.imported, forecast_table.family_sizes(subs.catalog))
    return flagged.filter("complete").select("node_id", "family", "model", "frequency", "split", "ds", "yhat", "y")


def forecast_to_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily forecasts and actuals averaged per node, model, split and month."""
    subs = Submissions(spark, data_dir)
    daily = subs.imported.filter(F.col("frequency") == "D")
    return forecast_table.daily_to_monthly(daily).select(
        "node_id", "family", "model", "split", "ds", "yhat", "y", "n_yhat", "n_y"
    )


SCORE_COLUMNS = ["model", "family", "frequency", "split", "n_rows", "mae", "rmse", "mape", "wape"]


def score_submitted_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled scores per model, frequency and split, stored partitioned like the forecasts."""
    subs = Submissions(spark, data_dir)
    out = new_run_dir(spark, "metrics")
    stores.write_metrics(subs.scores, out)
    return stores.read_metrics(spark, out).select(*SCORE_COLUMNS)


def score_per_node(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores per node as well as per model, frequency and split."""
    subs = Submissions(spark, data_dir)
    per_node = forecast_table.score(subs.imported, forecast_table.family_sizes(subs.catalog), per_node=True)
    return per_node.select("node_id", *SCORE_COLUMNS)


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation scores of every family and frequency, best WAPE first."""
    return Submissions(spark, data_dir).board


def family_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each family's daily and monthly variants ranked together by MAPE."""
    return selection.family_leaderboard(Submissions(spark, data_dir).scores)


def top_n_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three best daily models by validation WAPE, ranked from 0."""
    return selection.top_n(Submissions(spark, data_dir).board, n=3, frequencies=("D",))


def top_n_per_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two best models of each family over both frequencies, capped by the smallest family."""
    return selection.top_n_per_family(Submissions(spark, data_dir).board, n=2, frequencies=("D", "MS"))


def winner_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts of the three best daily models, both splits, with ranks and metrics."""
    subs = Submissions(spark, data_dir)
    chosen = selection.top_n(subs.board, n=3, frequencies=("D",))
    return selection.winner_forecasts(chosen, subs.imported)


def wide_forecast_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly forecasts of all catalogued models side by side, keyed where a base model has a row."""
    subs = Submissions(spark, data_dir)
    monthly = subs.imported.filter(F.col("frequency") == "MS")
    return selection.wide_table(monthly, subs.model_names())


def residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation forecasts matched with actuals, with each residual."""
    return diagnostics.residuals(Submissions(spark, data_dir).imported)


def residual_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, sample spread and last matched date of each node and model's validation residuals."""
    return diagnostics.residual_stats(diagnostics.residuals(Submissions(spark, data_dir).imported))


def prediction_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every forecast with a 95% heuristic band that widens past the last matched date."""
    subs = Submissions(spark, data_dir)
    stats = diagnostics.residual_stats(diagnostics.residuals(subs.imported))
    return diagnostics.prediction_band(subs.imported, stats)


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winning daily model's validation pairs per node, with plot bounds."""
    subs = Submissions(spark, data_dir)
    winner = selection.top_n(subs.board, n=1, frequencies=("D",)).select("model", "frequency")
    res = diagnostics.residuals(subs.imported).join(F.broadcast(winner), ["model", "frequency"], "left_semi")
    return diagnostics.plot_bounds(res.select("node_id", "ds", "y", "yhat"))


def forecast_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly actuals and the three best daily models' validation forecasts for 2025."""
    subs = Submissions(spark, data_dir)
    chosen = selection.top_n(subs.board, n=3, frequencies=("D",))
    return diagnostics.overlay(
        subs.monthly_panel, subs.imported, chosen, dt.date(2025, 1, 1), dt.date(2026, 1, 1)
    ).select("node_id", "series", "ds", "value", "first_ds")


def _daily_winner(subs: Submissions) -> DataFrame:
    return selection.top_n(subs.board, n=1, frequencies=("D",)).select("model", "family", "frequency")


EXPORT_PERIOD = T.StructType(
    [
        T.StructField("node_id", T.LongType()),
        T.StructField("ds", T.DateType()),
        T.StructField("model", T.StringType()),
        T.StructField("yhat", T.DoubleType()),
    ]
)


def export_winner_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best daily model's test forecasts for January 2026, exported as CSV with a header."""
    subs = Submissions(spark, data_dir)
    fc = subs.imported.join(F.broadcast(_daily_winner(subs)), ["model", "family", "frequency"], "left_semi")
    rows = fc.filter(
        (F.col("split") == "test") & F.col("ds").between(F.lit(dt.date(2026, 1, 1)), F.lit(dt.date(2026, 1, 31)))
    ).select("node_id", "ds", "model", "yhat")
    out = new_run_dir(spark, "export_period")
    stores.write_csv(rows, out)
    return stores.read_csv(spark, out, EXPORT_PERIOD)


EXPORT_MONTHLY = T.StructType(
    [
        T.StructField("node_id", T.LongType()),
        T.StructField("ds", T.DateType()),
        T.StructField("model", T.StringType()),
        T.StructField("yhat", T.DoubleType()),
        T.StructField("n_days", T.IntegerType()),
    ]
)


def export_winner_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best daily model's 2026 test forecasts averaged per month, with the days behind each mean."""
    subs = Submissions(spark, data_dir)
    fc = subs.imported.join(F.broadcast(_daily_winner(subs)), ["model", "family", "frequency"], "left_semi")
    rows = (
        fc.filter((F.col("split") == "test") & (F.year("ds") == 2026))
        .groupBy("node_id", F.trunc("ds", "month").alias("ds"), "model")
        .agg(F.avg("yhat").alias("yhat"), F.count("yhat").cast("int").alias("n_days"))
    )
    out = new_run_dir(spark, "export_monthly")
    stores.write_csv(rows, out)
    return stores.read_csv(spark, out, EXPORT_MONTHLY)


EXPORT_CHAMPION = T.StructType(
    [
        T.StructField("node_id", T.LongType()),
        T.StructField("ds", T.DateType()),
        T.StructField("model", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("frequency", T.StringType()),
        T.StructField("yhat", T.DoubleType()),
        T.StructField("n_values", T.IntegerType()),
        T.StructField("wape", T.DoubleType()),
        T.StructField("leader_wape", T.DoubleType()),
    ]
)


def node_champion_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each node's own best model's forecasts of 2026 by month, beside what the overall leader scores there."""
    subs = Submissions(spark, data_dir)
    per_node = forecast_table.score(subs.imported, forecast_table.family_sizes(subs.catalog), per_node=True)
    champions = selection.node_champions(per_node, subs.board.filter("position = 1"))
    ahead = subs.submitted.filter("split = 'test' and year(ds) = 2026")
    keys = ["node_id", "model", "family", "frequency"]
    rows = ahead.join(champions, keys).groupBy(*keys, "wape", "leader_wape", F.trunc("ds", "month").alias("ds")).agg(
        F.avg("yhat").alias("yhat"), F.count("yhat").cast("int").alias("n_values")
    )
    out = new_run_dir(spark, "export_champions")
    stores.write_csv(rows.select(*EXPORT_CHAMPION.fieldNames()), out)
    return stores.read_csv(spark, out, EXPORT_CHAMPION)


def band_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often prices since July 2025 lie in the forecast bands that earlier months give."""
    return diagnostics.band_coverage(diagnostics.residuals(Submissions(spark, data_dir).imported), dt.date(2025, 7, 1))


def low_price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of days in 2026 that the best daily model puts below a node's lower quartile, with what they save."""
    subs = Submissions(spark, data_dir)
    fc = subs.submitted.filter("split = 'test' and year(ds) = 2026 and yhat is not null")
    chosen = fc.join(F.broadcast(_daily_winner(subs)), ["model", "family", "frequency"], "left_semi")
    return diagnostics.low_periods(chosen)


# DuckDB restatements of the submitted-forecast jobs, built on the shared panel expressions.
_SUBMITTED_CTES = """,
sub AS (SELECT node_id, lower(trim(model)) AS model, trim(frequency) AS frequency, issued_on, target_date AS ds,
  yhat, submitted_at, forecast_id FROM external_forecasts),
best AS (SELECT s.*, c.family, row_number() OVER (PARTITION BY s.node_id, s.model, s.frequency, s.issued_on, s.ds
  ORDER BY s.submitted_at DESC, s.forecast_id DESC) AS rn FROM sub s JOIN model_catalog c ON c.model = s.model),
imp AS (SELECT b.node_id, b.family, b.model, b.frequency,
  CASE WHEN b.issued_on < DATE '2025-01-01' THEN 'val' ELSE 'test' END AS split, b.issued_on, b.ds,
  CASE WHEN isnan(b.yhat) THEN NULL ELSE b.yhat END AS yhat,
  CASE WHEN b.frequency = 'MS' THEN m.y ELSE p.y END AS y
  FROM best b
  LEFT JOIN panel p ON b.frequency = 'D' AND p.node_id = b.node_id AND p.ds = b.ds
  LEFT JOIN monthly m ON b.frequency = 'MS' AND m.node_id = b.node_id AND m.ds = date_trunc('month', b.ds)
  WHERE b.rn = 1),
fsize AS (SELECT family, count(*) AS n FROM model_catalog GROUP BY 1),
tomonth AS (SELECT node_id, family, model, split, CAST(date_trunc('month', ds) AS DATE) AS ds, avg(yhat) AS yhat,
  avg(y) AS y, CAST(count(yhat) AS INTEGER) AS n_yhat, CAST(count(y) AS INTEGER) AS n_y
  FROM imp WHERE frequency = 'D' GROUP BY 1, 2, 3, 4, 5),
srows AS (SELECT node_id, family, model, frequency, split, ds, yhat, y FROM imp WHERE frequency = 'MS'
  UNION ALL SELECT t.node_id, family, model, 'D', t.split, t.ds, yhat, a.y FROM tomonth t
  JOIN (SELECT node_id, split, CAST(date_trunc('month', ds) AS DATE) AS ds, avg(y) AS y
    FROM (SELECT DISTINCT node_id, split, ds, y FROM imp WHERE frequency = 'D') GROUP BY 1, 2, 3) a USING (node_id, split, ds)),
flag AS (SELECT s.*, (s.y IS NOT NULL AND count(DISTINCT CASE WHEN s.yhat IS NOT NULL THEN s.model END) OVER (PARTITION BY s.node_id, s.ds, s.family, s.frequency, s.split)
  = f.n) AS complete FROM srows s LEFT JOIN fsize f ON f.family = s.family),
kept AS (SELECT *, CASE WHEN complete THEN abs(y - yhat) END AS e, CASE WHEN complete THEN abs(y) END AS ay FROM flag),
scores AS (SELECT model, family, frequency, split, count(e) AS n_rows, avg(e) AS mae, sqrt(avg(e * e)) AS rmse,
  avg(e / greatest(ay, 2.220446049250313e-16)) AS mape, CASE WHEN sum(ay) <> 0 THEN sum(e) / sum(ay) END AS wape
  FROM kept GROUP BY 1, 2, 3, 4),
board AS (SELECT CAST(row_number() OVER (ORDER BY wape ASC NULLS LAST, family, model, frequency) AS INTEGER) AS position,
  model, family, frequency, mae, rmse, mape, wape FROM scores WHERE split = 'val'),
top3 AS (SELECT CAST(row_number() OVER (ORDER BY position) - 1 AS INTEGER) AS rank, model, family, frequency,
  mae, rmse, mape, wape FROM board WHERE frequency IN ('D') QUALIFY rank < 3),
res AS (SELECT node_id, model, frequency, ds, yhat, y, yhat - y AS residual FROM imp
  WHERE split = 'val' AND y IS NOT NULL AND yhat IS NOT NULL),
rstats AS (SELECT node_id, model, frequency, count(*) AS n, stddev_samp(residual) AS sd, max(ds) AS last_ds
  FROM res GROUP BY 1, 2, 3)
"""


def submitted_sql(select: str) -> str:
    """A full statement over the imported forecasts, their scores and the shared panel expressions."""
    return with_panel(_SUBMITTED_CTES + select)


IMPORT_SUBMITTED_FORECASTS_SQL = submitted_sql(
    "SELECT node_id, family, model, frequency, split, issued_on, ds, yhat, y FROM imp"
)
COMPLETE_CASES_SQL = submitted_sql(
    """SELECT i.node_id, i.family, i.model, i.frequency, i.split, i.ds, i.yhat, i.y FROM imp i JOIN fsize f USING (family)
WHERE i.y IS NOT NULL
QUALIFY count(i.yhat) OVER (PARTITION BY i.node_id, i.ds, i.family, i.frequency, i.split) = f.n"""
)
FORECAST_TO_MONTHLY_SQL = submitted_sql("SELECT * FROM tomonth")
SCORE_SUBMITTED_FORECASTS_SQL = submitted_sql(
    "SELECT model, family, frequency, split, n_rows, mae, rmse, mape, wape FROM scores"
)
SCORE_PER_NODE_SQL = submitted_sql(
    """SELECT node_id, model, family, frequency, split, count(e) AS n_rows, avg(e) AS mae, sqrt(avg(e * e)) AS rmse,
  avg(e / greatest(ay, 2.220446049250313e-16)) AS mape, CASE WHEN sum(ay) <> 0 THEN sum(e) / sum(ay) END AS wape
FROM kept GROUP BY 1, 2, 3, 4, 5 HAVING count(e) > 0"""
)
LEADERBOARD_SQL = submitted_sql("SELECT * FROM board")
FAMILY_LEADERBOARD_SQL = submitted_sql(
    """SELECT family, CAST(row_number() OVER (PARTITION BY family ORDER BY mape ASC NULLS LAST, model, frequency) AS INTEGER) AS rank,
  model, frequency, mae, rmse, mape, wape FROM scores WHERE split = 'val'"""
)
TOP_N_MODELS_SQL = submitted_sql("SELECT * FROM top3")
TOP_N_PER_FAMILY_SQL = submitted_sql(
    """, b AS (SELECT *, row_number() OVER (PARTITION BY family ORDER BY position) AS inf,
  count(*) OVER (PARTITION BY family) AS fr FROM board WHERE frequency IN ('D', 'MS'))
SELECT CAST(row_number() OVER (ORDER BY position) - 1 AS INTEGER) AS rank, model, family, frequency, mae, rmse, mape, wape
FROM b WHERE inf <= least(2, (SELECT min(fr) FROM b))"""
)
WINNER_FORECASTS_SQL = submitted_sql(
    """SELECT t.rank, t.model, t.family, t.frequency, i.node_id, i.split, i.ds, i.yhat, i.y, t.mae, t.rmse, t.mape, t.wape
FROM top3 t JOIN imp i ON i.model = t.model AND i.frequency = t.frequency AND i.family = t.family"""
)
RESIDUALS_SQL = submitted_sql("SELECT * FROM res")
RESIDUAL_STATS_SQL = submitted_sql("SELECT * FROM rstats")
PREDICTION_INTERVAL_SQL = submitted_sql(
    """, b AS (SELECT i.node_id, i.model, i.frequency, i.split, i.ds, i.yhat,
  CASE WHEN r.sd > 0 AND i.yhat IS NOT NULL THEN 1.959963984540054 * r.sd
    * pow(1 + greatest(0, i.ds - r.last_ds) / greatest(1.0, r.n / 4.0), 0.25) END AS margin
  FROM imp i LEFT JOIN rstats r USING (node_id, model, frequency))
SELECT *, yhat - margin AS lo, yhat + margin AS hi FROM b"""
)
ACTUAL_VS_PREDICTED_SQL = submitted_sql(
    """SELECT r.node_id, r.ds, r.y, r.yhat, 0.9 * min(least(r.y, r.yhat)) OVER (PARTITION BY r.node_id) AS lo_bound,
  1.05 * max(greatest(r.y, r.yhat)) OVER (PARTITION BY r.node_id) AS hi_bound
FROM res r JOIN top3 t ON t.model = r.model AND t.frequency = r.frequency WHERE t.rank = 0"""
)
FORECAST_OVERLAY_SQL = submitted_sql(
    """, s AS (
  SELECT node_id, 'actual' AS series, ds, y AS value FROM monthly
    WHERE ds >= DATE '2025-01-01' AND ds < DATE '2026-01-01' AND y IS NOT NULL
  UNION ALL
  SELECT m.node_id, m.model, m.ds, m.yhat FROM tomonth m JOIN top3 t ON t.model = m.model AND t.frequency = 'D'
    WHERE m.split = 'val' AND m.ds >= DATE '2025-01-01' AND m.ds < DATE '2026-01-01'
  UNION ALL
  SELECT i.node_id, i.model, i.ds, i.yhat FROM imp i JOIN top3 t ON t.model = i.model AND t.frequency = 'MS'
    WHERE i.frequency = 'MS' AND i.split = 'val' AND i.ds >= DATE '2025-01-01' AND i.ds < DATE '2026-01-01')
SELECT node_id, series, ds, value, min(ds) OVER (PARTITION BY node_id, series) AS first_ds FROM s WHERE value IS NOT NULL"""
)
EXPORT_WINNER_PERIOD_SQL = submitted_sql(
    """SELECT i.node_id, i.ds, i.model, i.yhat FROM imp i JOIN top3 t ON t.model = i.model AND t.frequency = i.frequency
WHERE t.rank = 0 AND i.split = 'test' AND i.ds BETWEEN DATE '2026-01-01' AND DATE '2026-01-31'"""
)
EXPORT_WINNER_MONTHLY_SQL = submitted_sql(
    """SELECT i.node_id, CAST(date_trunc('month', i.ds) AS DATE) AS ds, i.model, avg(i.yhat) AS yhat,
  CAST(count(i.yhat) AS INTEGER) AS n_days
FROM imp i JOIN top3 t ON t.model = i.model AND t.frequency = i.frequency
WHERE t.rank = 0 AND i.split = 'test' AND year(i.ds) = 2026 GROUP BY 1, 2, 3"""
)
NODE_CHAMPION_SQL = submitted_sql(
    """, per AS (SELECT node_id, model, family, frequency, CASE WHEN sum(ay) <> 0 THEN sum(e) / sum(ay) END AS wape
  FROM kept WHERE split = 'val' GROUP BY 1, 2, 3, 4 HAVING count(e) > 0),
champion AS (SELECT * FROM per QUALIFY row_number() OVER (PARTITION BY node_id
  ORDER BY wape NULLS LAST, family, model, frequency) = 1),
lead AS (SELECT per.node_id, per.wape FROM per JOIN board b USING (model, family, frequency) WHERE b.position = 1)
SELECT i.node_id, CAST(date_trunc('month', i.ds) AS DATE) AS ds, i.model, i.family, i.frequency, avg(i.yhat) AS yhat,
  CAST(count(i.yhat) AS INTEGER) AS n_values, any_value(c.wape) AS wape, any_value(l.wape) AS leader_wape
FROM imp i JOIN champion c USING (node_id, model, family, frequency) LEFT JOIN lead l USING (node_id)
WHERE i.split = 'test' AND year(i.ds) = 2026 GROUP BY 1, 2, 3, 4, 5"""
)
BAND_COVERAGE_SQL = submitted_sql(
    """, s AS (SELECT node_id, model, frequency, count(*) AS n, stddev_samp(residual) AS sd, max(ds) AS last_ds
  FROM res WHERE ds < DATE '2025-07-01' GROUP BY 1, 2, 3),
t AS (SELECT r.*, 1.959963984540054 * s.sd * pow(1 + (r.ds - s.last_ds) / greatest(1.0, s.n / 4.0), 0.25) AS margin
  FROM res r JOIN s USING (node_id, model, frequency) WHERE r.ds >= DATE '2025-07-01' AND s.sd > 0)
SELECT model, frequency, CAST(date_trunc('month', ds) AS DATE) AS ds, count(*) AS n_tested,
  count(*) FILTER (abs(y - yhat) <= margin) AS n_inside, n_inside / n_tested AS coverage, avg(2 * margin) AS mean_width
FROM t GROUP BY 1, 2, 3"""
)
LOW_PRICE_PERIODS_SQL = submitted_sql(
    """, fc AS (SELECT i.node_id, i.ds, i.model, i.yhat FROM imp i JOIN top3 t ON t.model = i.model AND t.frequency = i.frequency
  WHERE t.rank = 0 AND i.split = 'test' AND year(i.ds) = 2026 AND i.yhat IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY i.node_id, i.ds ORDER BY i.issued_on DESC) = 1),
q AS (SELECT node_id, quantile_cont(yhat, 0.25) AS lo, avg(yhat) AS mean FROM fc GROUP BY 1),
low AS (SELECT fc.*, mean, ds - CAST(row_number() OVER (PARTITION BY node_id ORDER BY ds) AS INTEGER) AS run
  FROM fc JOIN q USING (node_id) WHERE yhat < lo)
SELECT node_id, min(ds) AS start_ds, max(ds) + 1 AS end_ds, CAST(count(*) AS INTEGER) AS n_days, any_value(model) AS model,
  avg(yhat) AS yhat, any_value(mean) - avg(yhat) AS saving FROM low GROUP BY node_id, run"""
)
