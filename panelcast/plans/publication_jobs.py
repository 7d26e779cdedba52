"""Jobs on when and how completely prices were published."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import publications
from panelcast.plans.oracle_sql import with_panel
from panelcast.plans.study import Study

# The last days of the months of 2024, the cutoffs of the rolling backtest.
CUTOFFS = tuple(dt.date(2024 + m // 12, m % 12 + 1, 1) - dt.timedelta(days=1) for m in range(1, 13))


def history_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each node's monthly history as known at every backtest cutoff, so that no late price leaks into it."""
    return publications.history_as_known(Study(spark, data_dir).parsed_prices, CUTOFFS)


HISTORY_AS_KNOWN_SQL = with_panel("""
, cuts AS (SELECT CAST(last_day(d) AS DATE) AS cutoff FROM generate_series(DATE '2024-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) t(d)),
known AS (SELECT cutoff, node_id, ds, y FROM valid JOIN cuts ON CAST(published_at AS DATE) <= cutoff
  QUALIFY row_number() OVER (PARTITION BY cutoff, node_id, ds ORDER BY published_at DESC, (y IS NOT NULL) DESC, y DESC) = 1),
thenm AS (SELECT cutoff, node_id, date_trunc('month', ds) AS ds, avg(y) AS y, count(y) AS n FROM known GROUP BY ALL)
SELECT c.cutoff, m.node_id, m.ds, t.y AS y_known, CAST(coalesce(t.n, 0) AS INTEGER) AS n_known, m.y AS y_final, m.n_days AS n_final
FROM monthly m JOIN cuts c ON m.ds <= c.cutoff LEFT JOIN thenm t ON t.cutoff = c.cutoff AND t.node_id = m.node_id AND t.ds = m.ds
""")


def feed_completeness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which daily prices the feed owed, delivered, left empty, restated or sent late, per market and month."""
    study = Study(spark, data_dir)
    return publications.feed_completeness(study.parsed_prices, study.table("price_nodes"))


FEED_COMPLETENESS_SQL = with_panel("""
, period AS (SELECT min(ds) AS lo, max(ds) AS hi FROM panel),
owed AS (SELECT node_id, iso3_code, CAST(unnest(generate_series(greatest(commissioned_on, lo),
    least(hi, coalesce(retired_on - 1, hi)), INTERVAL 1 DAY)) AS DATE) AS ds FROM price_nodes, period),
pubs AS (SELECT node_id, ds, count(DISTINCT published_at) AS k, min(published_at) AS first FROM valid GROUP BY 1, 2),
got AS (SELECT p.node_id, p.ds, p.y, k, date_diff('day', p.ds, CAST(first AS DATE)) AS delay FROM panel p JOIN pubs USING (node_id, ds)),
rows AS (SELECT coalesce(o.iso3_code, n.iso3_code) AS iso3_code, coalesce(o.ds, g.ds) AS d, o.ds IS NOT NULL AS exp,
    g.ds IS NOT NULL AS del, y, k, delay
  FROM owed o FULL JOIN got g ON o.node_id = g.node_id AND o.ds = g.ds LEFT JOIN price_nodes n ON n.node_id = g.node_id)
SELECT iso3_code, CAST(date_trunc('month', d) AS DATE) AS ds, count(*) FILTER (exp) AS n_expected, count(*) FILTER (exp AND del) AS n_delivered,
  count(y) FILTER (exp) AS n_priced, count(*) FILTER (exp AND k > 1) AS n_restated, count(*) FILTER (NOT exp) AS n_unexpected,
  CAST(max(delay) FILTER (exp AND del) AS INTEGER) AS max_delay_days,
  CASE WHEN count(*) FILTER (exp) > 0 THEN count(y) FILTER (exp) / count(*) FILTER (exp) END AS completeness
FROM rows GROUP BY 1, 2
""")
