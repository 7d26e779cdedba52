"""DuckDB statements that restate what the panel jobs return, used to test them.

They run over views named after the tables. The shared common table expressions
below build the clean daily panel, the monthly panel and the regular histories the
way the Spark operators do, but in plain SQL.
"""

PANEL_CTES = r"""
parsed AS (
  SELECT *, regexp_replace(coalesce(price_date, ''), '^\s+|\s+$', '', 'g') AS t FROM price_daily
),
valid AS (
  SELECT node_id, CAST(try_strptime(t, '%Y-%m-%d') AS DATE) AS ds,
         CASE WHEN isnan(price_eur_mwhe) THEN NULL ELSE price_eur_mwhe END AS y,
         upper(regexp_replace(iso3_code, '^\s+|\s+$', '', 'g')) AS iso3_code, published_at
  FROM parsed
  WHERE regexp_matches(t, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND try_strptime(t, '%Y-%m-%d') IS NOT NULL
),
panel AS (
  SELECT node_id, ds, y, iso3_code, published_at, CAST(n_versions AS INTEGER) AS n_versions FROM (
    SELECT *, row_number() OVER (PARTITION BY node_id, ds
                ORDER BY published_at DESC, (y IS NOT NULL) DESC, y DESC, iso3_code DESC) AS rn,
           count(*) OVER (PARTITION BY node_id, ds) AS n_versions
    FROM valid) WHERE rn = 1
),
monthly AS (
  SELECT node_id, CAST(date_trunc('month', ds) AS DATE) AS ds, avg(y) AS y,
         CAST(count(y) AS INTEGER) AS n_days,
         CASE WHEN date_trunc('month', ds) < DATE '2025-01-01' THEN 'train'
              WHEN date_trunc('month', ds) <= DATE '2025-12-01' THEN 'val' ELSE 'test' END AS split
  FROM panel GROUP BY 1, 2, 5
),
day_bounds AS (
  SELECT node_id, min(ds) FILTER (WHERE y IS NOT NULL) AS lo, max(ds) AS hi
  FROM panel GROUP BY node_id HAVING min(ds) FILTER (WHERE y IS NOT NULL) IS NOT NULL
),
day_grid AS (
  SELECT node_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS ds FROM day_bounds
),
spine AS (
  SELECT g.node_id, g.ds, p.y,
         last_value(p.y IGNORE NULLS) OVER (PARTITION BY g.node_id ORDER BY g.ds
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS y_filled,
         p.y IS NULL AS is_filled
  FROM day_grid g LEFT JOIN panel p ON p.node_id = g.node_id AND p.ds = g.ds
),
month_bounds AS (
  SELECT node_id, min(ds) FILTER (WHERE y IS NOT NULL) AS lo, max(ds) AS hi
  FROM monthly GROUP BY node_id HAVING min(ds) FILTER (WHERE y IS NOT NULL) IS NOT NULL
),
month_grid AS (
  SELECT node_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS ds FROM month_bounds
),
mspine AS (
  SELECT g.node_id, g.ds, p.y,
         last_value(p.y IGNORE NULLS) OVER (PARTITION BY g.node_id ORDER BY g.ds
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS y_filled,
         p.y IS NULL AS is_filled
  FROM month_grid g LEFT JOIN monthly p ON p.node_id = g.node_id AND p.ds = g.ds
),
node_cal AS (
  SELECT n.node_id, m.calendar_code FROM price_nodes n JOIN markets m ON m.iso3_code = upper(trim(n.iso3_code))
),
hol AS (SELECT DISTINCT calendar_code, holiday_date FROM holiday_dates)
"""


def with_panel(select: str, recursive: bool = False) -> str:
    """A full statement: the shared panel expressions, then ``select``."""
    return ("WITH RECURSIVE " if recursive else "WITH ") + PANEL_CTES + "\n" + select
