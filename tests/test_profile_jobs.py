"""Profile jobs against DuckDB, and approximate quartiles against their stated rank error."""

from __future__ import annotations

import bisect

import pytest

from panelcast.operators import profiles
from panelcast.plans import profile_jobs as P
from tests.oracle import assert_same, duck

CASES = {
    "month_profile": (P.month_profile, P.MONTH_PROFILE_SQL, ["node_id", "month"]),
    "year_profile": (P.year_profile, P.YEAR_PROFILE_SQL, ["node_id", "year"]),
    "histogram": (P.histogram, P.HISTOGRAM_SQL, ["node_id", "bin"]),
    "box_stats": (P.box_stats, P.BOX_STATS_SQL, ["node_id"]),
    "month_year_pivot": (P.month_year_pivot, P.MONTH_YEAR_PIVOT_SQL, ["node_id", "month"]),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, folder):
    fn, sql, key = CASES[name]
    data_dir = f"{data_root}/{folder}"
    assert_same(fn(spark, data_dir), duck(data_dir, sql), key, rtol=1e-7, atol=1e-7)


def test_box_worked_example(spark):
    import datetime as dt
    # Made-up values of one node.
    rows = [(1, dt.date(2024, 1 + i, 1), float(v)) for i, v in enumerate([10, 20, 30, 40, 14, 24, 34, 45])]
    df = spark.createDataFrame(rows, "node_id long, ds date, y double")
    r = profiles.box_stats(df).first()
    assert (r.q1, r.median, r.q3, r.whisker_lo, r.whisker_hi, r.n_outliers) == (18.5, 27.0, 35.5, 10.0, 45.0, 0)


def test_histogram_counts_sum_to_values(spark, sf001):
    h = P.histogram(spark, sf001).groupBy("node_id").sum("n").toPandas().set_index("node_id")
    v = duck(sf001, P.MONTH_PROFILE_SQL).groupby("node_id")["n_months"].sum()
    assert (h["sum(n)"].sort_index() == v.sort_index()).all()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_quartiles_within_rank_error(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = P.box_stats_approx(spark, data_dir).toPandas().set_index("iso3_code")
    values = duck(
        data_dir,
        P.with_panel("SELECT upper(trim(n.iso3_code)) AS m, p.y FROM panel p JOIN price_nodes n USING (node_id) WHERE p.y IS NOT NULL"),
    )
    assert set(got.index) == set(values.m)
    for market, grp in values.groupby("m"):
        vals = sorted(grp.y)
        n = len(vals)
        row = got.loc[market]
        assert row.n == n and row["mean"] == pytest.approx(sum(vals) / n, rel=1e-9)
        for p, col in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            lo = bisect.bisect_left(vals, row[col])
            hi = bisect.bisect_right(vals, row[col])
            assert lo < hi, "returned value is not one of the market's values"
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n
