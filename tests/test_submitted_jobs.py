"""Submitted-forecast jobs against DuckDB statements and brute-force checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from panelcast.plans import submitted_jobs as S
from tests.oracle import assert_same, duck

CASES = {
    "import": (S.import_submitted_forecasts, S.IMPORT_SUBMITTED_FORECASTS_SQL,
               ["node_id", "model", "frequency", "issued_on", "ds"]),
    "store_forecasts": (S.store_forecasts, S.IMPORT_SUBMITTED_FORECASTS_SQL,
                        ["node_id", "model", "frequency", "issued_on", "ds"]),
    "complete_cases": (S.complete_cases, S.COMPLETE_CASES_SQL, ["node_id", "model", "frequency", "split", "ds"]),
    "forecast_to_monthly": (S.forecast_to_monthly, S.FORECAST_TO_MONTHLY_SQL, ["node_id", "model", "split", "ds"]),
    "score": (S.score_submitted_forecasts, S.SCORE_SUBMITTED_FORECASTS_SQL, ["model", "frequency", "split"]),
    "score_per_node": (S.score_per_node, S.SCORE_PER_NODE_SQL, ["node_id", "model", "frequency", "split"]),
    "leaderboard": (S.leaderboard, S.LEADERBOARD_SQL, ["position"]),
    "family_leaderboard": (S.family_leaderboard, S.FAMILY_LEADERBOARD_SQL, ["family", "rank"]),
    "top_n_models": (S.top_n_models, S.TOP_N_MODELS_SQL, ["rank"]),
    "top_n_per_family": (S.top_n_per_family, S.TOP_N_PER_FAMILY_SQL, ["rank"]),
    "winner_forecasts": (S.winner_forecasts, S.WINNER_FORECASTS_SQL, ["rank", "node_id", "split", "ds"]),
    "residuals": (S.residuals, S.RESIDUALS_SQL, ["node_id", "model", "frequency", "ds"]),
    "residual_stats": (S.residual_stats, S.RESIDUAL_STATS_SQL, ["node_id", "model", "frequency"]),
    "prediction_interval": (S.prediction_interval, S.PREDICTION_INTERVAL_SQL,
                            ["node_id", "model", "frequency", "split", "ds"]),
    "actual_vs_predicted": (S.actual_vs_predicted, S.ACTUAL_VS_PREDICTED_SQL, ["node_id", "ds"]),
    "forecast_overlay": (S.forecast_overlay, S.FORECAST_OVERLAY_SQL, ["node_id", "series", "ds"]),
    "export_winner_period": (S.export_winner_period, S.EXPORT_WINNER_PERIOD_SQL, ["node_id", "ds"]),
    "export_winner_monthly": (S.export_winner_monthly, S.EXPORT_WINNER_MONTHLY_SQL, ["node_id", "ds"]),
    "node_champion_forecast": (S.node_champion_forecast, S.NODE_CHAMPION_SQL, ["node_id", "ds"]),
    "band_coverage_check": (S.band_coverage_check, S.BAND_COVERAGE_SQL, ["model", "frequency", "ds"]),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, folder):
    fn, sql, key = CASES[name]
    data_dir = f"{data_root}/{folder}"
    assert_same(fn(spark, data_dir), duck(data_dir, sql), key, rtol=1e-7, atol=1e-7)


def test_wide_table_matches_long_rows(spark, sf001):
    wide = S.wide_forecast_table(spark, sf001).toPandas()
    long = duck(sf001, S.IMPORT_SUBMITTED_FORECASTS_SQL)
    monthly = long[long.frequency == "MS"]
    keys = monthly[monthly.family == "base"][["node_id", "split", "ds"]].drop_duplicates()
    assert len(wide) == len(keys)
    names = [c for c in wide.columns if c not in ("node_id", "split", "ds", "y")]
    assert len(names) == 24 and names[:4] == ["base_m1", "base_m2", "base_m3", "base_m4"]
    piv = monthly.pivot_table(index=["node_id", "split", "ds"], columns="model", values="yhat", aggfunc="first")
    merged = wide.set_index(["node_id", "split", "ds"])
    for m in names:
        if m in piv.columns:
            a = merged[m].astype(float)
            b = piv[m].reindex(merged.index).astype(float)
            assert ((a - b).abs().fillna(0) < 1e-9).all() and (a.isna() == b.isna()).all()


def test_interval_worked_example(spark):
    from panelcast.operators import diagnostics
    import datetime as dt
    # A made-up validation pair set: residuals -2 and 4, last matched 2024-10-01.
    fc = spark.createDataFrame(
        [(1, "m", "MS", "val", dt.date(2024, 9, 1), 14.0, 16.0), (1, "m", "MS", "val", dt.date(2024, 10, 1), 24.0, 20.0),
         (1, "m", "MS", "test", dt.date(2024, 11, 1), 30.0, None)],
        "node_id long, model string, frequency string, split string, ds date, yhat double, y double",
    )
    stats = diagnostics.residual_stats(diagnostics.residuals(fc))
    assert stats.first().sd == pytest.approx(4.242641, abs=1e-6)
    band = {r.ds: r.margin for r in diagnostics.prediction_band(fc, stats).collect()}
    assert band[dt.date(2024, 10, 1)] == pytest.approx(8.3154, abs=1e-4)
    assert band[dt.date(2024, 11, 1)] == pytest.approx(19.7775, abs=1e-4)


def test_no_node_does_worse_with_its_champion_than_with_the_leader(spark, sf001):
    rows = S.node_champion_forecast(spark, sf001)
    assert rows.count() > 0 and rows.filter("wape > leader_wape").count() == 0


def test_later_prices_shape_no_band(spark):
    from panelcast.operators import diagnostics
    import datetime as dt
    # Made-up residuals of one node: 1 and 3 before July, then one price inside the band and one far outside.
    days = [(dt.date(2025, 5, 1), 11.0, 10.0), (dt.date(2025, 6, 1), 13.0, 10.0), (dt.date(2025, 7, 1), 10.0, 10.0)]
    width = []
    for last in (500.0, 10.5):
        rows = [(1, "m", "MS", d, yhat, y, yhat - y) for d, yhat, y in [*days, (dt.date(2025, 7, 2), 10.0, last)]]
        res = spark.createDataFrame(
            rows, "node_id long, model string, frequency string, ds date, yhat double, y double, residual double"
        )
        found = diagnostics.band_coverage(res, dt.date(2025, 7, 1)).first()
        assert found.n_tested == 2 and found.n_inside == (1 if last == 500.0 else 2)
        width.append(found.mean_width)
    assert width[0] == width[1]
