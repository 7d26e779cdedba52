"""Histories as known, feed completeness, low-price periods and monthly memory against DuckDB, and their laws."""

from __future__ import annotations

import datetime as dt

import pytest

from panelcast.operators import diagnostics, panel, publications
from panelcast.plans import feature_jobs, publication_jobs, submitted_jobs
from tests.oracle import assert_same, duck

JOBS = [
    (publication_jobs.history_as_known, publication_jobs.HISTORY_AS_KNOWN_SQL, ["cutoff", "node_id", "ds"]),
    (publication_jobs.feed_completeness_report, publication_jobs.FEED_COMPLETENESS_SQL, ["iso3_code", "ds"]),
    (submitted_jobs.low_price_periods, submitted_jobs.LOW_PRICE_PERIODS_SQL, ["node_id", "start_ds"]),
    (feature_jobs.monthly_memory_features, feature_jobs.MONTHLY_MEMORY_SQL, ["node_id", "ds"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(("job", "sql", "key"), JOBS, ids=[job.__name__ for job, _, _ in JOBS])
def test_job_matches_sql(spark, data_root, folder, job, sql, key):
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), duck(data_dir, sql), key)


def price_rows(spark, rows):
    """Feed rows of one node made up for the test: day, price, publication day."""
    raw = spark.createDataFrame([(1, "AUT", ds, y, dt.datetime.fromisoformat(at)) for ds, y, at in rows],
                                "node_id long, iso3_code string, price_date string, price_eur_mwhe double, published_at timestamp_ntz")
    return panel.parse_price_rows(raw)


def test_later_publications_do_not_reach_back(spark):
    cutoffs = [dt.date(2024, 1, 31), dt.date(2024, 2, 29)]
    early = [("2024-01-01", 10.0, "2024-01-02"), ("2024-01-02", 20.0, "2024-01-31T23:59:59"), ("2024-02-01", None, "2024-02-02")]
    late = [("2024-01-01", 90.0, "2024-02-01"), ("2024-01-03", 30.0, "2024-03-01"), ("2023-12-31", 5.0, "2024-03-01")]

    def known(rows):
        found = publications.history_as_known(price_rows(spark, rows + rows[:2]), cutoffs).collect()
        return {(row.cutoff.month, row.ds.isoformat()[:7]): (row.y_known, row.n_known) for row in found}

    assert known(early + late) == {
        (1, "2024-01"): (15.0, 2), (2, "2024-01"): (55.0, 2), (2, "2024-02"): (None, 0), (1, "2023-12"): (None, 0), (2, "2023-12"): (None, 0),
    }
    assert known(early)[1, "2024-01"] == (15.0, 2)


def test_periods_end_at_gaps_and_never_touch(spark):
    days = [(1, dt.date(2026, 1, 1) + dt.timedelta(i), 1.0 if i in (3, 4, 6, 9) else 10.0 + i) for i in range(20) if i != 5]
    days += [(2, dt.date(2026, 1, 1) + dt.timedelta(i), 7.0) for i in range(9)]
    rows = spark.createDataFrame([(*day, dt.date(2025, 12, 22), "m") for day in days] + [(1, days[0][1], 0.5, dt.date(2025, 1, 1), "m")],
                                 "node_id long, ds date, yhat double, issued_on date, model string")
    found = diagnostics.low_periods(rows).orderBy("start_ds").collect()
    assert [(row.node_id, row.start_ds.day, row.end_ds.day, row.n_days) for row in found] == [(1, 1, 2, 1), (1, 4, 6, 2), (1, 7, 8, 1), (1, 10, 11, 1)]
