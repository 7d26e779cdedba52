"""Study settings: frequencies, horizons, seasons and the split calendar.

The defaults reproduce the study the library was built for: daily prices, trained up to
2024-12-31, validated on 2025-01-01 to 2025-12-22 and forecast a year past each cutoff.
Every operator takes these values as parameters, so other studies only build new instances.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class Frequency:
    """One series grain: its label, step unit, forecast horizon and season length."""

    code: str
    unit: str  # "day" or "month"
    horizon: int
    season: int


DAILY = Frequency(code="D", unit="day", horizon=365, season=7)
MONTHLY = Frequency(code="MS", unit="month", horizon=12, season=12)
FREQUENCIES = {"D": DAILY, "MS": MONTHLY}


def frequency(code: str) -> Frequency:
    """Look up a frequency by label; only daily and month-start series are supported."""
    try:
        return FREQUENCIES[code]
    except KeyError:
        raise ValueError(f"unsupported frequency {code!r}; use 'D' or 'MS'") from None


@dataclass(frozen=True)
class SplitCalendar:
    """Dates that cut the history into train, validation and test.

    ``val_end`` is exclusive for daily rows. Monthly rows are validation from the month of
    ``val_start`` to the month of ``monthly_val_last`` inclusive.
    """

    val_start: dt.date = dt.date(2025, 1, 1)
    val_end: dt.date = dt.date(2025, 12, 23)
    monthly_val_last: dt.date = dt.date(2025, 12, 1)
    val_cutoff: dt.date = dt.date(2024, 12, 31)
    test_cutoff: dt.date = dt.date(2025, 12, 22)

    def cutoffs(self) -> dict[str, dt.date]:
        """Forecast origins by split: fit on history up to the cutoff, forecast after it."""
        return {"val": self.val_cutoff, "test": self.test_cutoff}


STUDY = SplitCalendar()

# Standard normal quantile at 0.975, for 95% bands: statistics.NormalDist().inv_cdf(0.975).
Z_95 = 1.959963984540054
# Smallest positive divisor used by percentage errors: machine epsilon of a double, 2**-52.
EPSILON = 2.220446049250313e-16
