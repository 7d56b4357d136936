"""Calendar and seasonality expressions.

All functions build Catalyst expressions, so they run inside whole-stage
code generation with no Python involved.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def day_of(ts: Column | str) -> Column:
    """Calendar day of a timestamp."""
    return F.to_date(_c(ts))


def weekday0(d: Column | str) -> Column:
    """Weekday with Monday 0 … Sunday 6."""
    return F.weekday(_c(d))


def month_start(d: Column | str) -> Column:
    return F.trunc(_c(d), "month")


def week_start(d: Column | str) -> Column:
    """The Monday on or before the day."""
    return F.date_trunc("week", _c(d)).cast("date")


def calendar_columns(d: Column | str) -> dict[str, Column]:
    """Day-level calendar attributes used as model inputs.

    ``week_of_year`` is the ISO 8601 week (weeks start Monday, week 1 holds
    the year's first Thursday).
    """
    d = _c(d)
    return {
        "day_of_week": weekday0(d),
        "day_of_month": F.dayofmonth(d),
        "month_num": F.month(d),
        "quarter": F.quarter(d),
        "is_weekend": F.when(weekday0(d) >= 5, 1).otherwise(0),
        "week_of_year": F.weekofyear(d),
        "day_of_year_feat": F.dayofyear(d),
    }


def _cycle(value: Column, period: float) -> tuple[Column, Column]:
    angle = F.lit(2.0 * math.pi) * value / F.lit(float(period))
    return F.sin(angle), F.cos(angle)


def cyclical_columns(d: Column | str, hour: Column | None = None) -> dict[str, Column]:
    """Sine and cosine encodings of hour (24), weekday (7) and month (12).

    Daily rows carry no hour; the hour is then taken as 12 (midday).
    """
    d = _c(d)
    h = hour if hour is not None else F.lit(12)
    hs, hc = _cycle(h.cast("double"), 24)
    ds, dc = _cycle(weekday0(d).cast("double"), 7)
    ms, mc = _cycle(F.month(d).cast("double"), 12)
    return {"hour_sin": hs, "hour_cos": hc, "dow_sin": ds, "dow_cos": dc,
            "month_sin": ms, "month_cos": mc}


def fourier_columns(d: Column | str, n_terms: int = 4, period: float = 365.0) -> dict[str, Column]:
    """Yearly Fourier terms of the day of year; the period stays fixed in leap years."""
    doy = F.dayofyear(_c(d)).cast("double")
    out: dict[str, Column] = {}
    for k in range(1, n_terms + 1):
        s, c = _cycle(doy * k, period)
        out[f"fourier_sin_{k}"] = s
        out[f"fourier_cos_{k}"] = c
    return out


# Yearly seasonality of demand: 1 + a·sin θ + b·cos θ + c·sin 2θ with θ = 2π·doy/365.
YEARLY_SIN = 0.10
YEARLY_COS = 0.06
YEARLY_SIN2 = 0.04
# Weekly seasonality: weekends 1.25, weekdays 0.90 + 0.03 per weekday (Monday 0).
WEEKEND_FACTOR = 1.25
WEEKDAY_BASE = 0.90
WEEKDAY_STEP = 0.03


def yearly_factor(ts: Column | str) -> Column:
    theta = F.lit(2.0 * math.pi) * F.dayofyear(_c(ts)).cast("double") / F.lit(365.0)
    return (F.lit(1.0) + F.lit(YEARLY_SIN) * F.sin(theta) + F.lit(YEARLY_COS) * F.cos(theta)
            + F.lit(YEARLY_SIN2) * F.sin(theta * 2))


def weekly_factor(ts: Column | str) -> Column:
    wd = weekday0(_c(ts))
    return F.when(wd >= 5, F.lit(WEEKEND_FACTOR)).otherwise(
        F.lit(WEEKDAY_BASE) + F.lit(WEEKDAY_STEP) * wd.cast("double"))
