"""Compounding and rounding expressions used by loads, indices and calculators.

All arithmetic is in doubles; stored money columns are decimals that are cast to
double before use. Divisions go through ``try_divide`` so a zero denominator
gives NULL under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def mid_price(bid: Column, ask: Column) -> Column:
    """Midpoint ``(bid + ask) / 2`` computed in double precision and stored as
    ``decimal(10,2)``: the double's binary value is rounded half up, so
    1481.31 and 1499.26 give 1490.28 (the double is 1490.28499...)."""
    m = (bid.cast("double") + ask.cast("double")) / F.lit(2.0)
    return m.try_cast(T.DecimalType(10, 2))


def annualized_yield_pct(nav: Column, prev_nav: Column, gap_days: Column) -> Column:
    """Compounded annual yield in percent from two NAVs ``gap_days`` apart:
    ``((nav / prev_nav) ^ (365 / gap_days) - 1) * 100``. NULL when either NAV
    is NULL, the previous NAV is 0 or the gap is 0."""
    ratio = F.try_divide(nav.cast("double"), prev_nav.cast("double"))
    expo = F.try_divide(F.lit(365.0), gap_days.cast("double"))
    return (F.pow(ratio, expo) - F.lit(1.0)) * F.lit(100.0)


def monthly_rate(rate_pct: Column) -> Column:
    """Monthly rate ``i`` from a nominal annual rate in percent."""
    return rate_pct / F.lit(100.0) / F.lit(12.0)


def growth_factor(i: Column, months: Column) -> Column:
    """``g(m) = (1 + i) ^ m``."""
    return F.pow(F.lit(1.0) + i, months.cast("double"))


def annuity_factor(i: Column, months: Column) -> Column:
    """``s(m) = (g(m) - 1) / i``, or ``m`` when ``i`` is 0: the value after ``m``
    month-end deposits of one unit."""
    return F.when(i == 0, months.cast("double")).otherwise(
        F.try_divide(growth_factor(i, months) - F.lit(1.0), i))


def daily_inflation_factor(monthly_pct: Column) -> Column:
    """One day's share of a monthly inflation rate: ``(1 + pct/100) ^ (1/30)``."""
    return F.pow(F.lit(1.0) + monthly_pct / F.lit(100.0), F.lit(1.0 / 30.0))
