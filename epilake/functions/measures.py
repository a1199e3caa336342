"""Guarded arithmetic and number labels for measure columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: Column | str) -> Column:
    """True for a number that is neither NaN nor +/-inf; NULL stays NULL."""
    c = _col(c)
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def guarded_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` only when the divisor is positive, else NULL.

    Unlike ``try_divide`` this also refuses negative divisors, so a corrupt
    count of vaccinated people (0 or -1) never yields a ratio.
    """
    den = _col(den)
    return F.when(den > 0, _col(num) / den)


def per_population(value: Column | str, population: Column | str, per: int) -> Column:
    """``per * value / population`` when the population is above 0, else NULL."""
    pop = _col(population)
    return F.when(pop > 0, F.lit(float(per)) * _col(value) / pop)


def whole_label(v: Column | str, rounding: str) -> Column:
    """Whole number with a comma every three digits, such as ``1,234,567``.

    ``rounding`` is ``"truncate"`` (toward zero) or ``"half_even"``.  Non-finite
    values give NULL instead of failing the cast under ANSI mode.
    """
    v = _col(v)
    whole = F.bround(v, 0) if rounding == "half_even" else v
    if rounding not in ("truncate", "half_even"):
        raise ValueError(f"unknown rounding {rounding!r}")
    return F.when(is_finite(v), F.format_number(whole.cast("long"), 0))
