"""Date parsing and calendar attributes as native Spark column expressions.

Everything here stays inside whole-stage codegen: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Report dates arrive as text; only this exact layout is accepted.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Season names by month: 3-5 Spring, 6-8 Summer, 9-11 Fall, anything else Winter.
SEASONS = (("Spring", 3, 5), ("Summer", 6, 8), ("Fall", 9, 11))
DEFAULT_SEASON = "Winter"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: Column | str) -> Column:
    """Text exactly ``yyyy-MM-dd`` naming a real calendar day, as a date; else NULL.

    The pattern check admits only that exact layout (rejecting ``20220515``,
    ``31/12/2022``, ``2023-1-05`` and padded text); the cast then turns
    impossible days such as ``2023-02-30`` into NULL instead of failing under
    ANSI mode.  A plain cast is much cheaper per row than a formatter-based
    parse, and on this layout the two agree.
    """
    c = _col(c)
    return F.when((F.length(c) == 10) & c.rlike(ISO_DATE_PATTERN), c.try_cast("date"))


def date_parts(d: Column | str) -> dict[str, Column]:
    """Calendar year, month and day of month (all NULL for a NULL date)."""
    d = _col(d)
    return {"year": F.year(d), "month": F.month(d), "day": F.dayofmonth(d)}


def day_of_week(d: Column | str) -> Column:
    """1 for Sunday through 7 for Saturday; NULL for a NULL date."""
    return F.dayofweek(_col(d))


def season(month: Column | str) -> Column:
    """Season of a month number; anything outside 3-11, NULL included, is Winter."""
    m = _col(month)
    expr = None
    for name, first, last in SEASONS:
        cond = m.between(first, last)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise(DEFAULT_SEASON)


def is_weekend(dow: Column | str) -> Column:
    """True for Sunday (1) or Saturday (7), otherwise false; never NULL."""
    return F.coalesce(_col(dow).isin(1, 7), F.lit(False))


def parse_year_month(s: Column | str) -> dict[str, Column]:
    """Split ``"2022-07"`` into integer year and month (NULL when not numeric)."""
    parts = F.split(_col(s), "-")
    return {
        "year": F.try_element_at(parts, F.lit(1)).try_cast("int"),
        "month": F.try_element_at(parts, F.lit(2)).try_cast("int"),
    }


def year_month_label(y: Column | str, m: Column | str) -> Column:
    """Zero-padded ``yyyy-MM`` label such as ``2022-07``."""
    return F.concat(_col(y).cast("string"), F.lit("-"), F.lpad(_col(m).cast("string"), 2, "0"))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))
