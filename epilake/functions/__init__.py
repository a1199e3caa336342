"""Column expressions shared by the operators."""

from epilake.functions.calendar import (
    date_parts,
    day_of_week,
    is_weekend,
    parse_date,
    parse_year_month,
    season,
    utc_date,
    year_month_label,
)
from epilake.functions.measures import (
    guarded_ratio,
    is_finite,
    per_population,
    whole_label,
)

__all__ = [
    "date_parts",
    "day_of_week",
    "guarded_ratio",
    "is_finite",
    "is_weekend",
    "parse_date",
    "parse_year_month",
    "per_population",
    "season",
    "utc_date",
    "whole_label",
    "year_month_label",
]
