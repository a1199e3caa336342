"""Joins of events with the last state on or before them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_as_of(events: DataFrame, states: DataFrame, key: str, date: str, *columns: str) -> DataFrame:
    """``events`` with ``columns`` of the last row of ``states`` with the same
    ``key`` dated on or before them; NULL where there is none.

    Both sides are stacked and sorted once per key, so no event meets a state
    other than its own.  ``states`` holds one row per key and date; a NULL date
    is before all others.  Events with a NULL key or date find no state.
    """
    state = F.struct(*columns)
    stacked = states.select(key, date, F.lit(0).alias("_side"), state.alias("_state")).unionByName(
        events.select(key, date, F.lit(1).alias("_side"), F.struct(*events.columns).alias("_event")), True
    )
    so_far = Window.partitionBy(key).orderBy(F.col(date).asc_nulls_first(), "_side")
    found = stacked.select("_side", "_event", F.last("_state", ignorenulls=True).over(so_far).alias("_state"), key, date)
    known = F.col(key).isNotNull() & F.col(date).isNotNull()
    return found.where("_side = 1").select(
        "_event.*", *[F.when(known, F.col(f"_state.{c}")).alias(c) for c in columns]
    )
