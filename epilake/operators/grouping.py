"""Groups of similar profiles, by repeated assignment to the nearest mean."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Profiles are compared in whole units, so that their sums and with them the
#: groups do not depend on the order in which Spark adds them up.
UNITS = 1_000_000_000

#: No profile ends nearer to another group's centre than to its own by more.
TOLERANCE = 0.001


def _squared(points: Column, centre: list[float]) -> Column:
    differences = F.zip_with(points, F.array(*map(F.lit, centre)), lambda x, c: (x - c) * (x - c))
    return F.aggregate(differences, F.lit(0.0), lambda total, x: total + x)


def _nearest(centres: list[list[float]]) -> Column:
    """The squared distance to the nearest centre and its number from 1."""
    found = [F.struct(_squared(F.col("points"), c).alias("squared"), F.lit(i).alias("group")) for i, c in enumerate(centres, 1)]
    return F.least(*found) if len(found) > 1 else found[0]


def _starts(points: DataFrame, key: str, groups: int) -> list[list[float]]:
    """Different profiles, drawn by a hash of their keys: the further a profile
    is from those already drawn, the likelier it is to be next."""
    chosen: list[list[float]] = []
    while len(chosen) < groups:
        weight = _nearest(chosen).getField("squared") if chosen else F.lit(1.0)
        chance = (F.pmod(F.xxhash64(F.lit(len(chosen)), key), F.lit(1 << 40)) + 1) / float((1 << 40) + 1)
        drawn = points.withColumn("weight", weight).where("weight > 0")
        best = drawn.agg(F.max(F.struct(F.log(chance) / F.col("weight"), "points")).alias("best")).first()["best"]
        if best is None:
            break
        chosen.append([float(x) for x in best["points"]])
    return chosen


def _means(points: DataFrame, centres: list[list[float]]) -> list[list[float]]:
    """The mean of the profiles nearest to each centre.  A centre that has none
    moves to the profile furthest from its own."""
    assigned = points.withColumn("nearest", _nearest(centres))
    sums = (
        assigned.select("nearest.group", F.posexplode("points").alias("at", "value"))
        .groupBy("group", "at")
        .agg((F.sum("value") / F.count("*")).alias("mean"))
    )
    means: dict[int, dict[int, float]] = {}
    for group, at, mean in sums.collect():  # groups times quarters, however many countries
        means.setdefault(group, {})[at] = mean
    if len(means) < len(centres):
        empty = min(set(range(1, len(centres) + 1)) - set(means))
        furthest = assigned.agg(F.max(F.struct("nearest.squared", "points")).alias("far")).first()["far"]
        return [*centres[: empty - 1], [float(x) for x in furthest["points"]], *centres[empty:]]
    return [[means[g][at] for at in range(len(centres[0]))] for g in sorted(means)]


def group_profiles(profiles: DataFrame, key: str, groups: int = 5, tolerance: float = TOLERANCE) -> DataFrame:
    """``key``, ``group`` (from 1), ``distance`` to the group's mean, ``profile``.

    ``profile`` is an array of the same length in all rows; rows with a NULL
    profile get no group.  There are as many groups as asked for, or as there
    are different profiles if these are fewer, each with at least one member.
    Equal input gives equal groups.
    """
    units = F.transform("profile", lambda x: F.round(x * UNITS).cast("long"))
    points = profiles.select(key, "profile", units.alias("points")).checkpoint()
    known = points.where("points IS NOT NULL")
    centres = _starts(known, key, groups)
    if not centres:
        return points.select(key, F.lit(None).cast("int").alias("group"), F.lit(None).cast("double").alias("distance"), "profile")
    while True:
        means = _means(known, centres)
        own = F.element_at(F.array(*[_squared(F.col("points"), c) for c in means]), _nearest(centres).getField("group"))
        gain = F.sqrt(own) - F.sqrt(_nearest(means).getField("squared"))
        used = F.count_distinct(_nearest(centres).getField("group"))
        most, n = known.agg(F.max(gain), used).first()
        if most <= tolerance * UNITS and n == len(centres):
            break
        centres = means
    has = F.col("points").isNotNull()
    return points.select(
        key,
        F.when(has, _nearest(centres).getField("group")).alias("group"),
        F.when(has, F.sqrt(own) / UNITS).alias("distance"),
        "profile",
    )
