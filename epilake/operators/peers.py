"""The most similar rows of each row, by two measures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The plane is cut into squares of this width, and LEVELS times into quarters.
WIDTH, LEVELS = 16.0, 12

#: Distances that differ by less are equal.
SAME = 1e-9

#: Equal distances may follow each other; so far beyond the last one they are looked for.
TIES = 1e-6

#: Points whose pairs one task finds.
POINTS_PER_TASK = 2_000


def _square(measure: str) -> Column:
    """Number of the square along one measure; level 0 is a single square for all."""
    width = F.lit(WIDTH) / F.pow(F.lit(2.0), F.col("level"))
    return F.when(F.col("level") == 0, F.lit(0)).otherwise(F.floor(F.col(measure) / width)).cast("long")


def nearest_rows(points: DataFrame, key: str, count: int) -> DataFrame:
    """``key``, ``peer`` and ``rank`` of the ``count`` nearest other points by ``x``
    and ``y``; all, if there are fewer.

    Each point takes the smallest square around it that holds enough others.  The
    distances within it bound how far the nearest can be; they lie in the 25
    squares around.  So points are compared with their surroundings, not all with
    all, and only pairs within that bound are kept.  At equal distances the smaller
    key comes first, so of many points in one place the first few are enough.
    """
    points = points.select(key, "x", "y").checkpoint()
    # Few points make many pairs: their number, not their bytes, says how many tasks share them.
    tasks = points.count() // POINTS_PER_TASK + 1
    place = ["level", "column", "line"]
    in_place = F.row_number().over(Window.partitionBy("x", "y").orderBy(key))
    first = points.withColumn("_n", in_place).where(F.col("_n") <= count + 1).drop("_n")
    levels = first.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS))))
    squares = levels.withColumns({"column": _square("x"), "line": _square("y")})
    enough = squares.groupBy(place).agg(F.count("*").alias("points")).where(F.col("points") > count)
    chosen = squares.join(enough, place).groupBy("x", "y").agg(F.max("level").alias("level"))
    own = (
        points.join(chosen, ["x", "y"], "left")
        .withColumn("level", F.coalesce("level", F.lit(0)))
        .withColumns({"column": _square("x"), "line": _square("y")})
    )
    others = squares.select(*place, F.col(key).alias("peer"), F.col("x").alias("_x"), F.col("y").alias("_y")).repartition(tasks, *place)
    distance = F.hypot(F.col("x") - F.col("_x"), F.col("y") - F.col("_y"))

    near = own.repartition(tasks, *place).join(others, place).where(F.col(key) != F.col("peer")).select(key, distance.alias("distance"))
    nth = F.row_number().over(Window.partitionBy(key).orderBy("distance"))
    bounds = near.repartition(tasks, key).withColumn("nth", nth).where(F.col("nth") == count).select(key, F.col("distance").alias("bound"))

    steps = F.when(F.col("level") == 0, F.array(F.lit(0))).otherwise(F.sequence(F.lit(-2), F.lit(2)))
    around = (
        own.join(bounds, key, "left")
        .withColumn("bound", F.coalesce("bound", F.lit(float("inf"))) + TIES)
        .withColumn("column", F.explode(F.transform(steps, lambda s: F.col("column") + s)))
        .withColumn("line", F.explode(F.transform(steps, lambda s: F.col("line") + s)))
    )
    found = (
        around.repartition(tasks, *place)
        .join(others, place)
        .where((F.col(key) != F.col("peer")) & (distance <= F.col("bound")))
        .select(key, "peer", distance.alias("distance"))
        .repartition(tasks, key)
    )
    by_distance = Window.partitionBy(key).orderBy("distance", "peer")
    further = F.coalesce(F.col("distance") - F.lag("distance").over(by_distance) >= SAME, F.lit(False)).cast("int")
    tied = found.withColumn("further", further).withColumn("step", F.sum("further").over(by_distance))
    rank = F.row_number().over(Window.partitionBy(key).orderBy("step", "peer"))
    return tied.withColumn("rank", rank).where(F.col("rank") <= count).select(key, "peer", "rank")


def compare_with_peers(countries: DataFrame, measures: list[str], count: int = 10) -> DataFrame:
    """Each country's ``peers``, most similar first in population and density,
    and the median of their ``measures``, NULLs ignored.

    ``countries`` has ``iso3``, ``population`` and ``density``, both above 0.
    """
    countries = countries.checkpoint()  # used three times
    points = countries.select("iso3", F.log10("population").alias("x"), F.log10("density").alias("y"))
    values = countries.select(F.col("iso3").alias("peer"), *measures)
    ranked = F.array_sort(F.collect_list(F.struct("rank", "peer")))
    found = nearest_rows(points, "iso3", count).join(values, "peer").groupBy("iso3").agg(
        F.transform(ranked, lambda x: x["peer"]).alias("peers"), *[F.median(m).alias(f"peer_{m}") for m in measures]
    )
    none = F.array().cast("array<string>")
    return countries.join(found, "iso3", "left").select(
        "iso3", "density", *measures, F.coalesce("peers", none).alias("peers"), *[f"peer_{m}" for m in measures]
    )
