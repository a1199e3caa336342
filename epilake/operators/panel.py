"""Least squares over a panel: units observed in several periods."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A measure is determined if more than this share of its squares is left once the
#: effects of units and periods are taken out; less is rounding.
LEFT = 1e-10


def two_way_slopes(panel: DataFrame, unit: str, period: str, y: str, xs: list[str]) -> tuple[int, list[float | None]]:
    """The number of points, and the slope of ``y`` on each of ``xs`` alone, with a
    free effect of every unit and every period.  None where it is not determined.

    ``panel`` has one row per unit and period, without NULLs.  Tasks take out the
    units' means and add up products of the columns; Spark sums these up.  What
    reaches the driver is one small square of numbers, whose side is the number of
    periods, however many units there are.
    """
    periods = [row[0] for row in panel.select(period).distinct().orderBy(period).collect()]
    columns, size = len(periods), len(periods) + 1 + len(xs)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, squares = np.zeros((size, size)), np.zeros(len(xs))
        for batch in batches:
            for rows in batch.column(0):
                when, *values = rows.values.flatten()
                table = np.zeros((len(when), size))
                table[np.arange(len(when)), np.searchsorted(periods, when.to_numpy(zero_copy_only=False))] = 1
                table[:, columns:] = np.column_stack([v.to_numpy(zero_copy_only=False) for v in values])
                squares += (table[:, columns + 1 :] ** 2).sum(0)
                table -= table.mean(0)
                total += table.T @ table
        found = np.append(total.ravel(), squares)
        cells = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(found[cells])], ["cell", "value"])

    point = F.struct(period, F.col(y).cast("double"), *[F.col(x).cast("double") for x in xs])
    units = panel.groupBy(unit).agg(F.collect_list(point).alias("points"), F.count("*").alias("rows")).persist()
    points = units.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    found = np.zeros(size * size + len(xs))
    for cell, value in units.select("points").mapInArrow(products, "cell long, value double").groupBy("cell").agg(F.sum("value")).collect():
        found[cell] = value
    units.unpersist()

    total, squares = found[: size * size].reshape(size, size), found[size * size :]
    effects, rest = total[:columns, :columns], total[:columns, columns:]
    left = total[columns:, columns:]
    if columns:
        left = left - rest.T @ np.linalg.lstsq(effects, rest, rcond=LEFT)[0]
    own = np.diag(left)[1:]
    return points, [float(left[0, i + 1] / own[i]) if own[i] > LEFT * squares[i] else None for i in range(len(xs))]
