"""Ranks over a whole table without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierflow.session import checkpoint_dir


def band_starts(df: DataFrame, value: str, bands: int) -> list[tuple[int, object]]:
    """The smallest value of each band above the first, as ``(band, value)`` pairs.

    A value's band is 1 plus the whole part of ``bands`` × (rows with a smaller value) ÷ (all rows), NULL being
    the smallest value. Bands that no value falls into are left out.

    Rows are first counted per value. The counts are sorted by value in ranges and stored; running sums
    inside each range start from the totals of the ranges before it, one small row each. So neither a
    frequent value nor a long table ends up in one task.
    """
    checkpoint_dir(df.sparkSession)
    counts = df.groupBy(F.col(value).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    ranged = counts.orderBy(F.col("value").asc_nulls_first()).checkpoint(eager=True).withColumn(
        "part", F.spark_partition_id())
    totals = sorted(tuple(r) for r in ranged.groupBy("part").agg(F.sum("n")).collect())
    before, rows = {}, 0
    for part, n in totals:
        before[part], rows = rows, rows + n
    if not rows:
        return []
    offsets = df.sparkSession.createDataFrame(list(before.items()), "part int, offset long")
    smaller = Window.partitionBy("part").orderBy(F.col("value").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1)
    below = F.col("offset") + F.coalesce(F.sum("n").over(smaller), F.lit(0))
    banded = ranged.join(F.broadcast(offsets), "part").select("value", (F.floor(below * bands / rows) + 1).alias("band"))
    found = banded.where("band > 1").groupBy("band").agg(F.min("value").alias("value")).collect()
    return sorted((r["band"], r["value"]) for r in found)


def band_of(value: str, starts: list[tuple[int, object]]) -> Column:
    """The band of a value, given where the bands start."""
    band = F.lit(1)
    for number, start in starts:
        band = F.when(F.col(value) >= F.lit(start), number).otherwise(band)
    return band.cast("int")
