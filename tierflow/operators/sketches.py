"""Profiles and approximate statistics, computed in one aggregation pass per table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_profile(df: DataFrame, table_name: str, rsd: float = 0.02) -> DataFrame:
    """Per column: rows, NULLs (both exact) and a HyperLogLog++ estimate of distinct non-NULL values.

    The columns are unpivoted to ``(column_name, value)`` text pairs (the text form of a value
    is unique to it, so distinct counts are unchanged) and aggregated per column: one sketch
    per group, merged map-side, so each task ships one small buffer per column. ``rsd`` 0.02
    keeps the estimate within 5 % of the true count at three standard errors.
    """
    cols = df.columns
    long = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot([], cols, "column_name", "value")
    agg = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("value").isNull()).alias("nulls"),
        F.approx_count_distinct("value", rsd).cast("double").alias("distinct_estimate"),
    )
    return agg.select(F.lit(table_name).alias("table_name"), "column_name", "rows", "nulls", "distinct_estimate")


def approx_distinct_by(df: DataFrame, group: Sequence[str], col: str, rsd: float = 0.0065,
                       out: str = "distinct_estimate") -> DataFrame:
    """Per group, a HyperLogLog++ estimate of the distinct non-NULL values of ``col`` and the row count."""
    return df.groupBy(*group).agg(F.approx_count_distinct(col, rsd).cast("double").alias(out),
                                  F.count(F.lit(1)).alias("lines"))


def approx_quantiles_by(df: DataFrame, group: Sequence[str], col: str, quantiles: Sequence[float],
                        names: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Per group, the row count and approximate quantiles of ``col`` (rank error at most
    ``1/accuracy`` of the group's rows), from mergeable per-task summaries."""
    pct = F.percentile_approx(col, list(quantiles), accuracy)
    agg = df.groupBy(*group).agg(F.count(F.lit(1)).alias("lines"), pct.alias("_q"))
    return agg.select(*group, "lines", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def hot_keys(df: DataFrame, cols: Sequence[str], min_share: float) -> DataFrame:
    """Values that each hold at least ``min_share`` of all rows, per column:
    ``(key_column, key_value, share)``. NULLs are excluded from the candidates but count in the total.

    Counts are exact: every column is unpivoted and counted by a partial aggregation, which
    collapses a hot value to one row per task before the shuffle.
    """
    total = df.count()
    long = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot([], list(cols), "key_column", "key_value")
    counts = long.where(F.col("key_value").isNotNull()).groupBy("key_column", "key_value").agg(
        F.count(F.lit(1)).alias("_n"))
    # The total is one number, counted first and used as a literal.
    share = F.col("_n") / F.lit(max(total, 1))
    return counts.where(F.col("_n") >= F.lit(min_share * total)).select("key_column", "key_value", share.alias("share"))
