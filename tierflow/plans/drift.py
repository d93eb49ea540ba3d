"""Warnings about delivered extract files that differ from earlier deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierflow.plans.schemas import EXTRACT_KINDS
from tierflow.sources.extracts import classify_lines


def file_measures(lines: DataFrame) -> DataFrame:
    """Size, share of rejected lines and share of missing values per column of each delivered file:
    ``(file_name, kind, loaded_at, measure, value)``. A share of no lines is NULL.

    The lines are parsed once and reduced to one row per file before anything is shuffled.
    """
    accepted = F.col("is_data") & F.col("reason").isNull()
    widest = max(len(k.columns) for k in EXTRACT_KINDS)
    files = classify_lines(lines).where(F.col("kind").isNotNull()).groupBy("file_name", "kind").agg(
        F.max("loaded_at").alias("loaded_at"), F.count_if(accepted).alias("lines"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
        *[F.count_if(accepted & F.get("fields", F.lit(i)).isNull()).alias(f"missing_{i}") for i in range(widest)])

    def measure(name: str, value):
        return F.struct(F.lit(name).alias("measure"), value.cast("double").alias("value"))

    found = F.lit(None)
    for k in EXTRACT_KINDS:
        own = [measure(c.lower(), F.try_divide(F.col(f"missing_{i}"), F.col("lines"))) for i, c in enumerate(k.columns)]
        found = F.when(F.col("kind") == k.kind, F.array(
            measure("lines", F.col("lines")),
            measure("rejected", F.try_divide(F.col("rejected"), F.col("lines") + F.col("rejected"))), *own)).otherwise(found)
    return files.select("file_name", "kind", "loaded_at", F.inline(found))


def extract_drift_alerts(lines: DataFrame, earlier_files: int = 20, least_files: int = 5,
                         deviations: float = 3.0) -> DataFrame:
    """Each measure of each file beside its usual value, with an alert where it departs from it.

    Usual is the mean over the ``earlier_files`` files of the same kind that arrived just before, if at
    least ``least_files`` of them have a value. A file alerts when it is more than ``deviations`` sample
    standard deviations away. Files that arrive later never change an earlier file's rows.
    """
    before = Window.partitionBy("kind", "measure").orderBy("loaded_at", "file_name").rowsBetween(-earlier_files, -1)
    enough = F.count("value").over(before) >= least_files
    compared = file_measures(lines).select(
        "file_name", "measure", "value", F.when(enough, F.avg("value").over(before)).alias("usual"),
        F.stddev_samp("value").over(before).alias("spread"))
    # The small constant keeps rounding from raising alerts where earlier files all agree.
    departs = F.abs(F.col("value") - F.col("usual")) > deviations * F.col("spread") + 0.000001
    return compared.select("file_name", "measure", "value", "usual", F.coalesce(departs, F.lit(False)).alias("alert"))
