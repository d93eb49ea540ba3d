"""Sales files applied one delivery after another, without reloading earlier ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierflow.plans.schemas import KIND_BY_NAME
from tierflow.plans.silver import silver_sales
from tierflow.sources.extracts import ingest_extract, kind_of
from tierflow.sources.releases import Release, current_release
from tierflow.sources.storage import Warehouse

LAYER, POINTER = "silver", "delivery_release"
# The tables that a delivery changes together.
LINES, FILES, RESTATEMENTS, TOTALS = "delivered_sales", "applied_sales_files", "sales_restatements", "monthly_sales"
TOTALS_SCHEMA = "month date, lines bigint, sales bigint"
SALES_KIND = KIND_BY_NAME["sales_details"]


def _monthly(lines: DataFrame, *by: str) -> DataFrame:
    """Lines and revenue per month (and ``by``); lines without a valid order date form the NULL month."""
    return lines.groupBy(*by, F.trunc("sls_order_dt", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum("sls_sales"), F.lit(0)).cast("long").alias("sales"))


def apply_sales_files(wh: Warehouse, lines: DataFrame) -> int:
    """Apply the sales files among delivered extract lines that were not applied before.

    Only the new files' lines are parsed, cleansed and stored. Four tables of the silver layer move on
    together, in one release, so a file whose load fails counts for nothing and is applied when it is
    offered again: the cleansed lines (``delivered_sales``), the names of applied files
    (``applied_sales_files``), what each file changed (``sales_restatements``) and the
    totals per month (``monthly_sales``). Files of one delivery take effect by arrival, then by name.
    Returns how many files were new.
    """
    started = current_release(wh, LAYER, POINTER) > 0
    release = Release(wh, LAYER, POINTER)
    offered = lines.where(kind_of("file_name") == SALES_KIND.kind)
    if started:
        offered = offered.join(wh.read(LAYER, FILES).select("file_name"), "file_name", "left_anti")
    files = release.write(FILES, offered.groupBy("file_name").agg(F.max("loaded_at").alias("loaded_at")), add=True)
    release.write(LINES, silver_sales(ingest_extract(offered, SALES_KIND), ["file_name", "line_no"]), add=True)

    # From here on, one row per file and month.
    per_file = _monthly(release.written(LINES), "file_name").join(release.written(FILES), "file_name")
    totals = wh.read(LAYER, TOTALS) if started else wh.spark.createDataFrame([], TOTALS_SCHEMA)
    held = totals.select(F.col("month").alias("of"), F.col("lines").alias("held_lines"), F.col("sales").alias("held_sales"))
    earlier = Window.partitionBy("month").orderBy("loaded_at", "file_name").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("sales").over(earlier), F.lit(0)) + F.coalesce("held_sales", F.lit(0))
    changes = per_file.join(held, F.col("month").eqNullSafe(F.col("of")), "left").select(
        "file_name", "month", "loaded_at", F.col("lines").alias("lines_added"), F.col("sales").alias("sales_added"),
        before.alias("sales_before"), (before + F.col("sales")).alias("sales_after"),
        (F.col("held_lines").isNotNull() | (F.count(F.lit(1)).over(earlier) > 0)).alias("restated"))
    release.write(RESTATEMENTS, changes, add=True)
    release.write(TOTALS, totals.unionByName(per_file.select("month", "lines", "sales")).groupBy("month").agg(F.sum("lines").alias("lines"), F.sum("sales").alias("sales")))
    release.publish()
    return files
