"""Forecasts of product demand from past orders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Months of sales that make up a product's usual demand: a whole year, so that every season counts once.
USUAL_MONTHS = 12


def _months_later(month: dt.date, months: int) -> dt.date:
    years, index = divmod(month.month - 1 + months, 12)
    return dt.date(month.year + years, index + 1, 1)


def forecast_product_demand(sales: DataFrame, first_month: dt.date, months: int = 3) -> DataFrame:
    """Units of each product that customers will probably order in each of ``months`` months from
    ``first_month`` (a first day of a month) on, beside what they ordered a year before.

    The forecast is the product's average per month over the year before ``first_month``, or since its first
    order if that is more recent. Single months of one product are too few orders to show a season of its own.
    Reads silver order lines; lines from ``first_month`` on are ignored, so a forecast never changes later.
    One aggregate per product gives all columns.
    """
    known = sales.where(F.col("sls_prd_key").isNotNull() & (F.col("sls_order_dt") < F.lit(first_month)))
    ordered = F.trunc("sls_order_dt", "month")

    def units(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("sls_quantity"))), F.lit(0)).cast("long")

    ahead = [_months_later(first_month, i) for i in range(months)]
    totals = known.groupBy("sls_prd_key").agg(
        F.min(ordered).alias("since"), units(ordered >= F.lit(_months_later(first_month, -USUAL_MONTHS))).alias("recent"),
        *[units(ordered == F.lit(_months_later(m, -12))).alias(f"year_before_{i}") for i, m in enumerate(ahead)])
    on_sale = F.least(F.months_between(F.lit(first_month), "since"), F.lit(float(USUAL_MONTHS)))
    rows = F.array(*[F.struct(F.lit(m).alias("month"), F.col(f"year_before_{i}").alias("last_year_quantity"))
                     for i, m in enumerate(ahead)])
    return totals.select(F.col("sls_prd_key").alias("product_number"), F.inline(rows),
                         F.greatest(F.col("recent") / on_sale, F.lit(0.0)).alias("forecast_quantity"))
