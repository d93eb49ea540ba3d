"""Demand forecasts: exact on small made-up sales, and better than last year's figures on held-out months."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import tables_dir
from tierflow.plans.forecast import forecast_product_demand
from tierflow.plans.silver import silver_sales
from tierflow.sources.tables import read_table

D = dt.date


def test_averages_the_year_before_and_ignores_later_orders(spark):
    sales = spark.createDataFrame([
        ("old", D(2023, 1, 5), 100), ("old", D(2024, 1, 31), 6), ("old", D(2024, 12, 31), 6), ("old", D(2025, 1, 1), 99),
        ("new", D(2024, 11, 30), 3), ("new", D(2024, 12, 1), None), ("back", D(2024, 2, 1), -5),
        ("later", D(2025, 1, 1), 1), (None, D(2024, 2, 1), 1), ("undated", None, 1)],
        "sls_prd_key string, sls_order_dt date, sls_quantity int")
    got = {(r.product_number, r.month): (r.last_year_quantity, r.forecast_quantity)
           for r in forecast_product_demand(sales, D(2025, 1, 1), 2).collect()}
    january, february = D(2025, 1, 1), D(2025, 2, 1)
    assert got == {("old", january): (6, 1.0), ("old", february): (0, 1.0), ("new", january): (0, 1.5),
                   ("new", february): (0, 1.5), ("back", january): (0, 0.0), ("back", february): (-5, 0.0)}


@pytest.mark.parametrize("first_month", [D(2024, 7, 1), D(2025, 4, 1), D(2025, 10, 1)])
def test_is_closer_than_last_year(spark, first_month):
    sales = silver_sales(read_table(spark, tables_dir("sf0.01"), "crm_sales_details"))
    real = sales.groupBy(F.col("sls_prd_key").alias("product_number"), F.trunc("sls_order_dt", "month").alias("month")).agg(
        F.sum("sls_quantity").alias("real"))
    rows = forecast_product_demand(sales, first_month).join(real, ["product_number", "month"], "left").fillna(0, ["real"])
    ours, last_year = rows.agg(F.sum(F.abs(F.col("forecast_quantity") - F.col("real"))),
                               F.sum(F.abs(F.col("last_year_quantity") - F.col("real")))).first()
    assert ours <= 0.9 * last_year
