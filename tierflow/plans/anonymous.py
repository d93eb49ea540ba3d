"""A copy of the star schema for analysts who may not know who the customers are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.operators.anonymity import assign_alias, hide_in_groups
from tierflow.plans.gold import sales_star
from tierflow.plans.schemas import FACT_SALES_COLUMNS
from tierflow.sources.releases import Release
from tierflow.sources.storage import Warehouse

SHARED = "shared"
ATTRIBUTES = ["country", "gender", "marital_status", "birth_decade"]
# What small groups lose, in this order, until they are large enough.
GIVEN_UP = ["birth_decade", "country", "marital_status"]


def publish_anonymous_star(wh: Warehouse, sales: DataFrame, products: DataFrame, customers: DataFrame,
                           k: int = 10) -> DataFrame:
    """Publish ``shared.customers``, ``shared.products`` and ``shared.sales`` as one release.

    ``sales`` are silver order lines, ``products`` and ``customers`` the gold dimensions. A customer is
    published with country, gender, marital status and decade of birth, as far as at least ``k``
    customers share them (:func:`tierflow.operators.anonymity.hide_in_groups`); one who stands out even by
    gender alone is left out, but the sales stay. An alias that changes with every release takes the place of the
    customer key. Names, ids, numbers and dates of customers are not written.

    Returns the published customers with their number of order lines and revenue.
    """
    decade = (F.floor(F.year("birthdate") / 10) * 10).cast("int")
    people = customers.select("customer_key", "customer_id", "country", "gender", "marital_status", decade.alias("birth_decade"))
    hidden, left = hide_in_groups(people, ATTRIBUTES, GIVEN_UP, "customer_id", k)
    named = assign_alias(hidden, "alias_key", "customer_key")
    everyone = named.unionByName(left.withColumn("alias_key", F.lit(None).cast("long")))
    lines = sales_star(sales, products, everyone, customer_attrs={"alias_key": "alias_key"})

    release = Release(wh, SHARED)
    for table, rows in {
        "customers": named.select("alias_key", *ATTRIBUTES),
        "products": products,
        "sales": lines.select(*["alias_key" if c == "customer_key" else c for c in FACT_SALES_COLUMNS]),
    }.items():
        wh.timed_load(SHARED, table, lambda table=table, rows=rows: release.write(table, rows))
    release.publish()
    return customer_totals(wh.read(SHARED, "customers"), wh.read(SHARED, "sales"))


def customer_totals(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Anonymous customers with ``lines`` and ``total_sales``, both 0 without order lines."""
    totals = sales.where("alias_key IS NOT NULL").groupBy("alias_key").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sales_amount").cast("long").alias("total_sales"))
    return customers.join(totals, "alias_key", "left").select(
        "alias_key", *ATTRIBUTES, *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("lines", "total_sales")])
