"""Analyses of customers and baskets on top of the warehouse's layers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.operators.baskets import item_pairs
from tierflow.operators.cube import cube_totals
from tierflow.operators.graph import linked_groups
from tierflow.operators.matching import near_texts
from tierflow.operators.ranking import band_of, band_starts
from tierflow.plans.gold import sales_star


def sales_cube(sales: DataFrame, dim_products: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Sales totals for every combination of year, country, category and product line, with all subtotals."""
    star = sales_star(sales, dim_products, dim_customers, {"category": "category", "product_line": "product_line"},
                      {"country": "country"})
    cube = cube_totals(star.withColumn("year", F.year("order_date")), ["year", "country", "category", "product_line"],
                       {"total_sales": "sales_amount", "total_quantity": "quantity"},
                       {"orders": "order_number", "customers": "customer_key"})
    return cube.select("level", "year", "country", "category", "product_line", "total_sales", "total_quantity",
                       "orders", "customers", "lines")


def customer_rfm_scores(report: DataFrame, scores: int = 5) -> DataFrame:
    """Score each customer of the customer report from 1 to ``scores`` on recency, frequency and value.

    A score tells what share of customers is strictly worse, so equal values share a score. Only the
    values at which scores start leave the executors.
    """
    rows = report.select("customer_key", "customer_id", "last_order_date", "orders", "total_sales").checkpoint(eager=True)
    judged = {"recency_score": "last_order_date", "frequency_score": "orders", "monetary_score": "total_sales"}
    return rows.select("*", *[band_of(c, band_starts(rows, c, scores)).alias(name) for name, c in judged.items()])


def products_bought_together(sales: DataFrame) -> DataFrame:
    """Products that share an order, how many orders hold both, and the lift: how many times more often
    than if customers chose them independently. Reads raw order lines; keys are compared as exact text."""
    items = sales.where(F.col("sls_ord_num").isNotNull() & F.col("sls_prd_key").isNotNull()).select(
        "sls_ord_num", "sls_prd_key").distinct().checkpoint(eager=True)
    baskets = items.select("sls_ord_num").distinct().count()
    held = items.groupBy("sls_prd_key").agg(F.count(F.lit(1)).alias("n"))
    both = item_pairs(items, "sls_ord_num", "sls_prd_key").groupBy("item_a", "item_b").agg(
        F.count(F.lit(1)).alias("orders_both"))
    a = held.select(F.col("sls_prd_key").alias("item_a"), F.col("n").alias("orders_a"))
    b = held.select(F.col("sls_prd_key").alias("item_b"), F.col("n").alias("orders_b"))
    lift = F.col("orders_both") * F.lit(float(baskets)) / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return both.join(a, "item_a").join(b, "item_b").select(
        F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"), "orders_both", "orders_a", "orders_b",
        lift.alias("lift"))


def people_by_birthdate(customers: DataFrame, demographics: DataFrame) -> DataFrame:
    """``(cst_id, bdate, name)`` of silver customers who have a full name, once for each birth date.

    Both sides are sorted: Spark judges the birth dates by their compressed files, some twenty times smaller
    than what it would gather on the driver to send them to every executor.
    """
    named = customers.where((F.col("cst_firstname") != "") & (F.col("cst_lastname") != "")).select(
        "cst_id", "cst_key", F.lower(F.concat_ws(" ", "cst_firstname", "cst_lastname")).alias("name"))
    born = demographics.where(F.col("bdate").isNotNull()).select("cid", "bdate").distinct()
    return named.join(born.hint("merge"), F.col("cst_key") == F.col("cid")).select("cst_id", "bdate", "name")


def duplicate_customer_candidates(customers: DataFrame, demographics: DataFrame, max_edits: int = 2) -> DataFrame:
    """Pairs of customer ids that probably belong to one person: a shared birth date, and names that at
    most ``max_edits`` single-character edits turn into each other.

    Reads silver customers and demographics. Names are compared once per birth date however many
    customers bear them. Customers without a first or last name or a birth date are left out.
    """
    people = people_by_birthdate(customers, demographics).checkpoint(eager=True)
    one = people.select(F.col("cst_id").alias("one"), "bdate", F.col("name").alias("text_a"))
    two = people.select(F.col("cst_id").alias("two"), "bdate", F.col("name").alias("text_b"))
    alike = near_texts(people, "bdate", "name", max_edits).join(one, ["bdate", "text_a"]).join(two, ["bdate", "text_b"])
    same = one.join(two.withColumnRenamed("text_b", "text_a"), ["bdate", "text_a"]).where(
        F.col("one") < F.col("two")).withColumn("edits", F.lit(0))
    pairs = alike.select("one", "two", "bdate", "edits").unionByName(same.select("one", "two", "bdate", "edits"))
    return pairs.where(F.col("one") != F.col("two")).groupBy(
        F.least("one", "two").alias("customer_id_a"), F.greatest("one", "two").alias("customer_id_b")).agg(
        F.min("bdate").alias("birthdate"), F.min("edits").cast("int").alias("name_edits"))


def merge_duplicate_customers(customers: DataFrame, candidates: DataFrame, sales: DataFrame) -> DataFrame:
    """Every silver customer with the person behind it, and that person's orders, lines and revenue.

    ``candidates`` are pairs of :func:`duplicate_customer_candidates`. A chain of pairs makes one person,
    named by its smallest customer id. Order lines are summed per customer and order first; only those
    sums meet the merged ids.
    """
    merged = linked_groups(candidates, "customer_id_a", "customer_id_b")
    people = customers.select("cst_id").join(merged, F.col("cst_id") == F.col("node"), "left").select(
        "cst_id", F.coalesce("group", "cst_id").alias("person_id"))
    sums = sales.where(F.col("sls_cust_id").isNotNull()).groupBy("sls_cust_id", "sls_ord_num").agg(
        F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum("sls_sales"), F.lit(0)).alias("sales"))
    per_order = sums.join(merged, F.col("sls_cust_id") == F.col("node"), "left").groupBy(
        F.coalesce("group", "sls_cust_id").alias("buyer"), "sls_ord_num").agg(
        F.sum("lines").alias("lines"), F.sum("sales").alias("sales"))
    bought = per_order.groupBy("buyer").agg(
        F.count("sls_ord_num").alias("orders"), F.sum("lines").alias("lines"), F.sum("sales").alias("sales"))
    held = people.groupBy(F.col("person_id").alias("person")).agg(F.count(F.lit(1)).alias("person_customers"))
    totals = held.join(bought, F.col("person") == F.col("buyer"), "left")
    return people.join(totals, F.col("person_id") == F.col("person")).select(
        "cst_id", "person_id", "person_customers",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(f"person_{c}") for c in ("orders", "lines", "sales")])
