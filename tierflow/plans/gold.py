"""Gold layer: the customer and product dimensions, the sales fact and point-in-time views.

Surrogate keys are dense row numbers (1..N) in a total order, assigned by
:func:`tierflow.operators.dimensional.assign_surrogate_key` without a single-partition window.
Store the dimensions before building the fact from the stored copies, so that the keys in the
fact are the keys readers see (:func:`tierflow.plans.loads.publish_gold`).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow import functions as fx
from tierflow.operators.cleanse import current_versions
from tierflow.operators.dimensional import Lookup, assign_surrogate_key, enrich, sequence_within_keys
from tierflow.plans.schemas import DIM_CUSTOMERS_COLUMNS, DIM_PRODUCTS_COLUMNS, FACT_SALES_COLUMNS


# Into how many shares the lines of each product are dealt to find their versions.
VERSION_SHARES = 8


def customer_rows(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Silver customers enriched with ERP birth date, country and fallback gender (no keys yet).

    Joins are exact on ``cst_key = cid``: a repeated ERP id multiplies the customer, a miss
    gives NULL country and birth date.
    """
    joined = enrich(customers, [
        Lookup(demographics, "cst_key", "cid", {"bdate": "_bdate", "gen": "_gen"}),
        Lookup(locations, "cst_key", "cid", {"cntry": "_cntry"}),
    ])
    return joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("_cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        fx.prefer_source("cst_gndr", "_gen").alias("gender"),
        F.col("_bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
    )


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """The customer dimension, keyed 1..N by customer id, ties broken by the other columns."""
    rows = customer_rows(customers, demographics, locations)
    return assign_surrogate_key(rows, "customer_key", DIM_CUSTOMERS_COLUMNS[1:])


def product_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions with their category attributes (no keys yet)."""
    current = current_versions(products, "prd_end_dt")
    joined = enrich(current, [
        Lookup(categories, "cat_id", "id", {"cat": "_cat", "subcat": "_subcat", "maintenance": "_maint"}),
    ])
    return joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("_cat").alias("category"),
        F.col("_subcat").alias("subcategory"),
        F.col("_maint").alias("maintenance"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )


# Surrogate-key order of products: start date, product number, then everything else.
PRODUCT_KEY_ORDER = ["start_date", "product_number", "product_id", "product_name", "category_id", "category",
                     "subcategory", "maintenance", "cost", "product_line"]


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """The product dimension: current versions only, numbered after that filter."""
    rows = product_rows(products, categories)
    return assign_surrogate_key(rows, "product_key", PRODUCT_KEY_ORDER).select(*DIM_PRODUCTS_COLUMNS)


def sales_star(sales: DataFrame, products: DataFrame, customers: DataFrame,
               product_attrs: Mapping[str, str] | None = None,
               customer_attrs: Mapping[str, str] | None = None) -> DataFrame:
    """Silver order lines with both surrogate keys and, optionally, dimension attributes.

    ``products`` and ``customers`` are the dimensions. Each line is left-joined on its natural
    keys, so every line stays (a miss gives NULL key and attributes) and a natural key held by
    several dimension rows multiplies the line. Because a fact row's surrogate key names
    exactly the dimension row it was matched with, attributes carried here equal those a
    second join on the surrogate key would fetch -- one join per dimension instead of two.
    """
    p_cols = {"product_key": "product_key", **(product_attrs or {})}
    c_cols = {"customer_key": "customer_key", **(customer_attrs or {})}
    star = enrich(sales, [
        Lookup(products, "sls_prd_key", "product_number", p_cols),
        Lookup(customers, "sls_cust_id", "customer_id", c_cols),
    ])
    fact = [
        F.col("sls_ord_num").alias("order_number"),
        F.col("product_key"),
        F.col("customer_key"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("ship_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
    ]
    extra = [F.col(c) for c in [*(product_attrs or {}).values(), *(customer_attrs or {}).values()]]
    return star.select(*fact, *extra)


def fact_sales(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """The sales fact: silver order lines with natural keys swapped for surrogate keys."""
    return sales_star(sales, products, customers).select(*FACT_SALES_COLUMNS)


def product_version_history(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Every product version, current or not, with its validity range and category attributes.

    ``version`` numbers the rows of one (category id, product number) by start date, then
    product id (NULLs first).
    """
    joined = enrich(products, [Lookup(categories, "cat_id", "id", {"cat": "category", "subcat": "subcategory"})])
    order = [F.col(c).asc_nulls_first() for c in
             ["prd_start_dt", "prd_id", "prd_end_dt", "prd_nm", "prd_cost", "prd_line", "category", "subcategory"]]
    seq = sequence_within_keys(joined, ["cat_id", "prd_key"], order, None, "_version", "_last")
    return seq.select(
        F.col("prd_id").alias("product_id"),
        F.col("cat_id").alias("category_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        "category", "subcategory",
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("valid_from"),
        F.col("prd_end_dt").alias("valid_to"),
        F.col("prd_end_dt").isNull().alias("is_current"),
        F.col("_version").cast("int").alias("version"),
    )


def fact_sales_point_in_time(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines matched to the product version valid on the order date, with its cost and the margin.

    An equi-join on the product number with the validity range as an extra condition, so Spark
    plans a hash or sort-merge join (never a nested loop). Several valid versions multiply the
    line; no match, or a NULL order date, gives NULL version columns.

    The best-selling product can hold a tenth of all lines. So each product's lines are dealt into
    ``VERSION_SHARES`` shares by order, and its few versions meet every share.
    """
    share = F.pmod(F.xxhash64("sls_ord_num", "sls_cust_id"), F.lit(VERSION_SHARES)).cast("int")
    shares = F.explode(F.sequence(F.lit(0), F.lit(VERSION_SHARES - 1))).alias("_share")
    sales = sales.withColumn("_line_share", share)
    versions = products.select(
        F.col("prd_key").alias("_pk"), F.col("prd_id").alias("product_id"), F.col("prd_cost").alias("cost"),
        F.col("prd_start_dt").alias("_from"), F.col("prd_end_dt").alias("_to"), shares)
    cond = ((sales["sls_prd_key"] == versions["_pk"]) & (sales["_line_share"] == versions["_share"])
            & (versions["_from"] <= sales["sls_order_dt"])
            & (versions["_to"].isNull() | (versions["_to"] >= sales["sls_order_dt"])))
    joined = sales.join(versions, cond, "left")
    return joined.select(
        F.col("sls_ord_num").alias("order_number"),
        F.col("sls_prd_key").alias("product_number"),
        F.col("sls_cust_id").alias("customer_id"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        "product_id", "cost",
        (F.col("sls_sales").cast("long") - F.col("sls_quantity").cast("long") * F.col("cost").cast("long"))
        .alias("margin"),
    )
