"""Analytical reports on the star schema: customer behaviour, product performance and sales trends.

Every report starts from :func:`tierflow.plans.gold.sales_star`, the fact rows with the
attributes of the dimension rows their keys reach (NULL where a key is NULL). All are
partial-plus-final aggregations; windows only ever run over already aggregated rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierflow import functions as fx
from tierflow.operators.spreading import gather_rows
from tierflow.plans.gold import sales_star


def _sum(col: str, name: str):
    return F.sum(col).cast("long").alias(name)


def _grouped_star(sales: DataFrame, dim_products: DataFrame, dim_customers: DataFrame, extra=(),
                  product_attrs: dict | None = None, customer_attrs: dict | None = None) -> DataFrame:
    """Order lines summed per (product number, customer id, ``extra``) before joining the dimensions.

    The joins then carry one row per group instead of one per line (a hot product number shrinks
    to one row per customer and period after the map-side partial aggregate). A dimension row
    matched k times multiplies a group exactly as it would multiply each of its lines, so sums
    and line counts come out as on the line-level star. Columns: the extra groups, ``_amount``
    (NULL when every amount is NULL), ``_lines``, ``product_key``, ``customer_key`` and the
    requested attributes.
    """
    from tierflow.operators.dimensional import Lookup, enrich

    grouped = sales.groupBy("sls_prd_key", "sls_cust_id", *extra).agg(
        F.sum("sls_sales").cast("long").alias("_amount"), F.count(F.lit(1)).alias("_lines"))
    return enrich(grouped, [
        Lookup(dim_products, "sls_prd_key", "product_number", {"product_key": "product_key", **(product_attrs or {})}),
        Lookup(dim_customers, "sls_cust_id", "customer_id", {"customer_key": "customer_key", **(customer_attrs or {})}),
    ])


def _months_between(start: str, end: str):
    return ((F.year(end) - F.year(start)) * 12 + (F.month(end) - F.month(start))).cast("int")


def _line_totals(sales: DataFrame, *by) -> DataFrame:
    """Lines, revenue, quantity and date range of order lines per group."""
    return sales.groupBy(*by).agg(
        F.count(F.lit(1)).alias("lines"), _sum("sls_sales", "total_sales"), _sum("sls_quantity", "total_quantity"),
        F.min("sls_order_dt").alias("first_order_date"), F.max("sls_order_dt").alias("last_order_date"))


def _times_matches(groups: DataFrame, key: str, dim: DataFrame, natural_key: str, name: str) -> DataFrame:
    """Multiply groups of lines as a join with a dimension would, without joining its rows.

    A natural key held by several dimension rows repeats its lines, one held by none leaves them
    as they are. ``name`` is the number of dimension rows matched, so its sum over different natural keys
    counts distinct surrogate keys.
    """
    matches = dim.groupBy(F.col(natural_key).alias("_key")).agg(F.count(F.lit(1)).alias(name))
    times = F.coalesce(F.col(name), F.lit(1))
    repeated = {c: F.col(c) * times for c in ("lines", "total_sales", "total_quantity")}
    return groups.join(matches, F.col(key) == F.col("_key"), "left").drop("_key").withColumns(repeated)


def _merged(key: str, totals: DataFrame, **distinct: DataFrame) -> DataFrame:
    """Sum line totals per ``key`` and count the rows of each table in ``distinct``, which hold ``key`` alone.

    Every distinct count has been reduced to distinct pairs by an aggregate of its own, so order
    lines are never copied for it.
    """
    for name, pairs in distinct.items():
        totals = totals.unionByName(pairs.select(key, F.lit(1).alias(name)), allowMissingColumns=True)
    dates = {"first_order_date": F.min, "last_order_date": F.max}
    counts = {c: F.coalesce(F.sum(c), F.lit(0)).cast("long") for c in totals.columns if c not in (
        key, "total_sales", "total_quantity", *dates)}
    return totals.groupBy(key).agg(
        *[c.alias(name) for name, c in counts.items()], _sum("total_sales", "total_sales"),
        _sum("total_quantity", "total_quantity"), *[fn(c).alias(c) for c, fn in dates.items()])


def report_customers(sales: DataFrame, dim_products: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Per customer reached by a fact row: orders, lines, spend, product range and activity span.

    Order lines are reduced to customer ids before any join, so only totals meet the dimensions.
    """
    known = sales.where(F.col("sls_cust_id").isNotNull())
    per_product = _times_matches(_line_totals(known, "sls_cust_id", "sls_prd_key"), "sls_prd_key", dim_products,
                                 "product_number", "products").drop("sls_prd_key")
    orders = known.where(F.col("sls_ord_num").isNotNull()).select("sls_cust_id", "sls_ord_num").distinct()
    agg = dim_customers.select("customer_key", "customer_id", "country").join(
        _merged("sls_cust_id", per_product, orders=orders), F.col("customer_id") == F.col("sls_cust_id"))
    return agg.select(
        "customer_key", "customer_id", "country", "orders", "lines", "total_sales", "total_quantity", "products",
        "first_order_date", "last_order_date",
        _months_between("first_order_date", "last_order_date").alias("lifespan_months"),
        (F.col("total_sales") / F.nullif(F.col("orders"), F.lit(0))).cast("double").alias("avg_order_value"),
    )


def report_products(sales: DataFrame, dim_products: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Per current product reached by a fact row: orders, customers, revenue, quantity and selling price."""
    known = sales.where(F.col("sls_prd_key").isNotNull())
    per_customer = _times_matches(_line_totals(known, "sls_prd_key", "sls_cust_id"), "sls_cust_id", dim_customers,
                                  "customer_id", "customers").drop("sls_cust_id")
    orders = known.where(F.col("sls_ord_num").isNotNull()).select("sls_prd_key", "sls_ord_num").distinct()
    agg = dim_products.select("product_key", "product_number", "category", "subcategory").join(
        _merged("sls_prd_key", per_customer, orders=orders), F.col("product_number") == F.col("sls_prd_key"))
    return agg.select(
        "product_key", "product_number", "category", "subcategory", "orders", "customers", "total_sales",
        "total_quantity", "first_order_date", "last_order_date",
        (F.col("total_sales") / F.nullif(F.col("total_quantity"), F.lit(0))).cast("double").alias("avg_selling_price"),
    )


def sales_trend_monthly(sales: DataFrame, dim_products: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Per order month: revenue, quantity, orders, active customers and lines."""
    dated = sales.where(F.col("sls_order_dt").isNotNull()).withColumn("month", F.trunc("sls_order_dt", "month"))
    per_product = _times_matches(_line_totals(dated, "month", "sls_cust_id", "sls_prd_key"), "sls_prd_key",
                                 dim_products, "product_number", "_products")
    per_customer = _times_matches(
        per_product.groupBy("month", "sls_cust_id").agg(
            *[F.sum(c).alias(c) for c in ("lines", "total_sales", "total_quantity")],
            F.min("first_order_date").alias("first_order_date"), F.max("last_order_date").alias("last_order_date")),
        "sls_cust_id", dim_customers, "customer_id", "customers").drop("sls_cust_id")
    orders = dated.where(F.col("sls_ord_num").isNotNull()).select("month", "sls_ord_num").distinct()
    return _merged("month", per_customer, orders=orders).select(
        "month", "total_sales", "total_quantity", "orders", "customers", "lines")


def sales_by_country_category(sales: DataFrame, dim_products: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Revenue and lines per (customer country, product category); NULL is its own group."""
    star = _grouped_star(sales, dim_products, dim_customers, product_attrs={"category": "category"},
                         customer_attrs={"country": "country"})
    return star.groupBy("country", "category").agg(_sum("_amount", "total_sales"),
                                                   F.sum("_lines").cast("long").alias("lines"))


def top_products_by_category(sales: DataFrame, dim_products: DataFrame, dim_customers: DataFrame,
                             top: int = 5) -> DataFrame:
    """The ``top`` best-selling current products of each category by revenue.

    Revenue is first aggregated per product; the ranking window then runs over one row per
    product, and Spark applies the rank limit before the shuffle as well as after it.
    """
    star = _grouped_star(sales, dim_products, dim_customers,
                         product_attrs={"product_number": "product_number", "category": "category"})
    per_product = star.where(F.col("product_key").isNotNull()).groupBy(
        "category", "product_key", "product_number").agg(_sum("_amount", "total_sales"))
    w = Window.partitionBy("category").orderBy(F.col("total_sales").desc_nulls_last(), F.col("product_key").asc())
    ranked = per_product.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("category", F.col("rank").cast("int").alias("rank"), "product_key", "product_number",
                         "total_sales")


# Age bands of the customer-age report: (label, lowest age included); the last band is open-ended.
AGE_BANDS = [("under 20", 0), ("20-29", 20), ("30-39", 30), ("40-49", 40), ("50-59", 50), ("60 and over", 60)]


def customer_age_bands(sales: DataFrame, dim_products: DataFrame, dim_customers: DataFrame,
                       as_of: dt.date) -> DataFrame:
    """Customers and revenue per age band at ``as_of``; 'unknown' without a birth date or customer."""
    star = _grouped_star(sales, dim_products, dim_customers, customer_attrs={"birthdate": "birthdate"})
    age = fx.whole_years_between("birthdate", F.lit(as_of))
    band = F.when(F.col("birthdate").isNull(), "unknown")
    for label, lowest in reversed(AGE_BANDS):
        band = band.when(age >= lowest, label)
    band = band.otherwise(AGE_BANDS[0][0])
    return star.groupBy(band.alias("band")).agg(
        F.countDistinct("customer_key").alias("customers"),
        _sum("_amount", "total_sales"),
        F.sum("_lines").cast("long").alias("lines"),
    )


def yearly_category_growth(sales: DataFrame, dim_products: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Revenue per (category, year) with the previous calendar year's revenue and the change."""
    dated = sales.where(F.col("sls_order_dt").isNotNull())
    star = _grouped_star(dated, dim_products, dim_customers, [F.year("sls_order_dt").cast("int").alias("year")],
                         product_attrs={"category": "category"})
    yearly = star.groupBy("category", "year").agg(_sum("_amount", "total_sales"))
    w = Window.partitionBy("category").orderBy("year")
    prev_year, prev_sales = F.lag("year").over(w), F.lag("total_sales").over(w)
    prior = F.when(prev_year == F.col("year") - 1, prev_sales)
    out = yearly.select("category", "year", "total_sales", prior.alias("prior_year_sales"))
    return out.withColumn("change", F.col("total_sales") - F.col("prior_year_sales"))


def running_monthly_sales(sales: DataFrame, dim_products: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Monthly revenue with a running total that restarts each calendar year."""
    dated = sales.where(F.col("sls_order_dt").isNotNull())
    star = _grouped_star(dated, dim_products, dim_customers, [F.trunc("sls_order_dt", "month").alias("month")])
    monthly = star.groupBy("month").agg(
        F.coalesce(F.sum("_amount").cast("long"), F.lit(0).cast("long")).alias("total_sales"))
    w = Window.partitionBy(F.year("month")).orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select("month", "total_sales", F.sum("total_sales").over(w).cast("long").alias("running_total"))


def category_share(sales: DataFrame, dim_products: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Each product category's share of total revenue (lines without an amount left out);
    NULL if the revenue adds up to 0."""
    priced = sales.where(F.col("sls_sales").isNotNull())
    star = _grouped_star(priced, dim_products, dim_customers, product_attrs={"category": "category"})
    per_cat = star.groupBy("category").agg(_sum("_amount", "total_sales"))
    # One row per category: the grand total is a window over a handful of aggregated rows.
    total = F.sum("total_sales").over(Window.partitionBy())
    return per_cat.select("category", "total_sales", F.try_divide(F.col("total_sales"), total).cast("double").alias("share"))


def customer_retention_cohorts(sales: DataFrame, dim_products: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Customers by month of first order, counted in each later month they ordered.

    Lines are first reduced to distinct (customer, month) pairs; the cohort of a customer is
    then a window over at most one row per month of that customer. The product dimension is
    accepted for a uniform signature but not needed.
    """
    # The product join only repeats lines, which cannot change distinct (customer, month) pairs,
    # so lines are reduced to distinct (customer id, month) before the customer join.
    from tierflow.operators.dimensional import Lookup, enrich

    pairs = sales.where(F.col("sls_cust_id").isNotNull() & F.col("sls_order_dt").isNotNull()).select(
        "sls_cust_id", F.trunc("sls_order_dt", "month").alias("month")).distinct()
    keyed = enrich(pairs, [Lookup(dim_customers, "sls_cust_id", "customer_id", {"customer_key": "customer_key"})])
    active = keyed.where(F.col("customer_key").isNotNull()).select("customer_key", "month").distinct()
    with_cohort = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_key")))
    since = _months_between("cohort_month", "month").alias("months_since")
    return with_cohort.groupBy("cohort_month", since).agg(F.count(F.lit(1)).alias("active_customers"))


def order_summary(sales: DataFrame) -> DataFrame:
    """One row per order number of the silver order lines.

    Lines are reduced to distinct (order, product) and (order, customer) pairs, each by an aggregate of
    its own, and the pairs are then counted together. Most lines are a pair of their own, so lines are dealt
    out by pairs first.
    """
    by_product = gather_rows(sales, ["sls_ord_num", "sls_prd_key"]).groupBy("sls_ord_num", "sls_prd_key").agg(
        F.count(F.lit(1)).alias("lines"), _sum("sls_sales", "total_sales"), _sum("sls_quantity", "total_quantity"),
        F.min("sls_order_dt").alias("order_date"), F.max("sls_ship_dt").alias("ship_date"))
    by_customer = gather_rows(sales.select("sls_ord_num", "sls_cust_id"), ["sls_ord_num", "sls_cust_id"]).distinct()
    pairs = by_product.unionByName(by_customer, allowMissingColumns=True)
    return pairs.groupBy(F.col("sls_ord_num").alias("order_number")).agg(
        F.sum("lines").alias("lines"),
        F.count("sls_prd_key").alias("products"),
        F.count("sls_cust_id").alias("customers"),
        _sum("total_sales", "total_sales"),
        _sum("total_quantity", "total_quantity"),
        F.min("order_date").alias("order_date"),
        F.max("ship_date").alias("ship_date"),
    )


def fulfilment_lead_times(sales: DataFrame) -> DataFrame:
    """Shipping lead time and late shipments per order month of the silver order lines."""
    shipped = sales.where(F.col("sls_order_dt").isNotNull() & F.col("sls_ship_dt").isNotNull())
    days = F.datediff("sls_ship_dt", "sls_order_dt")
    return shipped.groupBy(F.trunc("sls_order_dt", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg(days).cast("double").alias("avg_ship_days"),
        F.max(days).cast("int").alias("max_ship_days"),
        F.count_if(F.col("sls_due_dt").isNotNull() & (F.col("sls_ship_dt") > F.col("sls_due_dt"))).alias("late_lines"),
    )


def approx_monthly_active_customers(sales: DataFrame, rsd: float = 0.0065) -> DataFrame:
    """Per order month: a HyperLogLog++ estimate of distinct ordering customers and the exact line count.

    ``rsd`` 0.0065 selects 2^15 registers (standard error about 0.6 %), keeping the estimate
    within 2 % of the true count at three standard errors.
    """
    from tierflow.operators.sketches import approx_distinct_by

    rows = sales.where(F.col("sls_order_dt").isNotNull() & F.col("sls_cust_id").isNotNull()).withColumn(
        "month", F.trunc("sls_order_dt", "month"))
    return approx_distinct_by(rows, ["month"], "sls_cust_id", rsd, "customers_estimate").select(
        "month", "customers_estimate", "lines")


def approx_amount_quantiles(sales: DataFrame, dim_products: DataFrame, dim_customers: DataFrame,
                            accuracy: int = 10_000) -> DataFrame:
    """Per product category: line count and approximate median, 90th and 99th percentile of amounts."""
    from tierflow.operators.sketches import approx_quantiles_by

    star = sales_star(sales, dim_products, dim_customers, product_attrs={"category": "category"})
    rows = star.where(F.col("sales_amount").isNotNull())
    out = approx_quantiles_by(rows, ["category"], "sales_amount", [0.5, 0.9, 0.99], ["p50", "p90", "p99"], accuracy)
    return out.select("category", "lines", *[F.col(c).cast("int").alias(c) for c in ("p50", "p90", "p99")])
