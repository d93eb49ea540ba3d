"""Approximate statistics stay within their stated tolerances of the exact answers."""

from pyspark.sql import functions as F

from tests.conftest import tables_dir
from tierflow import jobs
from tierflow.plans import silver
from tierflow.sources.tables import read_table


def test_column_profile_within_five_percent(spark):
    folder = tables_dir("sf0.01")
    got = {(r.table_name, r.column_name): r for r in jobs.approx_column_profile(spark, folder).collect()}
    for table in ["crm_sales_details", "crm_cust_info"]:
        df = read_table(spark, folder, table)
        total = df.count()
        for c in df.columns:
            exact = df.where(F.col(c).isNotNull()).select(c).distinct().count()
            row = got[(table, c)]
            assert row.rows == total and row.nulls == df.where(F.col(c).isNull()).count()
            assert abs(row.distinct_estimate - exact) <= 0.05 * exact, (table, c)


def test_monthly_active_customers_within_two_percent(spark):
    folder = tables_dir("sf0.01")
    s = silver.silver_sales(read_table(spark, folder, "crm_sales_details")).where(
        F.col("sls_order_dt").isNotNull() & F.col("sls_cust_id").isNotNull())
    exact = {r.m: (r.n, r.lines) for r in s.groupBy(F.trunc("sls_order_dt", "month").alias("m")).agg(
        F.countDistinct("sls_cust_id").alias("n"), F.count(F.lit(1)).alias("lines")).collect()}
    got = jobs.approx_monthly_active_customers(spark, folder).collect()
    assert len(got) == len(exact)
    for r in got:
        n, lines = exact[r.month]
        assert r.lines == lines and abs(r.customers_estimate - n) <= 0.02 * n


def test_amount_quantiles_rank_within_one_percent(spark):
    folder = tables_dir("sf0.01")
    sales, dp, dc = jobs._star_inputs(spark, folder)
    from tierflow.plans.gold import sales_star

    star = sales_star(sales, dp, dc, product_attrs={"category": "category"}).where(F.col("sales_amount").isNotNull())
    amounts = {}
    for r in star.select("category", "sales_amount").collect():
        amounts.setdefault(r.category, []).append(r.sales_amount)
    for r in jobs.approx_amount_quantiles(spark, folder).collect():
        values = sorted(amounts[r.category])
        n = len(values)
        assert r.lines == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (r.category, q)


def test_hot_keys_report_all_over_one_percent_and_none_under(spark):
    folder = tables_dir("sf0.01")
    sales = read_table(spark, folder, "crm_sales_details")
    total = sales.count()
    got = {(r.key_column, r.key_value): r.share_estimate for r in jobs.approx_hot_keys(spark, folder).collect()}
    for col in ["sls_prd_key", "sls_cust_id"]:
        for r in sales.where(F.col(col).isNotNull()).groupBy(F.col(col).cast("string").alias("v")).count().collect():
            share = r["count"] / total
            if share >= 0.01:
                assert abs(got[(col, r.v)] - share) <= 0.001
            if share < 0.009:
                assert (col, r.v) not in got
