"""Large tables: what one task holds must not grow with a frequent key or with the number of rows."""

import datetime as dt

import pytest

from tierflow import jobs
from tierflow.operators.cube import cube_totals
from tierflow.operators.quality import flag_missing_parents
from tierflow.operators.spreading import gather_rows
from tierflow.plans import analytics, checks, gold, reports

SALES = "sls_ord_num string, sls_prd_key string, sls_cust_id long, sls_order_dt date, sls_ship_dt date, sls_sales int, sls_quantity int"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def small_broadcasts(spark):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "20k")
    yield
    spark.conf.set(name, before)


def test_rows_stay_in_place_while_parents_are_looked_up(spark, small_broadcasts):
    parents = spark.range(50_000).withColumnRenamed("id", "parent")
    rows = spark.createDataFrame([(7,)] * 50 + [(-1,), (-1,), (None,)], "child long")
    flagged = flag_missing_parents(rows, {"missing": ("child", parents, "parent")})
    assert "SortMergeJoin" not in _plan(flagged)
    assert sorted((r.child or 0, r.missing) for r in flagged.collect()) == [(-1, True)] * 2 + [(0, True)] + [(7, False)] * 50


def test_partitions_follow_the_number_of_rows(spark):
    rows = spark.range(100).selectExpr("id % 30 as k")
    gathered = gather_rows(rows, ["k"], task_rows=10)
    assert gathered.rdd.getNumPartitions() == 11
    assert sum(len(set(p)) for p in gathered.rdd.map(lambda r: r.k).glom().collect()) == 30


def test_lines_are_not_grouped_before_they_are_dealt_out(spark):
    day = dt.date(2025, 1, 1)
    sales = spark.createDataFrame([("a", "p", 1, day, day, 2, 1)] * 2 + [("a", "q", 1, day, None, 3, 1)], SALES)
    repeated, summary = checks.duplicate_sales_lines(sales), reports.order_summary(sales)
    assert [tuple(r)[-1] for r in repeated.collect()] == [2]
    assert [tuple(r) for r in summary.collect()] == [("a", 3, 2, 1, 7, 3, day, day)]
    for df in (repeated, summary):
        assert "REPARTITION_BY_NUM" in _plan(df)


def test_lines_of_one_product_find_their_version_in_shares(spark, small_broadcasts):
    day = dt.date(2025, 1, 1)
    sales = spark.createDataFrame([(f"o{i}", "p", i, day, day, 5, 1) for i in range(40)] + [("x", None, 1, day, day, 5, 1)], SALES)
    products = spark.createDataFrame([("p", 1, 3, day, None), ("p", 2, 4, dt.date(2026, 1, 1), None)],
                                     "prd_key string, prd_id int, prd_cost int, prd_start_dt date, prd_end_dt date")
    found = gold.fact_sales_point_in_time(sales, products)
    assert sorted((r.product_id or 0, r.margin or 0) for r in found.collect()) == [(0, 0)] + [(1, 2)] * 40
    assert "_share" in next(line for line in _plan(found).splitlines() if "Join" in line)


def test_integrity_counts_lines_without_grouping_them_by_both_keys(spark):
    keys = [spark.createDataFrame([(1,), (2,)], f"{k} long") for k in ("customer_key", "product_key")]
    fact = spark.createDataFrame([(1, 1), (1, 9), (1, 9), (None, 2)], "customer_key long, product_key long")
    report = checks.gold_quality_report(*keys, fact)
    assert {r.check_name: r.violations for r in report.where("table_name = 'fact_sales'").collect()} == {"star_integrity": 3}
    assert not any("customer_key" in line and "product_key" in line for line in _plan(report).splitlines() if "HashAggregate(keys" in line)


def test_birth_dates_are_not_gathered_on_the_driver(spark):
    ids = spark.range(20)
    customers = ids.selectExpr("id as cst_id", "'k' || id as cst_key", "'Ana' as cst_firstname", "if(id = 3, '', 'Li') as cst_lastname")
    born = ids.selectExpr("'k' || id as cid", "if(id = 4, null, date'1990-01-01') as bdate")
    people = analytics.people_by_birthdate(customers, born)
    assert "Broadcast" not in _plan(people)
    assert sorted(r.cst_id for r in people.collect()) == sorted({*range(20)} - {3, 4})


def test_cube_shuffles_rows_by_the_counted_value_alone(spark):
    rows = spark.createDataFrame([(2024, "a", "o1"), (2025, "a", "o1"), (2025, None, None)], "year int, country string, ord string")
    cube = cube_totals(rows, ["year", "country"], {}, {"orders": "ord"})
    assert {(r.level, r.year, r.country, r.orders, r.lines) for r in cube.where("level in ('', 'country')").collect()} == {
        ("", None, None, 1, 3), ("country", None, "a", 1, 2), ("country", None, None, 0, 1)}
    by_value = [line for line in _plan(cube).splitlines() if "Exchange hashpartitioning(ord#" in line]
    assert len(by_value) == 1 and "country" not in by_value[0]


def test_lines_stay_in_place_while_products_are_looked_up(spark):
    day = dt.date(2025, 1, 1)
    silver = {
        "crm_cust_info": spark.createDataFrame([(1, "c1", "Ana", "Li", "Single", "Female", day)], "cst_id long, cst_key string, "
            "cst_firstname string, cst_lastname string, cst_marital_status string, cst_gndr string, cst_create_date date"),
        "erp_cust_az12": spark.createDataFrame([("c1", day, "Female")], "cid string, bdate date, gen string"),
        "erp_loc_a101": spark.createDataFrame([("c1", "France")], "cid string, cntry string"),
        "crm_prd_info": spark.createDataFrame([(1, "g", "p", "Pen", 3, "Road", day, None)], "prd_id int, cat_id string, "
            "prd_key string, prd_nm string, prd_cost int, prd_line string, prd_start_dt date, prd_end_dt date"),
        "erp_px_cat_g1v2": spark.createDataFrame([("g", "Gear", "Pens", "No")], "id string, cat string, subcat string, maintenance string")}
    sales = spark.createDataFrame([("o", "p", 1, day, day, day, 2, 1, 2), ("o", "q", 1, day, day, day, 2, 1, 2)],
                                  "sls_ord_num string, sls_prd_key string, sls_cust_id long, sls_order_dt date, sls_ship_dt date, "
                                  "sls_due_dt date, sls_sales int, sls_quantity int, sls_price int")
    fact = gold.fact_sales(sales, *jobs._dims(silver))
    assert "hashpartitioning(sls_prd_key" not in _plan(fact)
    assert sorted((r.product_key or 0, r.customer_key) for r in fact.collect()) == [(0, 1), (1, 1)]
