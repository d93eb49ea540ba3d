"""Loads: safe replacement, reruns, audit trail, appends, quarantine and a consistent gold layer."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import tables_dir
from tierflow.plans import loads, silver
from tierflow.plans.schemas import EXTRACT_KINDS, EXTRACT_LINES, LOAD_TIME_COLUMN, SOURCE_TABLES
from tierflow.session import new_run_dir
from tierflow.sources import extracts
from tierflow.sources.storage import Warehouse
from tierflow.sources.tables import read_table, read_tables

AS_OF = dt.date(2026, 1, 1)


def _warehouse(spark, label):
    root = new_run_dir(spark, label)
    return Warehouse(spark, root, as_of=AS_OF, prefix=f"t{root.rsplit('-', 1)[-1]}_")


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def small(spark):
    return tables_dir("sf0.001")


def test_load_bronze_tables_equal_ingest_and_rerun_is_stable(spark, small):
    wh = _warehouse(spark, "bronze")
    lines = read_table(spark, small, "extract_lines")
    first = {r.table_name: (r.rows_loaded, r.rows_rejected) for r in loads.load_bronze(wh, lines).collect()}
    for k in EXTRACT_KINDS:
        expected = extracts.ingest_extract(lines, k, lineage=False)
        assert _bag(wh.read("bronze", k.table)) == _bag(expected)
        assert first[k.table][0] == expected.count()
    rejects = wh.read("bronze", loads.REJECTS_TABLE).groupBy("kind").count().collect()
    assert {r["kind"]: r["count"] for r in rejects} == {
        k.kind: first[k.table][1] for k in EXTRACT_KINDS if first[k.table][1]}
    before = {t: _bag(wh.read("bronze", t)) for t in SOURCE_TABLES}
    loads.load_bronze(wh, lines)
    assert {t: _bag(wh.read("bronze", t)) for t in SOURCE_TABLES} == before


def test_refused_load_keeps_previous_table_and_is_audited(spark, small):
    wh = _warehouse(spark, "refuse")
    lines = read_table(spark, small, "extract_lines")
    # A made-up sales extract whose only data line has too few fields.
    bad = spark.createDataFrame([("source_crm/sales_details_20991231_999999.csv", 2, "SO1,AB-1",
                                  dt.datetime(2099, 12, 31))], EXTRACT_LINES)
    loads.load_bronze(wh, lines)
    before = _bag(wh.read("bronze", "crm_sales_details"))
    with pytest.raises(loads.LoadError):
        loads.load_bronze(wh, lines.where(F.col("line_no") != 2).unionByName(bad), max_errors=0)
    assert _bag(wh.read("bronze", "crm_sales_details")) == before
    reloaded = extracts.ingest_extract(lines.where(F.col("line_no") != 2), extracts.KIND_BY_NAME["cust_info"], False)
    assert _bag(wh.read("bronze", "crm_cust_info")) == _bag(reloaded)  # other tables were replaced
    failed = wh.audit().where((F.col("status") == "failed") & (F.col("table_name") == "crm_sales_details"))
    assert failed.count() == 1


def test_load_silver_and_audit(spark, small):
    wh = _warehouse(spark, "silver")
    bronze = read_tables(spark, small, SOURCE_TABLES)
    result = {r.table_name: r.rows_loaded for r in loads.load_silver(wh, bronze).collect()}
    built = silver.build_silver(bronze, AS_OF)
    for t in SOURCE_TABLES:
        stored = wh.read("silver", t)
        assert stored.select(LOAD_TIME_COLUMN).distinct().count() == 1
        assert _bag(stored.drop(LOAD_TIME_COLUMN)) == _bag(built[t])
        assert result[t] == built[t].count()
    audit = loads.load_audit_log(wh).collect()
    assert len(audit) == 6 and all(r.status == "ok" and r.seconds >= 0 and r.error is None for r in audit)


def test_append_twice_doubles_every_row(spark, small):
    wh = _warehouse(spark, "append")
    sales = read_table(spark, small, "crm_sales_details")
    loads.append_silver_sales(wh, sales)
    loads.append_silver_sales(wh, sales)
    once = _bag(silver.silver_sales(sales))
    assert _bag(wh.read("silver", "crm_sales_details").drop(LOAD_TIME_COLUMN)) == Counter(
        {k: 2 * v for k, v in once.items()})


def test_refresh_twice_gives_same_tables_and_consistent_star(spark, small):
    wh = _warehouse(spark, "refresh")
    lines = read_table(spark, small, "extract_lines")
    first = _bag(loads.refresh_warehouse(wh, lines))
    tables = {t: _bag(wh.read("gold", t)) for t in ("dim_customers", "dim_products", "fact_sales")}
    assert _bag(loads.refresh_warehouse(wh, lines)) == first
    assert {t: _bag(wh.read("gold", t)) for t in tables} == tables
    fact, dc, dp = wh.read("gold", "fact_sales"), wh.read("gold", "dim_customers"), wh.read("gold", "dim_products")
    assert fact.count() >= wh.read("silver", "crm_sales_details").count()
    keys = dc.select("customer_key").distinct().count()
    assert keys == dc.count() and dc.agg(F.max("customer_key")).first()[0] == keys


def test_quarantine_splits_every_line_once(spark, small):
    b = read_tables(spark, small, ["crm_sales_details", "crm_prd_info", "crm_cust_info"])
    s = silver.silver_sales(b["crm_sales_details"])
    wh = _warehouse(spark, "quarantine")
    quarantined = loads.sales_quarantine(wh, s, silver.silver_products(b["crm_prd_info"]),
                                         silver.silver_customers(b["crm_cust_info"]))
    clean = wh.read("silver", loads.CLEAN_TABLE)
    assert _bag(clean) + _bag(quarantined.drop("reasons")) == _bag(s)
    assert quarantined.where(F.size("reasons") == 0).count() == 0


def test_extract_reconciliation_counts(spark, small):
    from tierflow import jobs

    lines = read_table(spark, small, "extract_lines")
    got = {r.table_name: r for r in jobs.extract_bronze_reconciliation(spark, small).collect()}
    for k in EXTRACT_KINDS:
        parsed = extracts.ingest_extract(lines, k).count()
        given = read_table(spark, small, k.table).count()
        assert (got[k.table].parsed_rows, got[k.table].given_rows, got[k.table].difference) == (
            parsed, given, given - parsed)


def test_failed_write_keeps_previous_table_and_is_audited(spark):
    wh = _warehouse(spark, "fail")
    good = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    wh.timed_load("silver", "t", lambda: wh.refresh_table(good, "silver", "t"))
    # A load whose rows cannot be computed: the cast of this text to int fails at run time.
    broken = spark.createDataFrame([("x",)], "v string").select(F.col("v").cast("int").alias("id"),
                                                                F.col("v"))
    spark.conf.set("spark.sql.ansi.enabled", "true")
    with pytest.raises(Exception):
        wh.timed_load("silver", "t", lambda: wh.refresh_table(broken, "silver", "t"))
    assert _bag(wh.read("silver", "t")) == _bag(good)
    statuses = sorted(r.status for r in wh.audit().where(F.col("table_name") == "t").collect())
    assert statuses == ["failed", "ok"]


def test_results_do_not_depend_on_shuffle_partitions(spark, small):
    from tierflow import jobs

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append((_bag(jobs.dim_products(spark, small)), _bag(jobs.customer_record_history(spark, small))))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_failed_gold_publish_keeps_previous_star(spark, small):
    wh = _warehouse(spark, "gold")
    s = silver.build_silver(read_tables(spark, small, SOURCE_TABLES), AS_OF)
    loads.publish_gold(wh, s)
    before = {t: _bag(wh.read("gold", t)) for t in ("dim_customers", "dim_products", "fact_sales")}
    # Order lines whose amount cannot be computed: the fact fails after both dimensions are written.
    broken = dict(s, crm_sales_details=s["crm_sales_details"].withColumn("sls_sales", F.lit("x").cast("int")))
    spark.conf.set("spark.sql.ansi.enabled", "true")
    with pytest.raises(Exception):
        loads.publish_gold(wh, broken)
    assert {t: _bag(wh.read("gold", t)) for t in before} == before
