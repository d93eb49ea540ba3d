"""Streams and reports that other jobs read by table name, and the lenient forms of key and file rules."""

import datetime as dt

import pytest

from tests.conftest import tables_dir
from tierflow import jobs
from tierflow.operators.cleanse import strip_key_prefix
from tierflow.operators.dimensional import Lookup, enrich
from tierflow.plans.schemas import CRM_SALES_DETAILS
from tierflow.plans.silver import silver_sales
from tierflow.session import refuse_machine_local
from tierflow.sources.storage import Warehouse, conform_schema
from tierflow.streaming import sales as streams


def test_a_restarted_stream_appends_to_the_same_table(spark, scratch):
    sales = spark.read.parquet(f"{tables_dir('sf0.001')}/crm_sales_details.parquet")
    parts = sales.randomSplit([0.5, 0.5], seed=1)
    schema = silver_sales(sales).schema
    for part in parts:
        part.write.mode("append").parquet(f"{scratch}/landing")
        wh = Warehouse(spark, f"{scratch}/wh", dt.date(2026, 1, 1), prefix="restart_")
        source = streams.folder_stream(spark, f"{scratch}/landing", CRM_SALES_DETAILS)
        streams.stream_silver_sales(source, wh.stream_folder("silver", "sales", schema), f"{scratch}/ck").awaitTermination()
    spark.catalog.refreshTable("restart_silver.sales")
    assert wh.read("silver", "sales").count() == sales.count()


def test_a_stream_does_not_take_over_a_loaded_table(spark, scratch):
    wh = Warehouse(spark, scratch, dt.date(2026, 1, 1), prefix="taken_")
    rows = spark.range(3)
    wh.refresh_table(rows, "silver", "sales")
    with pytest.raises(ValueError, match="other loads"):
        wh.stream_folder("silver", "sales", rows.schema)
    assert wh.read("silver", "sales").count() == 3


def test_gold_is_read_by_its_stable_names(spark):
    for _ in range(2):
        counts = {r.table_name: r.rows for r in jobs.publish_gold(spark, tables_dir("sf0.001")).collect()}
        assert {t: spark.table(f"gold.{t}").count() for t in counts} == counts


def test_silver_report_reads_order_lines_twice_at_most(spark):
    plan = jobs.silver_quality_report(spark, tables_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < sum("Relation" in line and "sls_ord" in line for line in plan.splitlines()) <= 2


def test_lenient_keys_ignore_case_and_trailing_spaces(spark):
    left = spark.createDataFrame([("ab ",), ("AB",), (" ab",), (None,)], "k string")
    right = Lookup(spark.createDataFrame([("Ab", 1)], "k string, v int"), "k", "k", {"v": "v"})
    assert sorted(r.v or 0 for r in enrich(left, [right], lenient=True).collect()) == [0, 0, 1, 1]
    assert not any(r.v for r in enrich(left, [right]).collect())
    keys = spark.createDataFrame([("nasKC1",), ("KC2",)], "k string")
    assert [r.k for r in strip_key_prefix(keys, "k", "NAS", lenient=True).collect()] == ["KC1", "KC2"]


def test_declared_text_length_is_enforced(spark):
    names = spark.createDataFrame([("abc",), (None,)], "name string")
    assert conform_schema(names, names.schema, 3).count() == 2
    with pytest.raises(Exception, match="name holds a text of more than 2 characters"):
        conform_schema(names, names.schema, 2).collect()


def test_checkpoints_on_a_cluster_need_shared_storage():
    refuse_machine_local("local[4]", "file", "/tmp/x")
    refuse_machine_local("spark://host:7077", "s3a", "s3a://bucket/x")
    with pytest.raises(RuntimeError, match="shared storage"):
        refuse_machine_local("spark://host:7077", "file", "/tmp/x")
