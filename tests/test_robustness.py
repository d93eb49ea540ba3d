"""Loads, streams and rules on awkward input: failures, part files, many quotes, added columns."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import tables_dir
from tierflow.functions.amounts import amount_breaks_rule
from tierflow.functions.csvline import split_fields
from tierflow.plans import checks, loads
from tierflow.plans.schemas import SOURCE_TABLES
from tierflow.sources.storage import Warehouse
from tierflow.sources.tables import read_table, read_tables
from tierflow.streaming.sales import table_stream


def _warehouse(spark, scratch, name):
    return Warehouse(spark, root=f"{scratch}/{name}", as_of=dt.date(2026, 1, 1), prefix=f"{name}_")


def test_lines_with_very_many_or_unpaired_quotes(spark):
    # Deliberately corrupted lines, made up for this test.
    lines = ['a,"b,c",d', 'A,B,C,"D', 'x,' + '"' * 40_000 + ',y', '"a,b', '"",z,']
    rows = spark.createDataFrame([(x,) for x in lines], "line string").select(split_fields("line").alias("f")).collect()
    assert [r.f for r in rows] == [["a", "b,c", "d"], ["A", "B", "C", '"D'], ["x", '"' * 39_998, "y"], ['"a,b'],
                                   [None, "z", None]]


def test_stream_reads_a_table_stored_as_part_files(spark, scratch):
    table = read_table(spark, tables_dir("sf0.001"), "crm_sales_details")
    table.repartition(3).write.parquet(f"{scratch}/crm_sales_details.parquet")
    for folder in (scratch, tables_dir("sf0.001")):
        query = (table_stream(spark, folder, "crm_sales_details").writeStream.format("memory").queryName("part_files")
                 .option("checkpointLocation", f"{scratch}/state{folder == scratch}").trigger(availableNow=True).start())
        query.awaitTermination()
        assert spark.table("part_files").count() == table.count()


def test_failing_table_leaves_the_other_five_and_six_audit_rows(spark, scratch):
    wh = _warehouse(spark, scratch, "broken")
    bronze = dict(read_tables(spark, tables_dir("sf0.001"), SOURCE_TABLES))
    bronze["crm_prd_info"] = bronze["crm_prd_info"].drop("prd_key")
    with pytest.raises(Exception, match="prd_key"):
        loads.load_silver(wh, bronze)
    status = {r.table_name: r.status for r in wh.audit().collect()}
    assert len(status) == 6 and {t for t, s in status.items() if s == "failed"} == {"crm_prd_info"}
    assert sum(wh.exists("silver", t) for t in SOURCE_TABLES) == 5


def test_delivery_without_data_lines_loads_empty_tables(spark, scratch):
    lines = read_table(spark, tables_dir("sf0.001"), "extract_lines").where("line_no = 1")
    rows = loads.load_bronze(_warehouse(spark, scratch, "headers"), lines).collect()
    assert len(rows) == 6 and {r.rows_loaded for r in rows} == {0}


def test_replacing_a_table_keeps_added_columns(spark, scratch):
    wh = _warehouse(spark, scratch, "grown")
    wh.refresh_table(spark.range(3), "silver", "t")
    wh.refresh_table(spark.range(2).withColumn("extra", F.lit("x")), "silver", "t")
    assert sorted(map(tuple, wh.read("silver", "t").collect())) == [(0, "x"), (1, "x")]


def test_corrupt_amounts_and_unknown_countries(spark):
    row = spark.createDataFrame([(5, 100_000, 100_000)], "s int, q int, p int")
    assert row.select(amount_breaks_rule("s", "q", "p")).first()[0]
    places = spark.createDataFrame([(None, "Germany"), (None, "France"), ("a", "n/a"), ("a", "Germany"), ("b", "Germany"),
                                    ("b", "France")], "cid string, cntry string")
    assert [tuple(r) for r in checks.customer_country_changes(places).collect()] == [("b", 2, ["France", "Germany"])]
