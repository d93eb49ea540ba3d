"""Loads that build on earlier ones: registered keys, sales deliveries and the streamed customer table."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.conftest import tables_dir
from tierflow.plans import incremental, keys, silver
from tierflow.plans.schemas import CRM_CUST_INFO, KIND_BY_NAME
from tierflow.session import new_run_dir
from tierflow.sources.extracts import ingest_extract
from tierflow.sources.releases import Release
from tierflow.sources.storage import Warehouse
from tierflow.sources.tables import read_table
from tierflow.streaming.customers import UpsertedTable, stream_silver_customers
from tierflow.streaming.sales import folder_stream


@pytest.fixture()
def wh(spark):
    root = new_run_dir(spark, "incremental")
    return Warehouse(spark, root, as_of=dt.date(2026, 1, 1), prefix=f"i{root.rsplit('-', 1)[-1]}_")


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


# -- keys --------------------------------------------------------------------------------------

def _members(spark, ids, numbers):
    return {"customer": spark.createDataFrame([(i,) for i in ids], "id long"),
            "product": spark.createDataFrame([(n,) for n in numbers], "number string")}


def test_keys_are_never_changed_or_reused(wh, spark):
    assert keys.register_members(wh, _members(spark, [30, 4, None, 4], ["b", "B", "é"])) == 1
    first = _bag(keys.key_register(wh))
    assert first == Counter([("customer", "4", 1, 1), ("customer", "30", 2, 1),
                             ("product", "B", 1, 1), ("product", "b", 2, 1), ("product", "é", 3, 1)])
    keys.register_members(wh, _members(spark, [5, 1], ["a", "b"]))  # members may be absent from a later load
    second = _bag(keys.key_register(wh))
    assert second - first == Counter([("customer", "1", 3, 2), ("customer", "5", 4, 2), ("product", "a", 4, 2)])
    assert not first - second
    keys.register_members(wh, _members(spark, [30, 1, 4, 5], ["b", "B"]))
    assert _bag(keys.key_register(wh)) == second


def test_stored_facts_still_reach_their_customer_after_a_reload(wh, spark):
    keys.register_members(wh, _members(spark, [7, 9], []))
    sales = spark.createDataFrame([(7,), (9,), (None,)], "sls_cust_id long")
    facts = keys.with_stable_key(sales, keys.key_register(wh), "customer", "sls_cust_id", "customer_key").collect()
    keys.register_members(wh, _members(spark, [1, 7, 9], []))  # a smaller id would shift plain row numbers
    customers = spark.createDataFrame([(1,), (7,), (9,)], "customer_id long")
    dim = keys.with_stable_key(customers, keys.key_register(wh), "customer", "customer_id", "customer_key")
    reached = {r.customer_key: r.customer_id for r in dim.collect()}
    assert len(reached) == 3
    assert all(reached.get(f.customer_key) == f.sls_cust_id for f in facts)


# -- sales deliveries --------------------------------------------------------------------------

def _expected_restatements(spark, lines):
    """What each file changes, by a plain loop over the files in order of arrival."""
    rows = silver.silver_sales(ingest_extract(lines, KIND_BY_NAME["sales_details"]), ["file_name"]).collect()
    arrival = {r.file_name: r.loaded_at for r in lines.select("file_name", "loaded_at").distinct().collect()}
    per_file = defaultdict(lambda: defaultdict(list))
    for r in rows:
        per_file[r.file_name][r.sls_order_dt and r.sls_order_dt.replace(day=1)].append(r.sls_sales or 0)
    total, out = {}, Counter()
    for name in sorted(per_file, key=lambda n: (arrival[n], n)):
        for month, sales in per_file[name].items():
            before = total.get(month, 0)
            out[name, month, arrival[name], len(sales), sum(sales), before, before + sum(sales), month in total] += 1
            total[month] = before + sum(sales)
    return out, total


def test_deliveries_count_once_and_add_up_to_a_full_load(wh, spark, monkeypatch):
    lines = read_table(spark, tables_dir("sf0.01"), "extract_lines")
    names = [r.file_name for r in lines.where(F.col("file_name").contains("sales_details")).groupBy("file_name").agg(
        F.max("loaded_at").alias("at")).orderBy("at", "file_name").collect()]
    assert len(names) >= 4
    assert incremental.apply_sales_files(wh, lines.where(F.col("file_name").isin(names[:2]))) == 2
    publish = Release.publish
    with monkeypatch.context() as patched:  # a load that stops before its end counts for nothing
        patched.setattr(Release, "publish", lambda self: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            incremental.apply_sales_files(wh, lines)
    assert Release.publish is publish and wh.read("silver", incremental.FILES).count() == 2
    assert incremental.apply_sales_files(wh, lines.where(F.col("file_name").isin(names[1:3]))) == 1
    assert incremental.apply_sales_files(wh, lines) == len(names) - 3
    assert incremental.apply_sales_files(wh, lines) == 0
    expected, totals = _expected_restatements(spark, lines)
    assert _bag(wh.read("silver", incremental.RESTATEMENTS)) == expected
    assert {r.month: r.sales for r in wh.read("silver", incremental.TOTALS).collect()} == totals
    whole = silver.silver_sales(ingest_extract(lines, KIND_BY_NAME["sales_details"]), ["file_name", "line_no"])
    assert _bag(wh.read("silver", incremental.LINES)) == _bag(whole)


# -- streamed customers --------------------------------------------------------------------------

def test_customers_in_any_order_with_restarts_equal_the_batch_table(wh, spark, scratch):
    given = spark.read.parquet(f"{tables_dir('odd')}/crm_cust_info.parquet")
    rows = [tuple(r) for r in given.select(*CRM_CUST_INFO.fieldNames()).collect()]
    day = dt.date(2025, 1, 1)  # made-up ties: equal dates, a missing date, raw values that differ in spaces only
    rows += [(-1, "K", " b", "x", "s", "f", day), (-1, "K", "b", "x", "S", "F", day), (-1, "A", "z", None, None, None, None),
             (-2, None, "p", "q", "M", "M", None), (-2, "K", "p", "q", "M", "M", None)]
    expected = _bag(silver.silver_customers(spark.createDataFrame(rows, CRM_CUST_INFO)))
    random.Random(5).shuffle(rows)
    table = None
    for i in range(5):  # each start resumes from the checkpoint; repeated rows arrive again later
        part = rows[i::5] + rows[:20]
        spark.createDataFrame(part, CRM_CUST_INFO).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        table = UpsertedTable(wh, "silver", "crm_cust_info", "cst_id", silver.silver_customers(given), fold_every=2)
        source = folder_stream(spark, f"{scratch}/landing", CRM_CUST_INFO)
        stream_silver_customers(source, table, f"{scratch}/checkpoint").awaitTermination()
        stored = wh.read("silver", "crm_cust_info")
        assert stored.count() == stored.select("cst_id").distinct().count()
    assert _bag(wh.read("silver", "crm_cust_info")) == expected
    # After a crash the last batch may come again with the same rows.
    again = spark.read.schema(table.schema).parquet(f"{table.folder}/changed={4:012d}").collect()
    table.write_batch(spark.createDataFrame(again, table.schema), 4)
    assert again and _bag(wh.read("silver", "crm_cust_info")) == expected
