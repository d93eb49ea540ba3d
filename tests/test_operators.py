"""Generic operators on small rows built here."""

import datetime as dt

import pytest
from pyspark.sql import types as T

from tierflow.operators import quality
from tierflow.operators.dimensional import Lookup, resolve_dimension_keys
from tierflow.session import new_run_dir
from tierflow.sources.storage import Warehouse, conform_schema, publish_view, scan_table


def test_not_in_semantics_on_request(spark):
    left = spark.createDataFrame([(1,), (2,), (None,)], "v int")
    with_null = spark.createDataFrame([(1,), (None,)], "k int")
    without_null = spark.createDataFrame([(1,)], "k int")
    empty = spark.createDataFrame([], "k int")
    assert quality.find_unreferenced(left, "v", with_null, "k", null_aware=True).count() == 0
    assert [r.v for r in quality.find_unreferenced(left, "v", without_null, "k", null_aware=True).collect()] == [2]
    assert quality.find_unreferenced(left, "v", empty, "k", null_aware=True).count() == 3


def test_orphans_any_and_all(spark):
    sales = spark.createDataFrame([("p1", 1), ("p9", 1), ("p1", 9), ("p9", 9), (None, None)], "p string, c int")
    products = spark.createDataFrame([("p1",), ("p1",)], "p string")
    customers = spark.createDataFrame([(1,)], "c int")
    refs = {"no_p": ("p", products, "p"), "no_c": ("c", customers, "c")}
    assert quality.find_orphans(sales, refs, "any").count() == 4
    assert {(r.p, r.c) for r in quality.find_orphans(sales, refs, "all").collect()} == {("p9", 9), (None, None)}
    with pytest.raises(ValueError):
        quality.find_orphans(sales, refs, "some")


def test_enrich_multiplies_on_repeated_lookup_keys_and_resolve_keys(spark):
    facts = spark.createDataFrame([("a",), ("b",), (None,)], "nk string")
    dim = spark.createDataFrame([("a", 1), ("a", 2)], "nk string, key long")
    out = resolve_dimension_keys(facts, [(dim, "nk", "nk", "key")]).collect()
    assert sorted((r.nk or "", r.key or 0) for r in out) == [("", 0), ("a", 1), ("a", 2), ("b", 0)]
    fan = quality.check_join_fanout(facts, [Lookup(dim, "nk", "nk", {"key": "key"})], ["nk"]).collect()
    assert [(r.nk, r.duplicate_count) for r in fan] == [("a", 2)]


def test_conform_schema_orders_and_casts(spark):
    df = spark.createDataFrame([("7", "x", dt.date(2020, 1, 1))], "b string, a string, c date")
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.LongType())])
    out = conform_schema(df, schema)
    assert out.schema == schema and out.first() == ("x", 7)


def test_views_scans_and_sources_conflicts(spark):
    root = new_run_dir(spark, "ops")
    wh = Warehouse(spark, root, prefix=f"o{root.rsplit('-', 1)[-1]}_")
    df = spark.createDataFrame([("Male", "Female"), ("n/a", "Female"), ("n/a", None), ("n/a", None)],
                               "crm string, erp string")
    wh.refresh_table(df, "silver", "genders")
    renamed = scan_table(spark, wh.table_name("silver", "genders"), {"crm": "crm_gender"})
    assert renamed.columns == ["crm_gender"] and renamed.count() == 4
    publish_view(spark, "tf_genders_view", wh.read("silver", "genders"))
    conflicts = quality.profile_source_conflicts(spark.table("tf_genders_view"), "crm", "erp", "gender")
    assert {tuple(r) for r in conflicts.collect()} == {("Male", "Female", "Male", 1), ("n/a", "Female", "Female", 1),
                                                       ("n/a", None, "n/a", 2)}


def test_count_rows_and_profile(spark):
    a = spark.createDataFrame([(1, "x"), (2, None), (3, "x")], "i int, s string")
    counts = {r.table_name: r.rows for r in quality.count_rows({"a": a, "b": a.limit(1)}).collect()}
    assert counts == {"a": 3, "b": 1}
    prof = {(r.column_name, r.value): r.n_rows for r in quality.profile_distinct(a, ["s"], "a").collect()}
    assert prof == {("s", "x"): 2, ("s", None): 1}


def test_date_order_and_range_checks(spark):
    df = spark.createDataFrame([(dt.date(2020, 1, 2), dt.date(2020, 1, 1)), (dt.date(2020, 1, 1), None),
                                (dt.date(1900, 1, 1), dt.date(2030, 1, 1))], "a date, b date")
    assert quality.check_date_order(df, [("a", "b")]).count() == 1
    out = quality.check_date_range(df, "b", dt.date(1924, 1, 1), dt.date(2026, 1, 1)).collect()
    assert [r.b for r in out] == [dt.date(2030, 1, 1)]
    assert quality.check_non_negative(spark.createDataFrame([(0,), (-1,), (None,)], "c int"), "c").count() == 2
