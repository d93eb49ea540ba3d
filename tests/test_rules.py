"""Hand-worked cases of each cleansing rule, on small rows built here (odd values included)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tierflow import functions as fx
from tierflow.operators import cleanse, dimensional, quality

D = dt.date


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_amount_and_price_repair_truth_table(spark):
    # (amount, quantity, price) -> (repaired amount, repaired price, passes the consistency rule)
    cases = [
        ((50, 2, 25), (50, 25, True)),
        ((None, 2, 25), (50, 25, True)),
        ((0, 2, 25), (50, 25, True)),
        ((-50, 2, 25), (50, 25, True)),
        ((40, 2, 25), (50, 25, True)),
        ((50, 2, None), (50, 25, True)),
        ((50, 2, -25), (50, 25, True)),
        ((40, 2, -25), (50, 20, False)),
        ((50, 2, 0), (0, 25, False)),
        ((7, 2, None), (7, 3, False)),
        ((-7, 2, None), (None, -3, False)),
        ((None, 2, None), (None, None, False)),
        ((50, 0, None), (50, None, False)),
        ((50, 0, 25), (0, 25, False)),
        ((50, None, 25), (50, 25, False)),
    ]
    df = spark.createDataFrame([c for c, _ in cases], "s int, q int, p int")
    out = cleanse.repair_amounts(df, "s", "q", "p")
    out = out.select("s", "q", "p", (~fx.amount_breaks_rule("s", "q", "p")).alias("ok")).collect()
    assert [(r.s, r.p, r.ok) for r in out] == [e for _, e in cases]


@pytest.mark.parametrize("raw, expected", [
    (20130105, D(2013, 1, 5)), (20600101, D(2060, 1, 1)), (0, None), (12345, None), (None, None),
    (20130230, None), (20240229, D(2024, 2, 29)), (20230229, None), (20131301, None), (20130100, None),
    (-20130105, None), (199912310, None),
])
def test_int_to_date(spark, raw, expected):
    assert one_col(spark, [raw], "int").select(fx.int_to_date("v")).first()[0] == expected


def test_composite_key_split(spark):
    df = spark.createDataFrame([("AB-CD-EF-12",), ("AB-CD",), (None,)], "k string")
    rows = df.select(fx.category_id("k"), fx.product_number("k")).collect()
    assert [tuple(r) for r in rows] == [("AB_CD", "EF-12"), ("AB_CD", ""), (None, None)]


def test_strip_prefix_once_and_case_sensitive(spark):
    rows = one_col(spark, ["NASX1", "NASNAS1", "XNAS1", "nasX", None]).select(fx.strip_prefix("v", "NAS")).collect()
    assert [r[0] for r in rows] == ["X1", "NAS1", "XNAS1", "nasX", None]


def test_remove_separators(spark):
    rows = one_col(spark, ["KC-01-2", "-", None]).select(fx.remove_separators("v")).collect()
    assert [r[0] for r in rows] == ["KC012", "", None]


def test_decode_codes(spark):
    crm = one_col(spark, [" f ", "Female", None, "m", "", "X"]).select(fx.decode("v", fx.CRM_GENDER)).collect()
    assert [r[0] for r in crm] == ["Female", "n/a", "n/a", "Male", "n/a", "n/a"]
    erp = one_col(spark, [" female", "", "MALE", " male ", "Other", None]).select(fx.decode("v", fx.ERP_GENDER))
    assert [r[0] for r in erp.collect()] == ["Female", "n/a", "Male", "Male", "n/a", "n/a"]


def test_country_standardization_keeps_other_values_untrimmed(spark):
    values = [" usa", "de", " ", "", None, " France", "France", "US", "United States"]
    rows = one_col(spark, values).select(fx.standardize("v", fx.COUNTRY_ALIASES)).collect()
    assert [r[0] for r in rows] == ["United States", "Germany", "n/a", "n/a", "n/a", " France", "France",
                                    "United States", "United States"]


def test_null_future_dates(spark):
    as_of = D(2026, 1, 1)
    rows = one_col(spark, [as_of, D(2026, 1, 2), D(1910, 1, 1), None], "date").select(fx.null_after("v", as_of))
    assert [r[0] for r in rows.collect()] == [as_of, None, D(1910, 1, 1), None]


def test_prefer_source(spark):
    df = spark.createDataFrame([("Male", "Female"), ("n/a", "Female"), ("n/a", None), (None, "Male")], "a string, b string")
    assert [r[0] for r in df.select(fx.prefer_source("a", "b")).collect()] == ["Male", "Female", "n/a", "Male"]


def test_keep_latest_null_date_loses_and_ties_break_ascending(spark):
    df = spark.createDataFrame([
        (1, "b", D(2020, 1, 1)), (1, "c", D(2020, 2, 1)), (1, "a", None), (1, "a", D(2020, 2, 1)),
        (2, "z", None), (2, "y", None),
    ], "id long, name string, d date")
    out = dimensional.keep_latest(df, ["id"], "d", ["name"]).orderBy("id").collect()
    assert [(r.id, r.name, r.d) for r in out] == [(1, "a", D(2020, 2, 1)), (2, "y", None)]


def test_derive_validity(spark):
    df = spark.createDataFrame([("K", dt.datetime(2011, 7, 1)), ("K", dt.datetime(2012, 7, 1, 9, 30)),
                                ("J", dt.datetime(2012, 1, 1))], "k string, s timestamp_ntz")
    out = dimensional.derive_validity(df, ["k"], "s", "e").orderBy("k", "s").collect()
    assert [r.e for r in out] == [None, D(2012, 6, 30), None]


def test_find_unreferenced_reports_null_keys(spark):
    left = one_col(spark, [1, 2, None], "int")
    right = spark.createDataFrame([(1,), (None,)], "k int")
    out = sorted((r.v for r in quality.find_unreferenced(left, "v", right, "k").collect()), key=lambda x: (x is not None, x))
    assert out == [None, 2]


def test_untrimmed_flags_both_ends_not_tabs_or_nulls(spark):
    df = one_col(spark, [" a", "a ", "a", "a\t", None])
    assert sorted(r.v for r in quality.check_untrimmed(df, ["v"]).collect()) == [" a", "a "]


def test_primary_key_check_reports_null_group_whatever_its_size(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "id long")
    out = {(r.id, r.row_count) for r in quality.check_primary_key(df, ["id"]).collect()}
    assert out == {(1, 2), (None, 1)}


def test_int_date_plausibility(spark):
    df = one_col(spark, [0, -1, 1234567, 20500102, 18991231, 20230231, None, 20200101], "int")
    flagged = [r.v for r in quality.check_int_dates(df, "v").collect()]
    assert flagged == [0, -1, 1234567, 20500102, 18991231]


def test_whole_years_between(spark):
    df = spark.createDataFrame([(D(2000, 1, 1),), (D(2000, 1, 2),), (D(1999, 12, 31),)], "b date")
    out = df.select(fx.whole_years_between("b", F.lit(D(2026, 1, 1)))).collect()
    assert [r[0] for r in out] == [26, 25, 26]
