"""Mending rejected extract lines while loading, and warnings about unusual files."""

import datetime as dt
import statistics

import pytest

from tierflow.plans import drift, loads
from tierflow.plans.schemas import CRM_CUST_INFO, EXTRACT_LINES, KIND_BY_NAME
from tierflow.session import new_run_dir
from tierflow.sources.extracts import file_load_counts
from tierflow.sources.storage import Warehouse

CUSTOMER_HEADER = KIND_BY_NAME["cust_info"].header
LOADED = dt.datetime(2025, 1, 1)


def _lines(spark, files: dict):
    """Extract lines of made-up files: name -> (arrival, data lines)."""
    header = {name: CUSTOMER_HEADER if "cust_info" in name else "header" for name in files}
    rows = [(name, i, text, at) for name, (at, data) in files.items() for i, text in enumerate([header[name], *data], 1)]
    return spark.createDataFrame(rows, EXTRACT_LINES)


@pytest.fixture()
def wh(spark):
    root = new_run_dir(spark, "recovery")
    return Warehouse(spark, root, as_of=dt.date(2026, 1, 1), prefix=f"r{root.rsplit('-', 1)[-1]}_")


# Customer lines invented for this test: the text, the repairs that work, and the recovered fields or None.
CUSTOMERS = [
    ("1,AW1,Ann,Lee,S,F,2025-01-02", None, None),
    ("1O,AW2,Bo,\"Li, Jr\",S,M,2025-01-02", ["letter_o"], ["10", "AW2", "Bo", "Li, Jr", "S", "M", "2025-01-02"]),
    ("3,AWO,Oo,,S,M,31/12/2024,,", ["extra_fields", "date_format"], ["3", "AWO", "Oo", None, "S", "M", "2024-12-31"]),
    ("o,AW4,Cy,Ma,S,M,01/02/2024,", ["extra_fields", "letter_o", "date_format"],
     ["0", "AW4", "Cy", "Ma", "S", "M", "2024-02-01"]),
    ("5,AW5,Di,Mo,S,F,31/02/2024,", ["extra_fields"], None),  # no such day
    ("6O,AW6,Ed,Ny,S,M,2024-13-01", ["letter_o"], None),
    ("7O,AW7,Fe,Ox,S,F,2024-01-01,x,", [], None),  # a ninth field with a value: nothing is touched
    ("8O,AW8", [], None),
    ("x9,AW9,Gi,Po,S,F,2024-01-01", [], None),
]


def test_rejected_lines_are_mended_and_loaded_once(wh, spark):
    lines = _lines(spark, {"cust_info_1.csv": (LOADED, [text for text, _, _ in CUSTOMERS])})
    expected = {i: (fields is not None, repairs, fields)
                for i, (_, repairs, fields) in enumerate(CUSTOMERS, 2) if repairs is not None}
    for _ in range(2):  # a rerun must not load anything twice
        loaded = {r.table_name: (r.rows_loaded, r.rows_rejected) for r in loads.load_bronze(wh, lines, repair=True).collect()}
        outcomes = wh.read(loads.BRONZE, loads.REPAIRS_TABLE).collect()
        assert {r.line_no: (r.recovered, r.repairs, r.fields) for r in outcomes} == expected
        assert len(outcomes) == len(expected)
        assert loaded["crm_cust_info"] == (4, 5)
        customers = wh.read(loads.BRONZE, "crm_cust_info")
        assert customers.schema.fieldNames() == CRM_CUST_INFO.fieldNames()
        assert sorted((r.cst_id, r.cst_key) for r in customers.collect()) == [(0, "AW4"), (1, "AW1"), (3, "AWO"), (10, "AW2")]
        rejects = wh.read(loads.BRONZE, loads.REJECTS_TABLE).collect()
        assert {r.line_no: r.line for r in rejects} == {i: CUSTOMERS[i - 2][0] for i, e in expected.items() if not e[0]}


def test_timestamps_keep_their_time(wh, spark):
    lines = _lines(spark, {"prd_info.csv": (LOADED, ["1,AB-CD-1,Bolt,5,R,05/06/2024 07:08:09,"])})
    loads.load_bronze(wh, lines, repair=True)
    assert wh.read(loads.BRONZE, loads.REPAIRS_TABLE).first().fields[5] == "2024-06-05 07:08:09"
    assert wh.read(loads.BRONZE, "crm_prd_info").first().prd_start_dt == dt.datetime(2024, 6, 5, 7, 8, 9)


def test_plain_loads_mend_nothing(wh, spark):
    lines = _lines(spark, {"cust_info_1.csv": (LOADED, [text for text, _, _ in CUSTOMERS])})
    loads.load_bronze(wh, lines)
    assert wh.read(loads.BRONZE, "crm_cust_info").count() == 1
    assert not wh.exists(loads.BRONZE, loads.REPAIRS_TABLE)


def test_declared_columns_take_quotes_as_text_and_refuse_long_values(wh, spark):
    text = "é" * 50
    files = {"cust_info_1.csv": (LOADED, [
        f"1,AW1,{text},Lee,S,F,2025-01-02\r",
        f"2,AW2,{text} ,Lee,S,F,2025-01-02",  # one space too many
        f"x,AW3,{text}!,Lee,S,F,2025-01-02",  # the bad number is found first
        '4,AW4,"Al","Lee, Jr",S,M,2025-01-02',  # the comma separates fields
        '5,AW5,"Al",,S,M,2025-01-02', "", "\r"]),
        "cust_info_2.csv": (LOADED, []), "LOC_A101.csv": (LOADED, ["a"]), "notes.csv": (LOADED, ["a"])}
    lines = _lines(spark, files)
    for _ in range(2):
        loads.load_bronze(wh, lines, as_declared=True)
        counts = file_load_counts(lines, wh.read(loads.BRONZE, loads.REJECTS_TABLE)).collect()
        assert sorted(tuple(r) for r in counts) == [
            ("LOC_A101.csv", "erp_loc_a101", 0, 1, 0, 0), ("cust_info_1.csv", "crm_cust_info", 2, 1, 1, 1),
            ("cust_info_2.csv", "crm_cust_info", 0, 0, 0, 0)]
        held = wh.read(loads.BRONZE, "crm_cust_info").collect()
        assert {(r.cst_id, r.cst_firstname, r.cst_lastname) for r in held} == {(1, text, "Lee"), (5, '"Al"', None)}
        assert len(held) == 2


def test_files_are_compared_with_the_ones_before_them(spark):
    good, nameless, broken = "1,AW1,Ann,Lee,S,F,2025-01-02", "1,AW1,,Lee,S,F,2025-01-02", "x"
    sizes = [10, 11, 9, 10, 12, 10, 40, 10]  # made-up deliveries; the seventh is unusual
    files = {f"cust_info_{i}.csv": (LOADED + dt.timedelta(days=i), [good] * n) for i, n in enumerate(sizes)}
    files["cust_info_8.csv"] = (LOADED + dt.timedelta(days=8), [nameless, broken, good, ""])
    files["cust_info_9.csv"] = (LOADED + dt.timedelta(days=9), [])
    files["LOC_A101.csv"] = (LOADED, ["a,b"])
    files["notes.csv"] = (LOADED, ["a,b"])
    rows = {(r.file_name, r.measure): r for r in drift.extract_drift_alerts(_lines(spark, files)).collect()}
    assert len(rows) == 10 * (2 + 7) + (2 + 2)
    for i, n in enumerate([*sizes, 2, 0]):
        row, earlier = rows[f"cust_info_{i}.csv", "lines"], [*sizes, 2][:i]
        assert row.value == n
        if i < 5:
            assert (row.usual, row.alert) == (None, False)
        else:
            assert row.usual == pytest.approx(statistics.mean(earlier))
            assert row.alert == (abs(n - row.usual) > 3 * statistics.stdev(earlier) + 0.000001)
    assert rows["cust_info_6.csv", "lines"].alert and not rows["cust_info_7.csv", "lines"].alert
    assert rows["cust_info_8.csv", "rejected"].value == pytest.approx(1 / 3) and rows["cust_info_8.csv", "rejected"].alert
    assert rows["cust_info_8.csv", "cst_firstname"].value == 0.5 and rows["cust_info_8.csv", "cst_firstname"].alert
    assert rows["cust_info_9.csv", "cst_firstname"].value is None and not rows["cust_info_9.csv", "cst_firstname"].alert
