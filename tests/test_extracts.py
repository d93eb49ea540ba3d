"""Extract-line parsing against a plain Python parser, on the delivered lines and on lines built here."""

import datetime as dt
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.conftest import tables_dir
from tierflow.plans.schemas import EXTRACT_KINDS, EXTRACT_LINES
from tierflow.sources import extracts

INT_RANGE = {"int": (-2**31, 2**31 - 1), "bigint": (-2**63, 2**63 - 1)}


def _split(text: str) -> list[str]:
    fields, quoted = [""], False
    for ch in text:
        if ch == "," and not quoted:
            fields.append("")
            continue
        quoted ^= ch == '"'
        fields[-1] += ch
    return fields


def _field(raw: str):
    if len(raw) >= 2 and raw[0] == '"' and raw[-1] == '"':
        raw = raw[1:-1]
    return None if raw == "" else raw


def _typed(value, type_name):
    """(ok, typed value) by the strict rules."""
    if value is None or type_name == "string":
        return True, value
    if type_name in INT_RANGE:
        if not re.fullmatch(r"-?[0-9]+", value):
            return False, None
        n = int(value)
        lo, hi = INT_RANGE[type_name]
        return (lo <= n <= hi), n
    if type_name == "date":
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value):
            return False, None
        try:
            return True, dt.date.fromisoformat(value)
        except ValueError:
            return False, None
    if type_name == "timestamp_ntz":
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?", value):
            return False, None
        try:
            return True, dt.datetime.fromisoformat(value)
        except ValueError:
            return False, None
    raise AssertionError(type_name)


def brute_force(rows):
    """(accepted rows per kind, rejects) from (file_name, line_no, line) tuples."""
    accepted = {k.kind: [] for k in EXTRACT_KINDS}
    rejects = []
    for file_name, line_no, line in rows:
        base = file_name.rsplit("/", 1)[-1]
        kind = next((k for k in EXTRACT_KINDS if base.startswith(k.kind)), None)
        text = line[:-1] if line.endswith("\r") else line
        if kind is None or line_no == 1 or text == "":
            continue
        fields = [_field(f) for f in _split(text)]
        if len(fields) != len(kind.columns):
            rejects.append((file_name, line_no, kind.kind, text, "field_count"))
            continue
        typed = [_typed(v, f.dataType.simpleString()) for v, f in zip(fields, kind.schema.fields)]
        if not all(ok for ok, _ in typed):
            rejects.append((file_name, line_no, kind.kind, text, "bad_value"))
            continue
        accepted[kind.kind].append((file_name, line_no, *[v for _, v in typed]))
    return accepted, rejects


def _check(spark, raw_rows):
    lines = spark.createDataFrame(
        [(f, n, line, dt.datetime(2025, 1, 1)) for f, n, line in raw_rows], EXTRACT_LINES)
    accepted, rejects = brute_force(raw_rows)
    for k in EXTRACT_KINDS:
        got = [tuple(r) for r in extracts.ingest_extract(lines, k).collect()]
        assert Counter(got) == Counter(accepted[k.kind]), k.kind
    got_rejects = [tuple(r) for r in extracts.rejected_lines(extracts.classify_lines(lines)).collect()]
    assert Counter(got_rejects) == Counter(rejects)


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_delivered_lines_match_plain_parser(spark, table_set):
    table = pq.read_table(f"{tables_dir(table_set)}/extract_lines.parquet").to_pylist()
    _check(spark, [(r["file_name"], r["line_no"], r["line"]) for r in table])


def test_built_lines(spark):
    # Made-up extract lines covering quoting, line ends and bad values.
    s = "source_crm/sales_details_20240105_000012.csv"
    c = "source_crm/cust_info_000001.csv"
    p = "source_crm/prd_info_000001.csv"
    rows = [
        (s, 1, "sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price\r"),
        (s, 2, "SO1,AB-1,11,20240101,20240105,20240110,10,1,10\r"),
        (s, 3, "SO1 ,AB-1,11,20240101,,,,1,\r"),
        (s, 4, "SO2,AB-1,1O,20240101,20240105,20240110,10,1,10"),
        (s, 5, "SO3,AB-1,11,20240101,20240105"),
        (s, 6, ""),
        (s, 7, "\r"),
        (s, 8, "SO4,AB-1,11,20240101,20240105,20240110,10,1,10,extra"),
        (s, 9, "SO5,AB-1,11,2147483648,20240105,20240110,10,1,10"),
        (s, 10, '"SO6","AB,1",11,20240101,20240105,20240110,-10,1,-10\r\r'),
        (s, 11, "   "),
        (c, 1, "﻿CST_ID,CST_KEY,CST_FIRSTNAME,CST_LASTNAME,CST_MARITAL_STATUS,CST_GNDR,CST_CREATE_DATE"),
        (c, 2, '1,KC01, Ann ,"Lee, Jr.",S,F,2020-02-29'),
        (c, 3, "2,KC02,Bo,Li,M,M,2021-02-29"),
        (c, 4, "3,KC03,Bo,Li,M,M,05/01/2021"),
        (c, 5, "4,KC04,Bo,Li,M,M,"),
        (c, 6, '5,"",Bo,Li,M,M,2021-01-01'),
        (p, 2, "7,CA-TN-X,Tent,12,R ,2020-01-01 10:00:00,2020-01-01"),
        (p, 3, "8,CA-TN-X,Tent,12,R ,2020-01-01 25:00:00,"),
        (p, 4, "9,CA-TN-X,Tent,-0,R ,2020-01-01T10:00:00,"),
        ("source_misc/other.csv", 2, "a,b"),
    ]
    _check(spark, rows)


def test_file_inventory(spark):
    f = "source_crm/sales_details_20240105_000001.csv"
    header = "sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price"
    rows = [(f, 1, "﻿" + header.upper() + "\r", dt.datetime(2024, 1, 8, 0, 0, 1)),
            (f, 2, "SO1,AB-1,11,20240101,20240105,20240110,10,1,10\r", dt.datetime(2024, 1, 8, 0, 0, 1)),
            (f, 3, "bad\r", dt.datetime(2024, 1, 8, 0, 0, 1)),
            ("source_erp/PX_CAT_G1V2.csv", 1, "ID,CAT,SUBCAT", dt.datetime(2024, 1, 1)),
            ("source_erp/PX_CAT_G1V2.csv", 2, "", dt.datetime(2024, 1, 1))]
    inv = {r.file_name: r for r in extracts.file_inventory(spark.createDataFrame(rows, EXTRACT_LINES)).collect()}
    sales, cats = inv[f], inv["source_erp/PX_CAT_G1V2.csv"]
    assert (sales.kind, sales.lines, sales.data_lines, sales.rejected_lines) == ("sales_details", 3, 2, 1)
    assert sales.header_ok and sales.crlf and sales.late
    assert (cats.lines, cats.data_lines, cats.rejected_lines, cats.header_ok, cats.crlf, cats.late) == (
        2, 0, 0, False, False, False)
