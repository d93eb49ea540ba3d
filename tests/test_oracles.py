"""Every job that has reference SQL returns exactly the rows of that SQL, on the regular
table set and on the copy with NULLs, repeated rows and repeated keys."""

from collections import Counter

import pytest

from tests.compare import bag_diff, duck_rows, norm_rows
from tests.conftest import RAW_TABLES, tables_dir
from tierflow import jobs, operator_jobs
from tierflow.plans.oracles import oracle_queries

ORACLES = oracle_queries()
# Reports whose contract fixes the row order.
ORDERED = {"sales_amount_inconsistencies", "sales_repair_preview", "gender_source_conflicts"}


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_reference_sql(spark, name, table_set):
    folder = tables_dir(table_set)
    expected_cols, expected = duck_rows(folder, ORACLES[name], RAW_TABLES)
    df = getattr(jobs, name, None) or getattr(operator_jobs, name)
    df = df(spark, folder)
    assert df.columns == expected_cols
    got = norm_rows(df.collect())
    assert Counter(got) == Counter(expected), bag_diff(got, expected)
    if name in ORDERED:
        assert got == expected
