"""Loading bronze from CSV files on storage agrees with loading it from the same files' lines."""

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.conftest import tables_dir
from tierflow.plans import loads
from tierflow.plans.schemas import SOURCE_TABLES
from tierflow.session import new_run_dir
from tierflow.sources.storage import Warehouse
from tierflow.sources.tables import read_table


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def _write_files(table_set, folder):
    """Rebuild the delivered CSV files from their lines."""
    files = {}
    for r in pq.read_table(f"{tables_dir(table_set)}/extract_lines.parquet").to_pylist():
        files.setdefault(r["file_name"], []).append((r["line_no"], r["line"]))
    for name, lines in files.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(text for _, text in sorted(lines)) + "\n")


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_file_load_matches_line_load(spark, scratch, table_set):
    _write_files(table_set, f"{scratch}/src")
    root = new_run_dir(spark, "files")
    wh = Warehouse(spark, root, prefix=f"f{root.rsplit('-', 1)[-1]}_")
    from_files = {r.table_name: r for r in loads.load_bronze_files(wh, f"{scratch}/src").collect()}
    root2 = new_run_dir(spark, "lines")
    wh2 = Warehouse(spark, root2, prefix=f"l{root2.rsplit('-', 1)[-1]}_")
    from_lines = {r.table_name: r for r in
                  loads.load_bronze(wh2, read_table(spark, tables_dir(table_set), "extract_lines")).collect()}
    for t in SOURCE_TABLES:
        assert _bag(wh.read("bronze", t)) == _bag(wh2.read("bronze", t)), t
        assert from_files[t].rows_rejected == from_lines[t].rows_rejected, t
