"""The command-line entry point lists and runs jobs."""

from tests.conftest import tables_dir
from tierflow.__main__ import job_names, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == job_names() and "dim_customers" in listed and "stream_fact_sales" in listed


def test_runs_a_job_into_a_folder(spark, scratch):
    assert main(["category_coverage", tables_dir("sf0.001"), "--out", f"{scratch}/out"]) == 0
    assert spark.read.parquet(f"{scratch}/out").columns == ["category_id", "product_rows", "category_rows", "status"]
