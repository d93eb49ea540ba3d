"""Streaming jobs: results equal the batch plans, and a restart resumes from the checkpoint."""

import os
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.conftest import tables_dir
from tierflow.plans import silver
from tierflow.plans.schemas import CRM_SALES_DETAILS, EXTRACT_LINES
from tierflow.sources import extracts
from tierflow.streaming import sales as streams


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def _sales_parts(spark, folder):
    """The sales table split in three arrivals; the last holds older orders and re-sent copies."""
    sales = spark.read.parquet(f"{tables_dir('sf0.001')}/crm_sales_details.parquet")
    rows = sales.collect()
    third = len(rows) // 3
    late = sorted(rows[:third], key=lambda r: (r.sls_order_dt is None, r.sls_order_dt or 0))[:50]
    parts = [rows[third:2 * third], rows[2 * third:], rows[:third] + late]
    for i, part in enumerate(parts):
        spark.createDataFrame(part, CRM_SALES_DETAILS).coalesce(1).write.parquet(f"{folder}/landing_tmp/{i}")
    return sales, parts


def _land(folder, i):
    src = f"{folder}/landing_tmp/{i}"
    os.makedirs(f"{folder}/landing", exist_ok=True)
    for name in os.listdir(src):
        if name.endswith(".parquet"):
            os.link(os.path.join(src, name), f"{folder}/landing/part-{i}-{name}")


def test_silver_dedup_and_daily_totals_resume_after_restart(spark, scratch):
    sales, parts = _sales_parts(spark, scratch)
    all_rows = spark.createDataFrame([r for p in parts for r in p], CRM_SALES_DETAILS)
    jobs = {
        "silver": lambda src: streams.stream_silver_sales(src, f"{scratch}/silver", f"{scratch}/ck_silver"),
        "dedup": lambda src: streams.stream_dedup_resent_sales(src, f"{scratch}/dedup", f"{scratch}/ck_dedup"),
        "daily": lambda src: streams.stream_daily_sales_totals(src, f"{scratch}/daily", f"{scratch}/ck_daily"),
    }
    for i in range(len(parts)):
        _land(scratch, i)
        for start in jobs.values():  # each run stops when it has caught up, as after a stop
            start(streams.folder_stream(spark, f"{scratch}/landing", CRM_SALES_DETAILS)).awaitTermination()
    assert _bag(spark.read.parquet(f"{scratch}/silver")) == _bag(silver.silver_sales(all_rows))
    assert _bag(spark.read.parquet(f"{scratch}/dedup")) == _bag(all_rows.distinct())
    expected = streams.daily_totals(silver.silver_sales(all_rows))
    assert _bag(streams.latest_version(spark, f"{scratch}/daily")) == _bag(expected)


def test_sales_files_ingested_once_however_often_offered(spark, scratch):
    table = pq.read_table(f"{tables_dir('sf0.001')}/extract_lines.parquet").to_pylist()
    sales_files = sorted({r["file_name"] for r in table if "sales_details" in r["file_name"]})
    lines = spark.createDataFrame([tuple(r[c] for c in EXTRACT_LINES.fieldNames()) for r in table], EXTRACT_LINES)
    offers = [sales_files[:2], sales_files[1:], sales_files[:1]]  # files offered again later
    for i, files in enumerate(offers):
        lines.where(F.col("file_name").isin(files)).coalesce(1).write.parquet(f"{scratch}/landing_tmp/{i}")
        _land(scratch, i)
        src = streams.folder_stream(spark, f"{scratch}/landing", EXTRACT_LINES)
        streams.stream_ingest_sales_files(src, f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    schema = extracts.ingest_extract(lines, extracts.KIND_BY_NAME["sales_details"]).schema
    got = streams.read_batches(spark, f"{scratch}/out/rows", schema)
    expected = extracts.ingest_extract(lines, extracts.KIND_BY_NAME["sales_details"])
    assert _bag(got) == _bag(expected)


def test_extract_file_audit_matches_inventory(spark, scratch):
    lines = spark.read.parquet(f"{tables_dir('sf0.001')}/extract_lines.parquet")
    lines.coalesce(1).write.parquet(f"{scratch}/landing")
    src = streams.folder_stream(spark, f"{scratch}/landing", EXTRACT_LINES)
    streams.stream_extract_file_audit(src, f"{scratch}/audit", f"{scratch}/ck").awaitTermination()
    inventory = extracts.file_inventory(lines).select("file_name", "kind", "loaded_at", "lines", "data_lines",
                                                      "rejected_lines")
    assert _bag(streams.latest_version(spark, f"{scratch}/audit")) == _bag(inventory)
