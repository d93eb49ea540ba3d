"""Load jobs: full reloads of bronze, silver and gold, appends, quarantine and the audit trail.

Every job writes through a :class:`tierflow.sources.storage.Warehouse`; every table load is
timed and recorded in the warehouse's audit table, failures included (then re-raised).
"""

from __future__ import annotations

import time
from collections.abc import Iterable, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierflow import functions as fx
from tierflow.operators.quality import flag_missing_parents
from tierflow.plans import gold
from tierflow.plans.schemas import EXTRACT_KINDS, LOAD_TIME_COLUMN, SOURCE_TABLES, TEXT_LENGTH_LIMIT
from tierflow.plans.silver import SILVER_BUILDERS, silver_sales
from tierflow.sources.csvfiles import ingest_csv
from tierflow.sources.extracts import classify_lines, rejected_lines, repair_lines, repair_outcomes, typed_rows
from tierflow.sources.releases import Release
from tierflow.sources.storage import Warehouse, remove_own_folder, run_concurrently, stamp_load_time

BRONZE, SILVER, GOLD = "bronze", "silver", "gold"
REJECTS_TABLE, REPAIRS_TABLE = "extract_rejects", "extract_repairs"


class LoadError(RuntimeError):
    """A table load was refused or failed; the previous table stays readable."""


@contextmanager
def _failure_recorded(wh: Warehouse, tables: Iterable[str]):
    """Record a failure of work that several bronze tables share as a failed load of each."""
    start = time.monotonic()
    try:
        yield
    except Exception as exc:
        for table in tables:
            wh.record_load(BRONZE, table, None, time.monotonic() - start, "failed", f"{type(exc).__name__}: {exc}")
        raise


def load_bronze(wh: Warehouse, lines: DataFrame, max_errors: int | None = None, repair: bool = False,
                as_declared: bool = False) -> DataFrame:
    """Full reload of the six bronze tables from delivered extract lines.

    The lines are parsed once and staged, partitioned by extract kind; each bronze table and
    the reject table then read only their own partition. A table with more rejected lines than
    ``max_errors`` is not replaced: the refusal is recorded and the job raises after the other
    tables are loaded. Returns ``(table_name, rows_loaded, rows_rejected)``.

    With ``repair``, rejected lines with common typing errors are mended and loaded with the others;
    ``extract_repairs`` tells what became of each. As every load replaces the tables, a rerun
    loads no line twice. With ``as_declared``, quotes are ordinary text and lines with a text longer than
    the source system's columns allow are rejected.
    """
    spark = wh.spark
    staging = f"{wh.root}/{BRONZE}/_staging/{wh.run_id}"
    rules = {"quoted": False, "text_limit": TEXT_LENGTH_LIMIT} if as_declared else {}
    parsed = classify_lines(lines, **rules).where(F.col("is_data") & F.col("kind").isNotNull())
    if repair:
        parsed = repair_lines(parsed)
    # Accepted lines need only their fields; the raw text is kept for rejected lines alone, so
    # the staged copy is about the size of the input rather than twice it.
    text = F.when(F.col("reason").isNotNull(), F.col("text")).alias("text")
    to_stage = parsed.select("file_name", "line_no", "kind", text, "is_data", "fields", "reason",
                             *(["repairs"] if repair else []))
    try:
        with _failure_recorded(wh, [k.table for k in EXTRACT_KINDS]):
            to_stage.write.partitionBy("kind").parquet(staging)
            # With the schema declared, a delivery without data lines reads as an empty table.
            staged = spark.read.schema(to_stage.schema).parquet(staging)
        wh.timed_load(BRONZE, REJECTS_TABLE, lambda: wh.refresh_table(rejected_lines(staged), BRONZE, REJECTS_TABLE))
        if repair:
            wh.timed_load(BRONZE, REPAIRS_TABLE, lambda: wh.refresh_table(repair_outcomes(staged), BRONZE, REPAIRS_TABLE))
        rejected = {r["kind"]: r["n"] for r in
                    wh.read(BRONZE, REJECTS_TABLE).groupBy("kind").agg(F.count(F.lit(1)).alias("n")).collect()}
        refused, loaders = [], {}
        for k in EXTRACT_KINDS:
            n_rejected = int(rejected.get(k.kind, 0))
            if max_errors is not None and n_rejected > max_errors:
                wh.record_load(BRONZE, k.table, None, 0.0, "failed",
                               f"{n_rejected} rejected lines exceed max_errors={max_errors}")
                refused.append(k.table)
                continue
            loaders[k.table] = lambda k=k: wh.timed_load(BRONZE, k.table, lambda: wh.refresh_table(
                typed_rows(staged, k, lineage=False), BRONZE, k.table))
        # The six tables read their own staged partition and are independent of each other.
        loaded = run_concurrently(loaders)
        results = [(k.table, loaded.get(k.table, 0), int(rejected.get(k.kind, 0))) for k in EXTRACT_KINDS]
    finally:
        remove_own_folder(spark, staging)
    if refused:
        raise LoadError(f"bronze tables not replaced, too many rejected lines: {', '.join(refused)}")
    return spark.createDataFrame(results, "table_name string, rows_loaded bigint, rows_rejected bigint")


def load_bronze_files(wh: Warehouse, source_dir: str, max_errors: int | None = None, sep: str = ",",
                      locate=None) -> DataFrame:
    """Full reload of the six bronze tables from a folder of delivered CSV files.

    Files are found below ``source_dir`` by the start of their names (``sales_details*.csv``,
    ``cust_info*.csv``, ...); ``locate`` may instead map an extract kind to ``(path glob, file
    name pattern or None)``. All files of one kind load into one table, read by Spark's CSV
    reader in parallel. Rows that do not fit the bronze schema are kept in
    ``bronze.file_rejects``. A table with more rejects than ``max_errors`` is not replaced; the
    job raises after loading the others. Returns ``(table_name, rows_loaded, rows_rejected)``.
    """
    locate = locate or (lambda k: (source_dir, f"{k.kind}*.csv"))
    spark = wh.spark
    results, refused, reject_parts = [], [], []
    staging_root = f"{wh.root}/{BRONZE}/_staging/{wh.run_id}-files"
    try:
        for k in EXTRACT_KINDS:
            path, pattern = locate(k)
            with _failure_recorded(wh, [k.table]):
                load = ingest_csv(spark, path, k.schema, f"{staging_root}/{k.table}", sep, None, pattern)
            reject_parts.append(load.rejects.withColumn("table_name", F.lit(k.table)))
            if max_errors is not None and load.rejected > max_errors:
                wh.record_load(BRONZE, k.table, None, 0.0, "failed",
                               f"{load.rejected} rejected rows exceed max_errors={max_errors}")
                refused.append(k.table)
                results.append((k.table, 0, load.rejected))
                continue
            rows = wh.timed_load(BRONZE, k.table, lambda r=load.rows, t=k.table: wh.refresh_table(r, BRONZE, t))
            results.append((k.table, rows, load.rejected))
        all_rejects = reject_parts[0]
        for part in reject_parts[1:]:
            all_rejects = all_rejects.unionByName(part)
        wh.refresh_table(all_rejects, BRONZE, "file_rejects")
    finally:
        remove_own_folder(spark, staging_root)
    if refused:
        raise LoadError(f"bronze tables not replaced, too many rejected rows: {', '.join(refused)}")
    return spark.createDataFrame(results, "table_name string, rows_loaded bigint, rows_rejected bigint")


def load_silver(wh: Warehouse, bronze: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Full reload of the six silver tables, each stamped with the run's single load time.

    ``bronze`` maps table names to inputs; by default the warehouse's bronze tables are read.
    The six loads are independent. Returns ``(table_name, rows_loaded)``.
    """
    bronze = bronze or {t: wh.read(BRONZE, t) for t in SOURCE_TABLES}

    def load(table: str) -> int:
        build = SILVER_BUILDERS[table]
        df = build(bronze[table], wh.as_of) if table == "erp_cust_az12" else build(bronze[table])
        return wh.refresh_table(stamp_load_time(df, wh.load_time, LOAD_TIME_COLUMN), SILVER, table)

    # Each load reads only its own bronze table, so the six run as concurrent jobs. Planning a table
    # belongs to its load: it can run jobs and fail like the write.
    loaded = run_concurrently({t: lambda t=t: wh.timed_load(SILVER, t, lambda: load(t)) for t in SILVER_BUILDERS})
    return wh.spark.createDataFrame([(t, loaded[t]) for t in SILVER_BUILDERS], "table_name string, rows_loaded bigint")


def _silver_inputs(wh: Warehouse, silver: Mapping[str, DataFrame] | None) -> dict:
    if silver is not None:
        return dict(silver)
    return {t: wh.read(SILVER, t).drop(LOAD_TIME_COLUMN) for t in SOURCE_TABLES}


def publish_gold(wh: Warehouse, silver: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Build and publish ``gold.dim_customers``, ``gold.dim_products`` and ``gold.fact_sales``.

    Both dimensions are stored first and the fact is built from the stored copies, so its keys
    are exactly the published keys. The three tables form one release: readers move from the
    previous star schema to this one in a single step, or not at all if anything fails.
    Returns ``(table_name, rows)``.
    """
    s = _silver_inputs(wh, silver)
    release = Release(wh, GOLD)

    def store(table: str, build) -> int:
        return wh.timed_load(GOLD, table, lambda: release.write(table, build()))

    rows = run_concurrently({
        "dim_customers": lambda: store("dim_customers", lambda: gold.dim_customers(
            s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])),
        "dim_products": lambda: store("dim_products", lambda: gold.dim_products(
            s["crm_prd_info"], s["erp_px_cat_g1v2"])),
    })
    rows["fact_sales"] = store("fact_sales", lambda: gold.fact_sales(
        s["crm_sales_details"], release.written("dim_products"), release.written("dim_customers")))
    release.publish()
    return wh.spark.createDataFrame(list(rows.items()), "table_name string, rows bigint")


def refresh_warehouse(wh: Warehouse, lines: DataFrame, max_errors: int | None = None) -> DataFrame:
    """End to end: extract lines to bronze, bronze to silver, silver to gold, in that order.

    Returns ``(layer, table_name, rows)`` for the fifteen tables built. Each step reads what
    the previous one stored, so a rerun after a stop rebuilds the same state.
    """
    b = load_bronze(wh, lines, max_errors)
    s = load_silver(wh)
    g = publish_gold(wh)
    return (b.select(F.lit(BRONZE).alias("layer"), "table_name", F.col("rows_loaded").alias("rows"))
            .unionByName(s.select(F.lit(SILVER).alias("layer"), "table_name", F.col("rows_loaded").alias("rows")))
            .unionByName(g.select(F.lit(GOLD).alias("layer"), "table_name", "rows")))


def append_silver_sales(wh: Warehouse, sales: DataFrame) -> int:
    """Append cleansed order lines to the stored silver sales table without clearing it
    (created if absent); returns the rows appended."""
    stamped = stamp_load_time(silver_sales(sales), wh.load_time, LOAD_TIME_COLUMN)
    return wh.timed_load(SILVER, "crm_sales_details", lambda: wh.append_table(stamped, SILVER, "crm_sales_details"))


# Quarantine rules for cleansed order lines, in reporting order.
QUARANTINE_RULES = ["no_order_date", "date_order", "amount", "unknown_product", "unknown_customer"]
CLEAN_TABLE, QUARANTINE_TABLE = "crm_sales_details_clean", "crm_sales_details_quarantine"


def screen_sales(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Silver order lines with ``reasons``: the names of the quarantine rules each breaks, in order."""
    flagged = flag_missing_parents(sales, {
        "_no_product": ("sls_prd_key", products, "prd_key"),
        "_no_customer": ("sls_cust_id", customers, "cst_id"),
    })
    checks = {
        "no_order_date": F.col("sls_order_dt").isNull(),
        "date_order": F.coalesce((F.col("sls_order_dt") > F.col("sls_ship_dt"))
                                 | (F.col("sls_order_dt") > F.col("sls_due_dt")), F.lit(False)),
        "amount": fx.amount_breaks_rule("sls_sales", "sls_quantity", "sls_price"),
        "unknown_product": F.col("_no_product"),
        "unknown_customer": F.col("_no_customer"),
    }
    reasons = F.filter(F.array(*[F.when(checks[r], F.lit(r)) for r in QUARANTINE_RULES]), lambda x: x.isNotNull())
    return flagged.select(*sales.columns, reasons.alias("reasons"))


def sales_quarantine(wh: Warehouse, sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Split cleansed order lines into a clean table and a quarantine table with reasons.

    Lines are screened once and written once, partitioned by a quarantine flag; the two
    tables are the two partitions, so together they hold every line exactly once. Returns
    the quarantine table.
    """
    screened = screen_sales(sales, products, customers).withColumn("quarantined", F.size("reasons") > 0)
    path, _ = wh.write_version(screened, SILVER, "crm_sales_details_screened", partition_by=["quarantined"])
    clean_schema = T.StructType([f for f in sales.schema.fields])
    quarantine_schema = T.StructType([*sales.schema.fields, T.StructField("reasons", T.ArrayType(T.StringType()))])
    for table, flag, schema in ((CLEAN_TABLE, "false", clean_schema), (QUARANTINE_TABLE, "true", quarantine_schema)):
        wh.publish_version(SILVER, table, f"{path}/quarantined={flag}", schema)
    return wh.read(SILVER, QUARANTINE_TABLE)


def load_audit(wh: Warehouse) -> DataFrame:
    """The whole load audit trail of a warehouse, every run included."""
    return wh.audit()


def load_audit_log(wh: Warehouse) -> DataFrame:
    """This warehouse run's audit rows: ``(layer, table_name, rows, status, seconds, error)``."""
    return wh.audit().where(F.col("run_id") == wh.run_id).select(
        "layer", "table_name", "rows", "status", "seconds", "error")
