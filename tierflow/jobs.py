"""Runnable jobs: each takes a session and the folder of raw tables and returns a DataFrame.

The raw tables are stored as ``<tables_dir>/<name>.parquet``: the six bronze extracts
(``crm_cust_info``, ``crm_prd_info``, ``crm_sales_details``, ``erp_cust_az12``,
``erp_loc_a101``, ``erp_px_cat_g1v2``) and ``extract_lines``, the delivered CSV files as lines.

Jobs that store tables build a fresh warehouse under the session's checkpoint folder (the
shared folder named by ``spark.checkpoint.dir``) and return what they stored, read back.
``as_of`` is the reporting date for date rules and ages; it defaults to the first day after
the period the extracts cover.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierflow import functions as fx
from tierflow.plans import (analytics, anonymous, checks, drift, forecast, gold, incremental, keys, loads, recommend,
                            reports, silver)
from tierflow.plans.schemas import KIND_BY_NAME, LOAD_TIME_COLUMN, SOURCE_TABLES
from tierflow.session import new_run_dir
from tierflow.sources import extracts
from tierflow.sources.intermediate import store
from tierflow.sources.storage import Warehouse, run_concurrently
from tierflow.sources.tables import read_table, read_tables
from tierflow.operators import sketches
from tierflow.streaming import sales as streams
from tierflow.streaming.customers import UpsertedTable, stream_silver_customers as start_silver_customers

# Reporting date of the bundled jobs.
REPORTING_DATE = dt.date(2026, 1, 1)


def _bronze(spark: SparkSession, tables_dir: str) -> dict:
    return read_tables(spark, tables_dir, SOURCE_TABLES)


def _silver(spark: SparkSession, tables_dir: str, as_of: dt.date, names=SOURCE_TABLES) -> dict:
    b = read_tables(spark, tables_dir, names)
    out = {}
    for name in names:
        build = silver.SILVER_BUILDERS[name]
        out[name] = build(b[name], as_of) if name == "erp_cust_az12" else build(b[name])
    return out


def _dims(s: dict, spark: SparkSession | None = None) -> tuple[DataFrame, DataFrame]:
    """Both dimensions; with a session they are first stored and read back.

    Without a session only the products are stored. There are few of them, but Spark learns that
    from a stored table alone: otherwise it shuffles all order lines by product before it knows.
    Customers come straight from the checkpointed key assignment, which already fixes every surrogate
    key for all consumers within the job; adaptive execution then broadcasts them only when their
    measured shuffle size is small and otherwise keeps the sort-merge join with skew splitting. A
    stream-static join needs the stored copies.
    """
    built = run_concurrently({
        "customers": lambda: gold.dim_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"]),
        "products": lambda: gold.dim_products(s["crm_prd_info"], s["erp_px_cat_g1v2"])})
    dc, dp = built["customers"], built["products"]
    if spark is None:
        return store(dp, "dim-products"), dc
    root = new_run_dir(spark, "dimensions")
    dp.write.parquet(f"{root}/dim_products")
    dc.write.parquet(f"{root}/dim_customers")
    return spark.read.parquet(f"{root}/dim_products"), spark.read.parquet(f"{root}/dim_customers")


def _warehouse(spark: SparkSession, label: str, as_of: dt.date) -> Warehouse:
    root = new_run_dir(spark, label)
    run = root.rsplit("-", 1)[-1]
    return Warehouse(spark, root, as_of=as_of, prefix=f"{label.replace('-', '_')}_{run}_")


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "extract_lines")


# -- bronze ingestion ------------------------------------------------------------------------

def ingest_sales_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed bronze order lines, with file and line lineage, of every sales extract file."""
    return extracts.ingest_extract(_lines(spark, tables_dir), KIND_BY_NAME["sales_details"])


def ingest_customer_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed bronze CRM customer records of the customer extract files."""
    return extracts.ingest_extract(_lines(spark, tables_dir), KIND_BY_NAME["cust_info"])


def ingest_product_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed bronze CRM product versions of the product extract files."""
    return extracts.ingest_extract(_lines(spark, tables_dir), KIND_BY_NAME["prd_info"])


def ingest_demographics_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed bronze ERP demographics of the demographics extract files."""
    return extracts.ingest_extract(_lines(spark, tables_dir), KIND_BY_NAME["CUST_AZ12"])


def ingest_location_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed bronze ERP customer locations of the location extract files."""
    return extracts.ingest_extract(_lines(spark, tables_dir), KIND_BY_NAME["LOC_A101"])


def ingest_category_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed bronze ERP product categories of the category extract file."""
    return extracts.ingest_extract(_lines(spark, tables_dir), KIND_BY_NAME["PX_CAT_G1V2"])


def bronze_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every extract line that cannot be typed into its bronze table, with the reason,
    written to a reject table and read back."""
    wh = _warehouse(spark, "rejects", REPORTING_DATE)
    rejected = extracts.rejected_lines(extracts.classify_lines(_lines(spark, tables_dir)))
    wh.refresh_table(rejected, loads.BRONZE, loads.REJECTS_TABLE)
    return wh.read(loads.BRONZE, loads.REJECTS_TABLE)


def extract_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of every delivered extract file."""
    return extracts.file_inventory(_lines(spark, tables_dir))


def load_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full reload of the six bronze tables into a fresh warehouse; one row per table."""
    return loads.load_bronze(_warehouse(spark, "bronze", REPORTING_DATE), _lines(spark, tables_dir))


def load_bronze_as_declared(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full reload of the bronze tables with quotes as ordinary text and the declared text length enforced;
    one row per delivered file with its loaded and rejected lines."""
    wh, lines = _warehouse(spark, "declared", REPORTING_DATE), _lines(spark, tables_dir)
    loads.load_bronze(wh, lines, as_declared=True)
    return extracts.file_load_counts(lines, wh.read(loads.BRONZE, loads.REJECTS_TABLE))


def recover_rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full reload of the bronze tables that mends rejected lines with common typing errors; one row per
    line that was rejected at first, telling whether and how it was recovered."""
    wh = _warehouse(spark, "recovery", REPORTING_DATE)
    loads.load_bronze(wh, _lines(spark, tables_dir), repair=True)
    return wh.read(loads.BRONZE, loads.REPAIRS_TABLE)


def extract_drift_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered files that depart from earlier ones in size, rejected lines or missing values."""
    return drift.extract_drift_alerts(_lines(spark, tables_dir))


def overlong_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text values of the raw tables longer than their declared 50 characters."""
    return checks.overlong_values(_bronze(spark, tables_dir))


def row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of every raw table."""
    return checks.row_counts(read_tables(spark, tables_dir, [*SOURCE_TABLES, "extract_lines"]))


# -- silver ----------------------------------------------------------------------------------

def _store_silver(spark: SparkSession, table: str, df: DataFrame, as_of: dt.date) -> DataFrame:
    wh = _warehouse(spark, "silver", as_of)
    from tierflow.sources.storage import stamp_load_time
    wh.refresh_table(stamp_load_time(df, wh.load_time, LOAD_TIME_COLUMN), loads.SILVER, table)
    return wh.read(loads.SILVER, table).drop(LOAD_TIME_COLUMN)


def silver_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current, cleansed record per CRM customer id, stored as silver and read back."""
    return _store_silver(spark, "crm_cust_info", _silver(spark, tables_dir, REPORTING_DATE, ["crm_cust_info"])[
        "crm_cust_info"], REPORTING_DATE)


def silver_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleansed CRM product versions with rebuilt validity, stored as silver and read back."""
    return _store_silver(spark, "crm_prd_info", _silver(spark, tables_dir, REPORTING_DATE, ["crm_prd_info"])[
        "crm_prd_info"], REPORTING_DATE)


def silver_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleansed CRM order lines, stored as silver and read back."""
    return _store_silver(spark, "crm_sales_details", _silver(
        spark, tables_dir, REPORTING_DATE, ["crm_sales_details"])["crm_sales_details"], REPORTING_DATE)


def silver_demographics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleansed ERP demographics, stored as silver and read back."""
    return _store_silver(spark, "erp_cust_az12", _silver(spark, tables_dir, REPORTING_DATE, ["erp_cust_az12"])[
        "erp_cust_az12"], REPORTING_DATE)


def silver_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleansed ERP customer locations, stored as silver and read back."""
    return _store_silver(spark, "erp_loc_a101", _silver(spark, tables_dir, REPORTING_DATE, ["erp_loc_a101"])[
        "erp_loc_a101"], REPORTING_DATE)


def silver_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ERP product categories copied into silver and read back."""
    return _store_silver(spark, "erp_px_cat_g1v2", _silver(spark, tables_dir, REPORTING_DATE, ["erp_px_cat_g1v2"])[
        "erp_px_cat_g1v2"], REPORTING_DATE)


def load_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full reload of the six silver tables from the raw tables; one row per table."""
    return loads.load_silver(_warehouse(spark, "silver", REPORTING_DATE), _bronze(spark, tables_dir))


def load_audit_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit trail of one bronze load (from the extract lines) and one silver load (from the
    raw tables) into an empty warehouse."""
    wh = _warehouse(spark, "audit", REPORTING_DATE)
    loads.load_bronze(wh, _lines(spark, tables_dir))
    loads.load_silver(wh, _bronze(spark, tables_dir))
    return loads.load_audit_log(wh).where(F.col("table_name").isin(*SOURCE_TABLES))


def append_silver_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The silver sales table after appending the cleansed order lines twice to an empty table."""
    wh = _warehouse(spark, "append", REPORTING_DATE)
    sales = read_table(spark, tables_dir, "crm_sales_details")
    loads.append_silver_sales(wh, sales)
    loads.append_silver_sales(wh, sales)
    return wh.read(loads.SILVER, "crm_sales_details").drop(LOAD_TIME_COLUMN)


def customer_record_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every CRM record of each customer as a version with a validity range."""
    return silver.customer_record_history(read_table(spark, tables_dir, "crm_cust_info"))


# -- gold ------------------------------------------------------------------------------------

def dim_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer dimension."""
    s = _silver(spark, tables_dir, REPORTING_DATE, ["crm_cust_info", "erp_cust_az12", "erp_loc_a101"])
    return gold.dim_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])


def dim_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product dimension."""
    s = _silver(spark, tables_dir, REPORTING_DATE, ["crm_prd_info", "erp_px_cat_g1v2"])
    return gold.dim_products(s["crm_prd_info"], s["erp_px_cat_g1v2"])


def fact_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales fact."""
    s = _silver(spark, tables_dir, REPORTING_DATE)
    dp, dc = _dims(s)
    return gold.fact_sales(s["crm_sales_details"], dp, dc)


def publish_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the star schema as ``gold.dim_customers``, ``gold.dim_products`` and ``gold.fact_sales``
    (dimensions stored before the fact); a rerun replaces them."""
    wh = Warehouse(spark, new_run_dir(spark, "gold"), as_of=REPORTING_DATE)
    return loads.publish_gold(wh, _silver(spark, tables_dir, REPORTING_DATE))


def publish_anonymous_star(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Publish a star schema that singles out no customer; the published customers with their sales."""
    s = _silver(spark, tables_dir, REPORTING_DATE)
    products, customers = _dims(s)
    return anonymous.publish_anonymous_star(
        _warehouse(spark, "anonymous", REPORTING_DATE), s["crm_sales_details"], products, customers, k)


def refresh_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract lines to bronze, silver and gold in a fresh warehouse; row count of every table."""
    return loads.refresh_warehouse(_warehouse(spark, "refresh", REPORTING_DATE), _lines(spark, tables_dir))


def product_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product version with validity range and category attributes."""
    s = _silver(spark, tables_dir, REPORTING_DATE, ["crm_prd_info", "erp_px_cat_g1v2"])
    return gold.product_version_history(s["crm_prd_info"], s["erp_px_cat_g1v2"])


def fact_sales_point_in_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines with the product version valid on the order date, its cost and the margin."""
    s = _silver(spark, tables_dir, REPORTING_DATE, ["crm_sales_details", "crm_prd_info"])
    return gold.fact_sales_point_in_time(s["crm_sales_details"], s["crm_prd_info"])


def stable_dimension_keys(spark: SparkSession, tables_dir: str,
                          first_load_before: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """The keys of customers and products after two loads, the first of which only sees rows dated
    before ``first_load_before``."""
    wh = _warehouse(spark, "keys", REPORTING_DATE)
    customers, products = (read_table(spark, tables_dir, t) for t in ("crm_cust_info", "crm_prd_info"))

    def load(customers: DataFrame, products: DataFrame) -> None:
        numbers = products.select(fx.product_number("prd_key").alias("prd_key"))
        keys.register_members(wh, {"customer": customers.select("cst_id"), "product": numbers})

    load(customers.where(F.col("cst_create_date") < F.lit(first_load_before)),
         products.where(F.col("prd_start_dt") < F.lit(first_load_before)))
    load(customers, products)
    return keys.key_register(wh)


def monthly_sales_restatements(spark: SparkSession, tables_dir: str,
                               first_delivery_before: dt.datetime = dt.datetime(2023, 1, 1)) -> DataFrame:
    """How each sales file changed the revenue of the months it holds lines of.

    Files are delivered in two rounds: those that arrived before ``first_delivery_before``, then all of
    them again together with the rest.
    """
    wh, lines = _warehouse(spark, "deliveries", REPORTING_DATE), _lines(spark, tables_dir)
    incremental.apply_sales_files(wh, lines.where(F.col("loaded_at") < F.lit(first_delivery_before).cast("timestamp_ntz")))
    incremental.apply_sales_files(wh, lines)
    return wh.read(incremental.LAYER, incremental.RESTATEMENTS)


# -- checks ----------------------------------------------------------------------------------

def silver_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eleven silver checks, one row each with its violation count."""
    return checks.silver_quality_report(_silver(spark, tables_dir, REPORTING_DATE),
                                        read_table(spark, tables_dir, "crm_sales_details"), REPORTING_DATE)


def gold_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three gold checks, one row each with its violation count."""
    s = _silver(spark, tables_dir, REPORTING_DATE)
    dp, dc = _dims(s)
    return checks.gold_quality_report(dc, dp, store(gold.fact_sales(s["crm_sales_details"], dp, dc), "fact"))


def customer_id_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw CRM customer ids that repeat or are missing."""
    return checks.customer_id_duplicates(read_table(spark, tables_dir, "crm_cust_info"))


def product_id_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product version ids that repeat or are missing."""
    return checks.product_id_duplicates(read_table(spark, tables_dir, "crm_prd_info"))


def untrimmed_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Untrimmed values of the inspected silver text columns."""
    s = _silver(spark, tables_dir, REPORTING_DATE, ["crm_cust_info", "crm_prd_info", "erp_px_cat_g1v2"])
    return checks.untrimmed_values(s["crm_cust_info"], s["crm_prd_info"], s["erp_px_cat_g1v2"])


def bad_product_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver product versions with a missing or negative cost."""
    return checks.bad_product_costs(_silver(spark, tables_dir, REPORTING_DATE, ["crm_prd_info"])["crm_prd_info"])


def product_date_order_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver product versions ending before they start."""
    return checks.product_date_order_violations(
        _silver(spark, tables_dir, REPORTING_DATE, ["crm_prd_info"])["crm_prd_info"])


def invalid_due_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw order lines with an implausible integer due date."""
    return checks.invalid_int_dates(read_table(spark, tables_dir, "crm_sales_details"), "sls_due_dt")


def invalid_order_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw order lines with an implausible integer order date."""
    return checks.invalid_int_dates(read_table(spark, tables_dir, "crm_sales_details"), "sls_order_dt")


def sales_date_order_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver order lines ordered after shipping or after the due date."""
    return checks.sales_date_order_violations(
        _silver(spark, tables_dir, REPORTING_DATE, ["crm_sales_details"])["crm_sales_details"])


def sales_amount_inconsistencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct inconsistent amount, quantity and price triples of silver order lines."""
    return checks.sales_amount_inconsistencies(
        _silver(spark, tables_dir, REPORTING_DATE, ["crm_sales_details"])["crm_sales_details"])


def sales_repair_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the repairs change each distinct inconsistent raw triple."""
    return checks.sales_repair_preview(read_table(spark, tables_dir, "crm_sales_details"))


def birthdate_out_of_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct implausible silver birth dates."""
    return checks.birthdate_out_of_range(
        _silver(spark, tables_dir, REPORTING_DATE, ["erp_cust_az12"])["erp_cust_az12"], REPORTING_DATE)


def value_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value domains of the five standardized code columns."""
    s = _silver(spark, tables_dir, REPORTING_DATE,
                ["crm_cust_info", "crm_prd_info", "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2"])
    return checks.value_domains(s["crm_cust_info"], s["crm_prd_info"], s["erp_cust_az12"], s["erp_loc_a101"],
                                s["erp_px_cat_g1v2"])


def star_integrity_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows that reach no customer or no product."""
    s = _silver(spark, tables_dir, REPORTING_DATE)
    dp, dc = _dims(s)
    return checks.star_integrity_violations(store(gold.fact_sales(s["crm_sales_details"], dp, dc), "fact"), dc, dp)


def customer_join_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer ids repeated in the customer dimension."""
    return checks.customer_join_fanout(dim_customers(spark, tables_dir))


def product_join_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product numbers with several current rows in the product dimension."""
    return checks.product_join_fanout(dim_products(spark, tables_dir))


def gender_source_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CRM and ERP gender combinations beside the resolved gender."""
    s = _silver(spark, tables_dir, REPORTING_DATE, ["crm_cust_info", "erp_cust_az12"])
    return checks.gender_source_conflicts(s["crm_cust_info"], s["erp_cust_az12"])


def sales_orphan_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver order lines whose product or customer is missing."""
    s = _silver(spark, tables_dir, REPORTING_DATE, ["crm_sales_details", "crm_prd_info", "crm_cust_info"])
    return checks.sales_orphan_lines(s["crm_sales_details"], s["crm_prd_info"], s["crm_cust_info"])


def sales_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined silver order lines with the rules they break (clean lines go to their own table)."""
    s = _silver(spark, tables_dir, REPORTING_DATE, ["crm_sales_details", "crm_prd_info", "crm_cust_info"])
    wh = _warehouse(spark, "quarantine", REPORTING_DATE)
    return loads.sales_quarantine(wh, s["crm_sales_details"], s["crm_prd_info"], s["crm_cust_info"])


def unsold_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver product versions never sold."""
    s = _silver(spark, tables_dir, REPORTING_DATE, ["crm_prd_info", "crm_sales_details"])
    return checks.unsold_products(s["crm_prd_info"], s["crm_sales_details"])


def erp_customers_unknown_to_crm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ERP demographic rows matching no CRM customer."""
    s = _silver(spark, tables_dir, REPORTING_DATE, ["erp_cust_az12", "crm_cust_info"])
    return checks.erp_customers_unknown_to_crm(s["erp_cust_az12"], s["crm_cust_info"])


def locations_unknown_to_crm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ERP location rows matching no CRM customer."""
    s = _silver(spark, tables_dir, REPORTING_DATE, ["erp_loc_a101", "crm_cust_info"])
    return checks.locations_unknown_to_crm(s["erp_loc_a101"], s["crm_cust_info"])


def category_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product category ids reconciled with the category list."""
    s = _silver(spark, tables_dir, REPORTING_DATE, ["crm_prd_info", "erp_px_cat_g1v2"])
    return checks.category_coverage(s["crm_prd_info"], s["erp_px_cat_g1v2"])


def key_spelling_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys that miss their master row only through letter case or trailing spaces."""
    return checks.key_spelling_mismatches(_silver(spark, tables_dir, REPORTING_DATE),
                                          read_table(spark, tables_dir, "erp_cust_az12"))


def duplicate_customer_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers who are probably registered twice: same birth date, nearly the same name."""
    s = _silver(spark, tables_dir, REPORTING_DATE, ["crm_cust_info", "erp_cust_az12"])
    return analytics.duplicate_customer_candidates(s["crm_cust_info"], s["erp_cust_az12"])


def merge_duplicate_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers registered under several ids as one person, with that person's orders and revenue."""
    s = _silver(spark, tables_dir, REPORTING_DATE, ["crm_cust_info", "erp_cust_az12", "crm_sales_details"])
    pairs = analytics.duplicate_customer_candidates(s["crm_cust_info"], s["erp_cust_az12"])
    return analytics.merge_duplicate_customers(s["crm_cust_info"], pairs, s["crm_sales_details"])


def late_order_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose lines arrive in a sales file dated a month or more after the order, by file and delay."""
    return checks.late_order_arrivals(ingest_sales_extract(spark, tables_dir))


# -- reports ---------------------------------------------------------------------------------

def _star_inputs(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORTING_DATE):
    s = _silver(spark, tables_dir, as_of)
    dp, dc = _dims(s)
    return s["crm_sales_details"], dp, dc


def report_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer behaviour report."""
    return reports.report_customers(*_star_inputs(spark, tables_dir))


def report_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product performance report."""
    return reports.report_products(*_star_inputs(spark, tables_dir))


def sales_trend_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sales trend."""
    return reports.sales_trend_monthly(*_star_inputs(spark, tables_dir))


def sales_by_country_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and lines by customer country and product category."""
    return reports.sales_by_country_category(*_star_inputs(spark, tables_dir))


def top_products_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best-selling current products of each category."""
    return reports.top_products_by_category(*_star_inputs(spark, tables_dir))


def customer_age_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers and revenue by age band."""
    return reports.customer_age_bands(*_star_inputs(spark, tables_dir), REPORTING_DATE)


def yearly_category_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-over-year revenue change per category."""
    return reports.yearly_category_growth(*_star_inputs(spark, tables_dir))


def running_monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue with a running total per calendar year."""
    return reports.running_monthly_sales(*_star_inputs(spark, tables_dir))


def category_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's share of total revenue."""
    return reports.category_share(*_star_inputs(spark, tables_dir))


def customer_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers by first-order month, counted in each later month they ordered."""
    return reports.customer_retention_cohorts(*_star_inputs(spark, tables_dir))


def order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row per order."""
    return reports.order_summary(_silver(spark, tables_dir, REPORTING_DATE, ["crm_sales_details"])["crm_sales_details"])


def fulfilment_lead_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipping lead times and late shipments by order month."""
    return reports.fulfilment_lead_times(
        _silver(spark, tables_dir, REPORTING_DATE, ["crm_sales_details"])["crm_sales_details"])


def sales_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales totals for every combination of year, country, category and product line, with all subtotals."""
    return analytics.sales_cube(*_star_inputs(spark, tables_dir))


def customer_rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, frequency and value scores from 1 to 5 of every ordering customer."""
    return analytics.customer_rfm_scores(report_customers(spark, tables_dir))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products that share an order, with the lift over chance."""
    return analytics.products_bought_together(read_table(spark, tables_dir, "crm_sales_details"))


def recommend_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five products for each customer that go with what the customer has bought, with the reason."""
    products = _silver(spark, tables_dir, REPORTING_DATE, ["crm_prd_info"])["crm_prd_info"]
    return recommend.recommend_products(read_table(spark, tables_dir, "crm_sales_details"), products)


def forecast_product_demand(spark: SparkSession, tables_dir: str,
                            first_month: dt.date = dt.date(2025, 10, 1)) -> DataFrame:
    """Units of each product expected in each of three months, from the orders before them."""
    sales = _silver(spark, tables_dir, REPORTING_DATE, ["crm_sales_details"])["crm_sales_details"]
    return forecast.forecast_product_demand(sales, first_month)


# -- approximate statistics --------------------------------------------------------------------

def approx_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, NULLs and approximate distinct values of every column of the raw tables."""
    parts = [sketches.column_profile(df, name) for name, df in _bronze(spark, tables_dir).items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_monthly_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct ordering customers per order month."""
    return reports.approx_monthly_active_customers(
        _silver(spark, tables_dir, REPORTING_DATE, ["crm_sales_details"])["crm_sales_details"])


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line amounts per product category."""
    return reports.approx_amount_quantiles(*_star_inputs(spark, tables_dir))


def approx_hot_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product numbers and customer ids holding at least 1 % of raw order lines."""
    return checks.hot_keys(read_table(spark, tables_dir, "crm_sales_details"))


# -- streaming -------------------------------------------------------------------------------

def _streamed(spark: SparkSession, label: str, layer: str, table: str, schema: T.StructType, start) -> DataFrame:
    """Run a stream that appends to a table of a fresh warehouse until its input has arrived; the table."""
    wh = _warehouse(spark, label, REPORTING_DATE)
    start(wh.stream_folder(layer, table, schema), f"{wh.root}/checkpoint").awaitTermination()
    return wh.read(layer, table)


def stream_silver_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleanse raw order lines as a stream into the silver sales table; the table once all have arrived."""
    lines = streams.table_stream(spark, tables_dir, "crm_sales_details")
    return _streamed(spark, "stream-silver", loads.SILVER, "crm_sales_details", silver.silver_sales(lines).schema,
                     lambda sink, checkpoint: streams.stream_silver_sales(lines, sink, checkpoint))


def stream_silver_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep one cleansed record per customer current while CRM records stream in; the table once all have arrived."""
    wh, records = _warehouse(spark, "stream-customers", REPORTING_DATE), streams.table_stream(spark, tables_dir, "crm_cust_info")
    table = UpsertedTable(wh, loads.SILVER, "crm_cust_info", "cst_id", silver.silver_customers(
        read_table(spark, tables_dir, "crm_cust_info")))
    start_silver_customers(records, table, f"{wh.root}/checkpoint").awaitTermination()
    return wh.read(loads.SILVER, "crm_cust_info")


def stream_fact_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve surrogate keys of streamed order lines against stored dimensions; the appended fact."""
    s = _silver(spark, tables_dir, REPORTING_DATE, ["crm_cust_info", "erp_cust_az12", "erp_loc_a101", "crm_prd_info",
                                                   "erp_px_cat_g1v2"])
    dims = _dims(s, spark)
    lines = streams.table_stream(spark, tables_dir, "crm_sales_details")
    return _streamed(spark, "stream-fact", loads.GOLD, "fact_sales", gold.fact_sales(silver.silver_sales(lines), *dims).schema,
                     lambda sink, checkpoint: streams.stream_fact_sales(lines, *dims, sink, checkpoint))


def stream_daily_sales_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily revenue, quantity and line totals maintained over a stream of order lines."""
    wh = _warehouse(spark, "stream-daily", REPORTING_DATE)
    streams.stream_daily_sales_totals(
        streams.table_stream(spark, tables_dir, "crm_sales_details"), f"{wh.root}/versions", f"{wh.root}/checkpoint",
        publish=lambda path: wh.publish_version(loads.GOLD, "daily_sales_totals", path)).awaitTermination()
    return wh.read(loads.GOLD, "daily_sales_totals")


def stream_dedup_resent_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw order lines streamed into the bronze sales table with re-sent copies dropped."""
    lines = streams.table_stream(spark, tables_dir, "crm_sales_details")
    return _streamed(spark, "stream-dedup", loads.BRONZE, "crm_sales_details", lines.schema,
                     lambda sink, checkpoint: streams.stream_dedup_resent_sales(lines, sink, checkpoint))


def stream_extract_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running audit of extract files streamed line by line."""
    wh = _warehouse(spark, "stream-audit", REPORTING_DATE)
    streams.stream_extract_file_audit(
        streams.table_stream(spark, tables_dir, "extract_lines"), f"{wh.root}/versions", f"{wh.root}/checkpoint",
        publish=lambda path: wh.publish_version(loads.BRONZE, "extract_file_audit", path)).awaitTermination()
    return wh.read(loads.BRONZE, "extract_file_audit")


def stream_ingest_sales_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales extract files ingested as a stream; the bronze sales table with lineage. Rejected lines
    go to the reject table."""
    wh, table = _warehouse(spark, "stream-ingest", REPORTING_DATE), "crm_sales_details"
    classified = extracts.classify_lines(_lines(spark, tables_dir), [KIND_BY_NAME["sales_details"]])
    rows = wh.stream_folder(loads.BRONZE, table, extracts.typed_rows(classified, KIND_BY_NAME["sales_details"]).schema, True)
    rejects = wh.stream_folder(loads.BRONZE, loads.REJECTS_TABLE, extracts.rejected_lines(classified).schema, True)

    def publish(batch_id: int, rows_path: str, rejects_path: str) -> None:
        wh.add_batch(loads.BRONZE, table, batch_id, rows_path)
        wh.add_batch(loads.BRONZE, loads.REJECTS_TABLE, batch_id, rejects_path)

    streams.stream_ingest_sales_files(
        streams.table_stream(spark, tables_dir, "extract_lines"), f"{wh.root}/ingested", f"{wh.root}/checkpoint",
        rows_dir=rows, rejects_dir=rejects, publish=publish).awaitTermination()
    return wh.read(loads.BRONZE, table).drop("batch")


# -- further checks ----------------------------------------------------------------------------

def duplicate_sales_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw order lines delivered more than once, with their copy counts."""
    return checks.duplicate_sales_lines(read_table(spark, tables_dir, "crm_sales_details"))


def customers_missing_erp_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CRM customers lacking ERP demographics or location rows."""
    s = _silver(spark, tables_dir, REPORTING_DATE, ["crm_cust_info", "erp_cust_az12", "erp_loc_a101"])
    return checks.customers_missing_erp_attributes(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])


def extract_bronze_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows parsed from the extract files beside rows of the given bronze tables."""
    return checks.extract_bronze_reconciliation(extracts.classify_lines(_lines(spark, tables_dir)),
                                                _bronze(spark, tables_dir))


def customer_country_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ERP customers located in more than one country."""
    return checks.customer_country_changes(
        _silver(spark, tables_dir, REPORTING_DATE, ["erp_loc_a101"])["erp_loc_a101"])
