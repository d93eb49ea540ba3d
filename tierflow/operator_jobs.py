"""Each generic operator run on the warehouse table it was built for.

These jobs show one operator at a time on real data, reading the raw tables stored as
``<tables_dir>/<name>.parquet`` (see :mod:`tierflow.jobs` for the warehouse's own queries,
several of which are exactly one operator on one table).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow import functions as fx
from tierflow.jobs import REPORTING_DATE, _dims, _silver, _warehouse
from tierflow.operators import cleanse, dimensional, quality
from tierflow.plans import gold, loads
from tierflow.plans.schemas import CRM_SALES_DETAILS
from tierflow.sources import storage
from tierflow.sources.tables import read_table

SALES_DATES = ["sls_order_dt", "sls_ship_dt", "sls_due_dt"]


def _raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# -- storage ---------------------------------------------------------------------------------

def conform_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw order lines fitted to the declared bronze schema (names, order, types)."""
    return storage.conform_schema(_raw(spark, tables_dir, "crm_sales_details"), CRM_SALES_DETAILS)


def append_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A new table after appending the raw categories twice: every row twice."""
    wh = _warehouse(spark, "append-table", REPORTING_DATE)
    categories = _raw(spark, tables_dir, "erp_px_cat_g1v2")
    wh.append_table(categories, loads.BRONZE, "erp_px_cat_g1v2")
    wh.append_table(categories, loads.BRONZE, "erp_px_cat_g1v2")
    return wh.read(loads.BRONZE, "erp_px_cat_g1v2")


def refresh_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A table after replacing its contents twice with the raw customers: the same rows once."""
    wh = _warehouse(spark, "refresh-table", REPORTING_DATE)
    customers = _raw(spark, tables_dir, "crm_cust_info")
    wh.refresh_table(customers, loads.BRONZE, "crm_cust_info")
    wh.refresh_table(customers, loads.BRONZE, "crm_cust_info")
    return wh.read(loads.BRONZE, "crm_cust_info")


def stamp_load_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver categories with the run's load-time audit column."""
    wh = _warehouse(spark, "stamp", REPORTING_DATE)
    return storage.stamp_load_time(_raw(spark, tables_dir, "erp_px_cat_g1v2"), wh.load_time)


def publish_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer dimension published as a named view and read back by name."""
    s = _silver(spark, tables_dir, REPORTING_DATE, ["crm_cust_info", "erp_cust_az12", "erp_loc_a101"])
    name = f"dim_customers_{_warehouse(spark, 'view', REPORTING_DATE).run_id}"
    storage.publish_view(spark, name, gold.dim_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"]))
    return spark.table(name)


def scan_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored silver customers scanned with the gold column names."""
    wh = _warehouse(spark, "scan", REPORTING_DATE)
    wh.refresh_table(_silver(spark, tables_dir, REPORTING_DATE, ["crm_cust_info"])["crm_cust_info"],
                     loads.SILVER, "crm_cust_info")
    return storage.scan_table(spark, wh.table_name(loads.SILVER, "crm_cust_info"), {
        "cst_id": "customer_id", "cst_key": "customer_number", "cst_firstname": "first_name",
        "cst_lastname": "last_name"})


# -- cleansing -------------------------------------------------------------------------------

def trim_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw customers with first and last names trimmed."""
    return cleanse.trim_columns(_raw(spark, tables_dir, "crm_cust_info"), ["cst_firstname", "cst_lastname"])


def decode_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw customers with marital status and gender decoded."""
    df = cleanse.decode_codes(_raw(spark, tables_dir, "crm_cust_info"), "cst_marital_status", fx.MARITAL_STATUS)
    return cleanse.decode_codes(df, "cst_gndr", fx.CRM_GENDER)


def standardize_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw ERP locations with country aliases standardized."""
    return cleanse.standardize_values(_raw(spark, tables_dir, "erp_loc_a101"), "cntry", fx.COUNTRY_ALIASES)


def split_composite_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw product versions with the key split into category id and product number."""
    return cleanse.split_composite_key(_raw(spark, tables_dir, "crm_prd_info"), "prd_key", "cat_id")


def strip_key_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw ERP demographics with the NAS prefix removed from the key."""
    return cleanse.strip_key_prefix(_raw(spark, tables_dir, "erp_cust_az12"), "cid", "NAS")


def remove_key_separators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw ERP locations with dashes removed from the key."""
    return cleanse.remove_key_separators(_raw(spark, tables_dir, "erp_loc_a101"), "cid")


def fill_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw product versions with a missing cost filled with 0."""
    return cleanse.fill_missing(_raw(spark, tables_dir, "crm_prd_info"), {"prd_cost": 0})


def parse_int_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw order lines with the three yyyyMMdd integer dates parsed."""
    return cleanse.parse_int_dates(_raw(spark, tables_dir, "crm_sales_details"), SALES_DATES)


def truncate_to_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw product versions with the time of day dropped from both dates."""
    return cleanse.truncate_to_date(_raw(spark, tables_dir, "crm_prd_info"), ["prd_start_dt", "prd_end_dt"])


def null_future_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw ERP demographics with birth dates after the reporting date nulled."""
    return cleanse.null_future_dates(_raw(spark, tables_dir, "erp_cust_az12"), "bdate", REPORTING_DATE)


def repair_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw order lines with the repaired line amount beside the raw one."""
    return cleanse.repair_amount(_raw(spark, tables_dir, "crm_sales_details"), "sls_sales", "sls_quantity",
                                 "sls_price", out="repaired_sales")


def derive_unit_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw order lines with the derived unit price beside the raw one."""
    return cleanse.derive_unit_price(_raw(spark, tables_dir, "crm_sales_details"), "sls_sales", "sls_quantity",
                                     "sls_price", out="derived_price")


def prefer_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver customers with the gender resolved from CRM first, then ERP."""
    s = _silver(spark, tables_dir, REPORTING_DATE, ["crm_cust_info", "erp_cust_az12"])
    joined = dimensional.enrich(s["crm_cust_info"], [dimensional.Lookup(s["erp_cust_az12"], "cst_key", "cid",
                                                                        {"gen": "erp_gender"})])
    return cleanse.prefer_source(joined, "gender", "cst_gndr", "erp_gender")


def drop_null_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw customers that have an id."""
    return cleanse.drop_null_keys(_raw(spark, tables_dir, "crm_cust_info"), ["cst_id"])


def current_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver product versions that are still open."""
    return cleanse.current_versions(_silver(spark, tables_dir, REPORTING_DATE, ["crm_prd_info"])["crm_prd_info"],
                                    "prd_end_dt")


# -- dimensional -----------------------------------------------------------------------------

def keep_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest raw record of each customer id."""
    return dimensional.keep_latest(cleanse.drop_null_keys(_raw(spark, tables_dir, "crm_cust_info"), ["cst_id"]),
                                   ["cst_id"], "cst_create_date",
                                   ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"])


def derive_validity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw product versions with end dates rebuilt from the next version's start."""
    return dimensional.derive_validity(_raw(spark, tables_dir, "crm_prd_info"), ["prd_key"], "prd_start_dt",
                                       "prd_end_dt", ["prd_id", "prd_nm", "prd_cost", "prd_line"])


def assign_surrogate_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver customers numbered 1..N by id and the other columns."""
    customers = _silver(spark, tables_dir, REPORTING_DATE, ["crm_cust_info"])["crm_cust_info"]
    return dimensional.assign_surrogate_key(customers, "customer_key", customers.columns)


def enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver customers enriched with ERP birth date, country and fallback gender (no keys)."""
    s = _silver(spark, tables_dir, REPORTING_DATE, ["crm_cust_info", "erp_cust_az12", "erp_loc_a101"])
    return gold.customer_rows(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])


# -- quality ---------------------------------------------------------------------------------

def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer numbers held by more than one row of the enriched customers."""
    return quality.check_unique(enrich(spark, tables_dir), ["customer_number"])


def check_untrimmed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver customers whose key has leading or trailing spaces."""
    return quality.check_untrimmed(_silver(spark, tables_dir, REPORTING_DATE, ["crm_cust_info"])["crm_cust_info"],
                                   ["cst_key"])


def sort_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The value domain of product lines, sorted with NULLs first."""
    prd = _silver(spark, tables_dir, REPORTING_DATE, ["crm_prd_info"])["crm_prd_info"]
    return quality.sort_report(quality.profile_distinct(prd, ["prd_line"], "crm_prd_info"), ["value"])


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit trail of one silver load into a fresh warehouse."""
    wh = _warehouse(spark, "load-audit", REPORTING_DATE)
    loads.load_silver(wh, {t: _raw(spark, tables_dir, t) for t in
                           ["crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12", "erp_loc_a101",
                            "erp_px_cat_g1v2"]})
    return loads.load_audit(wh).drop("run_id", "finished_at")


# -- lookups ---------------------------------------------------------------------------------

def resolve_dimension_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver order lines with product numbers and customer ids swapped for the dimensions' keys."""
    s = _silver(spark, tables_dir, REPORTING_DATE)
    products, customers = _dims(s)
    keyed = dimensional.resolve_dimension_keys(s["crm_sales_details"], [
        (products, "sls_prd_key", "product_number", "product_key"),
        (customers, "sls_cust_id", "customer_id", "customer_key")])
    return keyed.select(
        F.col("sls_ord_num").alias("order_number"), "product_key", "customer_key",
        F.col("sls_order_dt").alias("order_date"), F.col("sls_ship_dt").alias("ship_date"),
        F.col("sls_due_dt").alias("due_date"), F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"), F.col("sls_price").alias("price"))


def check_join_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer ids that repeat once ERP birth dates and countries are joined on, as ERP rows repeat."""
    s = _silver(spark, tables_dir, REPORTING_DATE, ["crm_cust_info", "erp_cust_az12", "erp_loc_a101"])
    found = quality.check_join_fanout(s["crm_cust_info"], [
        dimensional.Lookup(s["erp_cust_az12"], "cst_key", "cid", {"bdate": "birthdate"}),
        dimensional.Lookup(s["erp_loc_a101"], "cst_key", "cid", {"cntry": "country"})], ["cst_id"])
    return found.withColumnRenamed("cst_id", "customer_id")
