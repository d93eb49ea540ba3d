"""Silver layer: one cleansing function per bronze table (``DataFrame -> DataFrame``).

Each function is a pure plan; :func:`tierflow.plans.loads.load_silver` stores the results.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow import functions as fx
from tierflow.operators.cleanse import drop_null_keys
from tierflow.operators.dimensional import derive_validity, keep_latest, sequence_within_keys

# Columns that break ties between CRM records of one customer created on the same date.
CUSTOMER_TIEBREAK = ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]


def customer_values() -> list:
    """The cleansed columns of a CRM customer record, without its id and creation date."""
    return [
        F.col("cst_key"),
        fx.trim_spaces("cst_firstname").alias("cst_firstname"),
        fx.trim_spaces("cst_lastname").alias("cst_lastname"),
        fx.decode("cst_marital_status", fx.MARITAL_STATUS).alias("cst_marital_status"),
        fx.decode("cst_gndr", fx.CRM_GENDER).alias("cst_gndr"),
    ]


def silver_customers(customers: DataFrame) -> DataFrame:
    """One current record per customer id: the latest by creation date (a NULL date loses),
    ties broken by the remaining columns ascending. Names are trimmed, codes decoded;
    ``cst_key`` stays untrimmed. Rows without an id are dropped."""
    latest = keep_latest(drop_null_keys(customers, ["cst_id"]), ["cst_id"], "cst_create_date", CUSTOMER_TIEBREAK)
    return latest.select("cst_id", *customer_values(), "cst_create_date")


def customer_record_history(customers: DataFrame) -> DataFrame:
    """Every CRM record of each customer as a version with a validity range.

    Records are ordered by creation date (NULLs first); among equal dates the record that
    :func:`silver_customers` keeps comes last and the others follow the tie-break columns
    descending. A version is valid until the day before the next one's creation date; the
    last version is current and equals the silver record.
    """
    rows = drop_null_keys(customers, ["cst_id"])
    order = [F.col("cst_create_date").asc_nulls_first(), *[F.col(c).desc_nulls_last() for c in CUSTOMER_TIEBREAK]]
    seq = sequence_within_keys(rows, ["cst_id"], order, {"_next_date": "cst_create_date"}, "_version", "_last")
    return seq.select(
        "cst_id",
        F.col("_version").cast("int").alias("version"),
        *customer_values(),
        F.col("cst_create_date").alias("valid_from"),
        F.date_sub(F.col("_next_date"), 1).alias("valid_to"),
        F.col("_last").alias("is_current"),
    )


def silver_products(products: DataFrame) -> DataFrame:
    """Every product version with the key split into category id and product number, NULL cost
    filled with 0, the line decoded and the validity range rebuilt.

    The end date is the day before the next version's start among rows sharing the *raw* key
    (so the window runs before the split); the source end date is ignored.
    """
    with_end = derive_validity(
        products, ["prd_key"], "prd_start_dt", "prd_end_dt",
        order=["prd_id", "prd_nm", "prd_cost", "prd_line", "prd_end_dt"],
    )
    return with_end.select(
        "prd_id",
        fx.category_id("prd_key").alias("cat_id"),
        fx.product_number("prd_key").alias("prd_key"),
        "prd_nm",
        F.coalesce(F.col("prd_cost"), F.lit(0)).alias("prd_cost"),
        fx.decode("prd_line", fx.PRODUCT_LINE).alias("prd_line"),
        fx.date_part("prd_start_dt").alias("prd_start_dt"),
        F.col("prd_end_dt"),
    )


def silver_sales(sales: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every order line with its three dates parsed and amount and price repaired from the raw values.

    ``keep`` names further columns, such as the file of a line, that pass through first."""
    return sales.select(
        *keep,
        "sls_ord_num", "sls_prd_key", "sls_cust_id",
        fx.int_to_date("sls_order_dt").alias("sls_order_dt"),
        fx.int_to_date("sls_ship_dt").alias("sls_ship_dt"),
        fx.int_to_date("sls_due_dt").alias("sls_due_dt"),
        fx.repaired_amount("sls_sales", "sls_quantity", "sls_price").alias("sls_sales"),
        "sls_quantity",
        fx.derived_price("sls_sales", "sls_quantity", "sls_price").alias("sls_price"),
    )


def silver_demographics(demographics: DataFrame, as_of: dt.date) -> DataFrame:
    """ERP demographics with the ``NAS`` prefix stripped, birth dates after ``as_of`` nulled and gender decoded."""
    return demographics.select(
        fx.strip_prefix("cid", "NAS").alias("cid"),
        fx.null_after("bdate", as_of).alias("bdate"),
        fx.decode("gen", fx.ERP_GENDER).alias("gen"),
    )


def silver_locations(locations: DataFrame) -> DataFrame:
    """ERP locations with dashes removed from the key and country codes standardized."""
    return locations.select(
        fx.remove_separators("cid", "-").alias("cid"),
        fx.standardize("cntry", fx.COUNTRY_ALIASES).alias("cntry"),
    )


def silver_categories(categories: DataFrame) -> DataFrame:
    """ERP product categories, copied unchanged."""
    return categories.select("id", "cat", "subcat", "maintenance")


SILVER_BUILDERS = {
    "crm_cust_info": silver_customers,
    "crm_prd_info": silver_products,
    "crm_sales_details": silver_sales,
    "erp_cust_az12": silver_demographics,
    "erp_loc_a101": silver_locations,
    "erp_px_cat_g1v2": silver_categories,
}


def build_silver(bronze: dict, as_of: dt.date) -> dict:
    """All six silver plans from a mapping of bronze table name to DataFrame."""
    return {
        name: (fn(bronze[name], as_of) if name == "erp_cust_az12" else fn(bronze[name]))
        for name, fn in SILVER_BUILDERS.items()
    }
