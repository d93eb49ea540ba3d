"""Declared schemas of the warehouse's tables and of the delivered extract files.

Bronze tables hold the extract columns typed as declared (ids are BIGINT, sales
dates ``yyyyMMdd`` integers, product dates timestamps without time zone). Every
column is nullable: nothing has been cleaned yet.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Bronze schemas, in the column order of the extract files.
CRM_CUST_INFO = T.StructType([
    T.StructField("cst_id", T.LongType()),
    T.StructField("cst_key", T.StringType()),
    T.StructField("cst_firstname", T.StringType()),
    T.StructField("cst_lastname", T.StringType()),
    T.StructField("cst_marital_status", T.StringType()),
    T.StructField("cst_gndr", T.StringType()),
    T.StructField("cst_create_date", T.DateType()),
])

CRM_PRD_INFO = T.StructType([
    T.StructField("prd_id", T.LongType()),
    T.StructField("prd_key", T.StringType()),
    T.StructField("prd_nm", T.StringType()),
    T.StructField("prd_cost", T.IntegerType()),
    T.StructField("prd_line", T.StringType()),
    T.StructField("prd_start_dt", T.TimestampNTZType()),
    T.StructField("prd_end_dt", T.TimestampNTZType()),
])

CRM_SALES_DETAILS = T.StructType([
    T.StructField("sls_ord_num", T.StringType()),
    T.StructField("sls_prd_key", T.StringType()),
    T.StructField("sls_cust_id", T.LongType()),
    T.StructField("sls_order_dt", T.IntegerType()),
    T.StructField("sls_ship_dt", T.IntegerType()),
    T.StructField("sls_due_dt", T.IntegerType()),
    T.StructField("sls_sales", T.IntegerType()),
    T.StructField("sls_quantity", T.IntegerType()),
    T.StructField("sls_price", T.IntegerType()),
])

ERP_CUST_AZ12 = T.StructType([
    T.StructField("cid", T.StringType()),
    T.StructField("bdate", T.DateType()),
    T.StructField("gen", T.StringType()),
])

ERP_LOC_A101 = T.StructType([
    T.StructField("cid", T.StringType()),
    T.StructField("cntry", T.StringType()),
])

ERP_PX_CAT_G1V2 = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("cat", T.StringType()),
    T.StructField("subcat", T.StringType()),
    T.StructField("maintenance", T.StringType()),
])

BRONZE_SCHEMAS = {
    "crm_cust_info": CRM_CUST_INFO,
    "crm_prd_info": CRM_PRD_INFO,
    "crm_sales_details": CRM_SALES_DETAILS,
    "erp_cust_az12": ERP_CUST_AZ12,
    "erp_loc_a101": ERP_LOC_A101,
    "erp_px_cat_g1v2": ERP_PX_CAT_G1V2,
}

# The six source tables, in the order the loaders process them.
SOURCE_TABLES = tuple(BRONZE_SCHEMAS)

# Text columns are declared NVARCHAR(50) in the source system.
TEXT_LENGTH_LIMIT = 50


@dataclass(frozen=True)
class ExtractKind:
    """One kind of delivered extract file, recognised by the start of its base name."""

    kind: str
    table: str

    @property
    def schema(self) -> T.StructType:
        return BRONZE_SCHEMAS[self.table]

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def header(self) -> str:
        return ",".join(self.columns)


# Base-name prefixes of the six extract kinds and the bronze table each one loads.
EXTRACT_KINDS = (
    ExtractKind("sales_details", "crm_sales_details"),
    ExtractKind("cust_info", "crm_cust_info"),
    ExtractKind("prd_info", "crm_prd_info"),
    ExtractKind("CUST_AZ12", "erp_cust_az12"),
    ExtractKind("LOC_A101", "erp_loc_a101"),
    ExtractKind("PX_CAT_G1V2", "erp_px_cat_g1v2"),
)

KIND_BY_TABLE = {k.table: k for k in EXTRACT_KINDS}
KIND_BY_NAME = {k.kind: k for k in EXTRACT_KINDS}

EXTRACT_LINES = T.StructType([
    T.StructField("file_name", T.StringType(), False),
    T.StructField("line_no", T.IntegerType(), False),
    T.StructField("line", T.StringType(), False),
    T.StructField("loaded_at", T.TimestampNTZType(), False),
])

# Silver column lists (stored tables add dwh_create_date).
SILVER_COLUMNS = {
    "crm_cust_info": CRM_CUST_INFO.fieldNames(),
    "crm_prd_info": ["prd_id", "cat_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_start_dt", "prd_end_dt"],
    "crm_sales_details": CRM_SALES_DETAILS.fieldNames(),
    "erp_cust_az12": ERP_CUST_AZ12.fieldNames(),
    "erp_loc_a101": ERP_LOC_A101.fieldNames(),
    "erp_px_cat_g1v2": ERP_PX_CAT_G1V2.fieldNames(),
}

LOAD_TIME_COLUMN = "dwh_create_date"

DIM_CUSTOMERS_COLUMNS = [
    "customer_key", "customer_id", "customer_number", "first_name", "last_name", "country",
    "marital_status", "gender", "birthdate", "create_date",
]
DIM_PRODUCTS_COLUMNS = [
    "product_key", "product_id", "product_number", "product_name", "category_id", "category",
    "subcategory", "maintenance", "cost", "product_line", "start_date",
]
FACT_SALES_COLUMNS = [
    "order_number", "product_key", "customer_key", "order_date", "ship_date", "due_date",
    "sales_amount", "quantity", "price",
]
