"""Data-quality checks of the sales warehouse, built from :mod:`tierflow.operators.quality`.

Each function takes the tables it inspects and returns the violations (empty means pass),
or for the two reports one row per check with its violation count.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow import functions as fx
from tierflow.operators import quality as q
from tierflow.operators.spreading import gather_rows
from tierflow.sources.extracts import named_date

# Birth dates before this are implausible.
OLDEST_PLAUSIBLE_BIRTHDATE = dt.date(1924, 1, 1)
# Plausible bounds of raw yyyyMMdd integer dates.
INT_DATE_LO, INT_DATE_HI = 19000101, 20500101

SILVER_SALES_COLUMNS = ["sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt", "sls_due_dt",
                        "sls_sales", "sls_quantity", "sls_price"]


def customer_id_duplicates(customers: DataFrame) -> DataFrame:
    """Customer ids that repeat or are NULL, with their row counts."""
    return q.check_primary_key(customers, ["cst_id"])


def product_id_duplicates(products: DataFrame) -> DataFrame:
    """Product version ids that repeat or are NULL, with their row counts."""
    return q.check_primary_key(products, ["prd_id"])


def untrimmed_values(customers: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Distinct untrimmed values, with row counts, of the text columns the silver checks inspect."""
    inspected = [
        ("crm_cust_info", customers, ["cst_key"]),
        ("crm_prd_info", products, ["prd_nm"]),
        ("erp_px_cat_g1v2", categories, ["cat", "subcat", "maintenance"]),
    ]
    parts = []
    for table, df, cols in inspected:
        long = df.select(*cols).unpivot([], cols, "column_name", "value")
        parts.append(long.where(fx.is_untrimmed("value")).select(F.lit(table).alias("table_name"), "column_name", "value"))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n_rows"))


def bad_product_costs(products: DataFrame) -> DataFrame:
    """Silver product versions whose cost is NULL or negative."""
    return q.check_non_negative(products, "prd_cost")


def product_date_order_violations(products: DataFrame) -> DataFrame:
    """Silver product versions that end before they start."""
    return q.check_date_order(products, [("prd_start_dt", "prd_end_dt")])


def invalid_int_dates(sales: DataFrame, col: str, lo: int = INT_DATE_LO, hi: int = INT_DATE_HI) -> DataFrame:
    """Raw order lines whose integer date ``col`` is implausible; 0 is shown as NULL."""
    return q.check_int_dates(sales, col, lo, hi).select("sls_ord_num", F.nullif(F.col(col), F.lit(0)).alias(col))


def sales_date_order_violations(sales: DataFrame) -> DataFrame:
    """Silver order lines ordered after they shipped or after they were due."""
    return q.check_date_order(sales, [("sls_order_dt", "sls_ship_dt"), ("sls_order_dt", "sls_due_dt")])


def sales_amount_inconsistencies(sales: DataFrame, allow_negative: bool = False) -> DataFrame:
    """Distinct inconsistent (amount, quantity, price) triples of silver order lines, sorted."""
    out = q.check_amount_consistency(sales, "sls_sales", "sls_quantity", "sls_price", allow_negative)
    return q.sort_report(out, ["sls_sales", "sls_quantity", "sls_price"])


def sales_repair_preview(sales: DataFrame) -> DataFrame:
    """Distinct inconsistent raw triples beside their repaired amount and price, sorted."""
    out = q.preview_repairs(sales, "sls_sales", "sls_quantity", "sls_price")
    return q.sort_report(out, ["old_sls_sales", "sls_quantity", "old_sls_price"])


def birthdate_out_of_range(demographics: DataFrame, as_of: dt.date,
                           lo: dt.date = OLDEST_PLAUSIBLE_BIRTHDATE) -> DataFrame:
    """Distinct birth dates before ``lo`` or after ``as_of``."""
    return q.check_date_range(demographics, "bdate", lo, as_of)


def value_domains(customers: DataFrame, products: DataFrame, demographics: DataFrame, locations: DataFrame,
                  categories: DataFrame) -> DataFrame:
    """Value domains of the five standardized code columns, NULL included, with row counts."""
    parts = [
        q.profile_distinct(customers, ["cst_marital_status"], "crm_cust_info"),
        q.profile_distinct(products, ["prd_line"], "crm_prd_info"),
        q.profile_distinct(demographics, ["gen"], "erp_cust_az12"),
        q.profile_distinct(locations, ["cntry"], "erp_loc_a101"),
        q.profile_distinct(categories, ["maintenance"], "erp_px_cat_g1v2"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def row_counts(tables: dict) -> DataFrame:
    """Row count of every given table."""
    return q.count_rows(tables)


def star_integrity_violations(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Fact rows whose customer or product key reaches no dimension row."""
    return q.check_star_integrity(fact, [("customer_key", customers, "customer_key"),
                                         ("product_key", products, "product_key")])


def customer_join_fanout(dim_customers: DataFrame) -> DataFrame:
    """Customer ids held by more than one dimension row."""
    return q.check_unique(dim_customers, ["customer_id"])


def product_join_fanout(dim_products: DataFrame) -> DataFrame:
    """Product numbers with more than one current dimension row."""
    return q.check_unique(dim_products, ["product_number"])


def gender_source_conflicts(customers: DataFrame, demographics: DataFrame) -> DataFrame:
    """Distinct (CRM gender, ERP gender) pairs beside the resolved gender, with row counts, sorted."""
    from tierflow.operators.dimensional import Lookup, enrich

    joined = enrich(customers, [Lookup(demographics, "cst_key", "cid", {"gen": "erp_gender"})])
    joined = joined.withColumnRenamed("cst_gndr", "crm_gender")
    out = q.profile_source_conflicts(joined, "crm_gender", "erp_gender", "gender")
    return q.sort_report(out, ["crm_gender", "erp_gender"])


def sales_orphan_lines(sales: DataFrame, products: DataFrame, customers: DataFrame, how: str = "any") -> DataFrame:
    """Silver order lines whose product or customer is missing from the silver masters, flagged."""
    return q.find_orphans(sales, {
        "missing_product": ("sls_prd_key", products, "prd_key"),
        "missing_customer": ("sls_cust_id", customers, "cst_id"),
    }, how)


def unsold_products(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Silver product versions whose product number appears on no order line."""
    return q.find_unreferenced(products, "prd_key", sales, "sls_prd_key").select("prd_id", "cat_id", "prd_key", "prd_nm")


def erp_customers_unknown_to_crm(demographics: DataFrame, customers: DataFrame) -> DataFrame:
    """Silver demographic rows whose customer number matches no CRM customer."""
    return q.find_unreferenced(demographics, "cid", customers, "cst_key")


def locations_unknown_to_crm(locations: DataFrame, customers: DataFrame) -> DataFrame:
    """Silver location rows whose customer number matches no CRM customer."""
    return q.find_unreferenced(locations, "cid", customers, "cst_key")


def category_coverage(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Reconcile product category ids with the category list.

    Both sides are tagged and unioned, then counted in one aggregation -- no outer join.
    """
    tagged = products.select(F.col("cat_id").alias("category_id"), F.lit(1).alias("p"), F.lit(0).alias("k")).unionByName(
        categories.select(F.col("id").alias("category_id"), F.lit(0).alias("p"), F.lit(1).alias("k")))
    counts = tagged.where(F.col("category_id").isNotNull()).groupBy("category_id").agg(
        F.sum("p").cast("long").alias("product_rows"), F.sum("k").cast("long").alias("category_rows"))
    status = (F.when(F.col("category_rows") == 0, "no_category").when(F.col("product_rows") == 0, "no_products")
              .when(F.col("category_rows") > 1, "repeated").otherwise("ok"))
    return counts.select("category_id", "product_rows", "category_rows", status.alias("status"))


def _report_row(check: str, table: str, violations) -> DataFrame:
    return violations.select(F.lit(check).alias("check_name"), F.lit(table).alias("table_name"),
                             F.col("violations").cast("long").alias("violations"))


def _count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("violations"))


def silver_quality_report(silver: dict, bronze_sales: DataFrame, as_of: dt.date) -> DataFrame:
    """The eleven silver checks as ``(check_name, table_name, violations)``.

    Row-level checks on one table are counted together in a single aggregation pass.
    """
    cust, prd, sales = silver["crm_cust_info"], silver["crm_prd_info"], silver["crm_sales_details"]
    az12, cat = silver["erp_cust_az12"], silver["erp_px_cat_g1v2"]

    def counted(df: DataFrame, table: str, **violations) -> DataFrame:
        # One row of counts turned into one row per check, so that all of them share one scan.
        pairs = [x for name in violations for x in (F.lit(name), F.col(name).cast("long"))]
        counts = df.agg(*[c.alias(name) for name, c in violations.items()])
        return counts.select(F.stack(F.lit(len(violations)), *pairs).alias("check_name", "violations")).select(
            "check_name", F.lit(table).alias("table_name"), "violations")

    # Lines with a consistent amount fall into one group, so two checks need a single pass.
    amounts = ["sls_sales", "sls_quantity", "sls_price"]
    per_triple = sales.groupBy(F.when(fx.amount_breaks_rule(*amounts), F.struct(*amounts)).alias("triple")).agg(
        F.count_if((F.col("sls_order_dt") > F.col("sls_ship_dt")) | (F.col("sls_order_dt") > F.col("sls_due_dt"))).alias("unordered"))
    parts = [
        _report_row("primary_key", "crm_cust_info", _count(q.check_primary_key(cust, ["cst_id"]))),
        counted(cust, "crm_cust_info", untrimmed=F.count_if(fx.is_untrimmed("cst_key"))),
        _report_row("primary_key", "crm_prd_info", _count(q.check_primary_key(prd, ["prd_id"]))),
        counted(prd, "crm_prd_info",
                untrimmed=F.count_if(fx.is_untrimmed("prd_nm")),
                non_negative_cost=F.count_if(F.col("prd_cost").isNull() | (F.col("prd_cost") < 0)),
                date_order=F.count_if(F.col("prd_end_dt") < F.col("prd_start_dt"))),
        counted(bronze_sales, "crm_sales_details",
                invalid_due_date=F.count_if(~fx.plausible_int_date("sls_due_dt", INT_DATE_LO, INT_DATE_HI))),
        counted(per_triple, "crm_sales_details",
                date_order=F.coalesce(F.sum("unordered"), F.lit(0)), amount_consistency=F.count("triple")),
        _report_row("birthdate_range", "erp_cust_az12",
                    _count(q.check_date_range(az12, "bdate", OLDEST_PLAUSIBLE_BIRTHDATE, as_of))),
        counted(cat, "erp_px_cat_g1v2", untrimmed=F.count_if(
            fx.is_untrimmed("cat") | fx.is_untrimmed("subcat") | fx.is_untrimmed("maintenance"))),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def gold_quality_report(dim_customers: DataFrame, dim_products: DataFrame, fact: DataFrame) -> DataFrame:
    """Surrogate-key uniqueness of both dimensions and the fact's integrity, as three rows.

    The fact is read several times: store it first.
    """
    parts = [
        _report_row("unique_key", "dim_customers", _count(q.check_unique(dim_customers, ["customer_key"]))),
        _report_row("unique_key", "dim_products", _count(q.check_unique(dim_products, ["product_key"]))),
        _report_row("star_integrity", "fact_sales",
                    _count(star_integrity_violations(fact, dim_customers, dim_products))),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def overlong_values(tables: dict, limit: int | None = None) -> DataFrame:
    """Distinct text values longer than the declared column length, per table and column,
    with their length in characters and row counts."""
    from tierflow.plans.schemas import TEXT_LENGTH_LIMIT

    limit = TEXT_LENGTH_LIMIT if limit is None else limit
    parts = []
    for table, df in tables.items():
        text_cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
        if not text_cols:
            continue
        long = df.select(*text_cols).unpivot([], text_cols, "column_name", "value")
        parts.append(long.where(F.length("value") > limit).select(F.lit(table).alias("table_name"), "column_name",
                                                                  "value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n_rows")).select(
        "table_name", "column_name", "value", F.length("value").alias("n_chars"), "n_rows")


# Share of all order lines from which a key value counts as hot.
HOT_KEY_SHARE = 0.01


def hot_keys(sales: DataFrame, min_share: float = HOT_KEY_SHARE) -> DataFrame:
    """Product numbers and customer ids that each hold at least ``min_share`` of the raw order lines."""
    from tierflow.operators.sketches import hot_keys as find_hot

    return find_hot(sales, ["sls_prd_key", "sls_cust_id"], min_share).withColumnRenamed("share", "share_estimate")


def duplicate_sales_lines(sales: DataFrame) -> DataFrame:
    """Raw order lines that occur more than once, identical in every column (NULL equal to NULL),
    with ``copies``, their number of occurrences.

    Hardly any line repeats, so counting before the shuffle would only hold every line in memory."""
    return gather_rows(sales, sales.columns).groupBy(*sales.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def customers_missing_erp_attributes(customers: DataFrame, demographics: DataFrame,
                                     locations: DataFrame) -> DataFrame:
    """Silver customers without an ERP demographics row or without an ERP location row, flagged."""
    flagged = q.flag_missing_parents(customers.select("cst_id", "cst_key"), {
        "missing_demographics": ("cst_key", demographics, "cid"),
        "missing_location": ("cst_key", locations, "cid"),
    })
    return flagged.where(F.col("missing_demographics") | F.col("missing_location"))


def extract_bronze_reconciliation(classified_lines: DataFrame, bronze: dict) -> DataFrame:
    """Per bronze table: rows the delivered extract files yield, rows of the given table, and the
    difference (given minus parsed)."""
    from tierflow.plans.schemas import EXTRACT_KINDS

    parsed = classified_lines.where(F.col("is_data") & F.col("reason").isNull()).groupBy("kind").agg(
        F.count(F.lit(1)).alias("parsed_rows"))
    kinds = classified_lines.sparkSession.createDataFrame([(k.kind, k.table) for k in EXTRACT_KINDS],
                                                          "kind string, table_name string")
    given = q.count_rows({k.table: bronze[k.table] for k in EXTRACT_KINDS}, "table_name", "given_rows")
    out = kinds.join(parsed, "kind", "left").join(given, "table_name", "left")
    parsed_rows = F.coalesce(F.col("parsed_rows"), F.lit(0)).cast("long")
    return out.select("table_name", parsed_rows.alias("parsed_rows"), "given_rows",
                      (F.col("given_rows") - parsed_rows).alias("difference"))


def customer_country_changes(locations: DataFrame) -> DataFrame:
    """Customer numbers whose silver location rows name more than one country, with the sorted
    distinct countries. Rows without a customer number or a known country do not count.

    Rows are reduced to distinct (customer, country) pairs first, so each customer's list holds
    at most the distinct countries, however many location rows repeat.
    """
    known = locations.where(F.col("cid").isNotNull() & (F.col("cntry") != "n/a"))
    pairs = known.select("cid", "cntry").distinct()
    per_customer = pairs.groupBy("cid").agg(F.count(F.lit(1)).alias("n_countries"),
                                            F.sort_array(F.collect_list("cntry")).alias("countries"))
    return per_customer.where(F.col("n_countries") > 1)


def key_spelling_mismatches(silver: Mapping[str, DataFrame], raw_demographics: DataFrame) -> DataFrame:
    """Keys that miss their master row only through letter case or trailing spaces, in four relations.

    ``silver`` maps the six table names to silver tables. Demographics are matched by their raw id, whose
    ``NAS`` prefix in any case is left out: the cleansing removes it in upper case only.
    """
    customers, products = silver["crm_cust_info"], silver["crm_prd_info"]
    ids = raw_demographics.select("cid", fx.strip_prefix("cid", "NAS").alias("key"))
    found = {
        "demographics": q.find_spelling_mismatches(ids, "key", customers, "cst_key",
                                                   fx.strip_prefix(q.fold_key("cid"), "NAS")),
        "locations": q.find_spelling_mismatches(silver["erp_loc_a101"], "cid", customers, "cst_key"),
        "categories": q.find_spelling_mismatches(products, "cat_id", silver["erp_px_cat_g1v2"], "id"),
        "sales": q.find_spelling_mismatches(silver["crm_sales_details"], "sls_prd_key", products, "prd_key"),
    }
    parts = [rows.select(F.lit(name).alias("relation"), "*") for name, rows in found.items()]
    return reduce(DataFrame.unionByName, parts)


def late_order_arrivals(lines: DataFrame, min_delay_days: int = 30) -> DataFrame:
    """Orders and lines per sales file and delay, where the file is dated at least ``min_delay_days`` days after
    the order. ``lines`` are typed bronze order lines with their ``file_name``."""
    delay = F.datediff("file_date", fx.int_to_date("sls_order_dt"))
    late = lines.withColumn("file_date", named_date()).withColumn("delay_days", delay).where(
        F.col("delay_days") >= min_delay_days)
    per_order = late.groupBy("file_name", "file_date", "delay_days", "sls_ord_num").agg(F.count(F.lit(1)).alias("n"))
    return per_order.groupBy("file_name", "file_date", "delay_days").agg(
        F.count("sls_ord_num").alias("orders"), F.sum("n").alias("lines"))
