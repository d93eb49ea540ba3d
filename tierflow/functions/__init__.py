"""Column expressions: the scalar rules of the warehouse, built from Spark's own functions.

Each builder returns a :class:`pyspark.sql.Column`, so that a pipeline can evaluate several
rules against the same raw row in one ``select`` and keep them inside whole-stage codegen.
"""

from tierflow.functions.amounts import amount_breaks_rule, derived_price, repaired_amount
from tierflow.functions.codes import (
    COUNTRY_ALIASES,
    CRM_GENDER,
    ERP_GENDER,
    MARITAL_STATUS,
    PRODUCT_LINE,
    UNKNOWN,
    decode,
    prefer_source,
    standardize,
)
from tierflow.functions.dates import date_part, int_to_date, null_after, plausible_int_date, whole_years_between
from tierflow.functions.keys import category_id, product_number, remove_separators, strip_prefix
from tierflow.functions.text import is_untrimmed, trim_spaces

__all__ = [
    "COUNTRY_ALIASES", "CRM_GENDER", "ERP_GENDER", "MARITAL_STATUS", "PRODUCT_LINE", "UNKNOWN",
    "amount_breaks_rule", "category_id", "date_part", "decode", "derived_price", "int_to_date",
    "is_untrimmed", "null_after", "plausible_int_date", "prefer_source", "product_number",
    "remove_separators", "repaired_amount", "standardize", "strip_prefix", "trim_spaces",
    "whole_years_between",
]
