"""Decoding of source codes into readable labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierflow.functions._util import as_col

# Label for any categorical value that cannot be decoded.
UNKNOWN = "n/a"

# Code tables of the source systems. Codes are matched after trimming spaces and upper-casing.
MARITAL_STATUS = {"S": "Single", "M": "Married"}
CRM_GENDER = {"F": "Female", "M": "Male"}
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
ERP_GENDER = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
# Country aliases; values that match none pass through unchanged.
COUNTRY_ALIASES = {"DE": "Germany", "US": "United States", "USA": "United States"}


def _code_key(c: Column) -> Column:
    return F.upper(F.trim(c))


def decode(c: Column | str, mapping: Mapping[str, str], default: str = UNKNOWN) -> Column:
    """Map ``UPPER(TRIM(c))`` through ``mapping``; anything else, NULL included, gets ``default``."""
    key = _code_key(as_col(c))
    expr = None
    for code, label in mapping.items():
        expr = F.when(key == code, label) if expr is None else expr.when(key == code, label)
    return F.lit(default) if expr is None else expr.otherwise(default)


def standardize(c: Column | str, aliases: Mapping[str, str], blank: str = UNKNOWN) -> Column:
    """Map known aliases (judged on ``UPPER(TRIM(c))``), turn NULL or blank into ``blank``,
    and pass every other value through as it is -- untrimmed and in its original case."""
    c = as_col(c)
    key = _code_key(c)
    expr = F.when(c.isNull() | (key == ""), blank)
    for alias, label in aliases.items():
        expr = expr.when(key == alias, label)
    return expr.otherwise(c)


def prefer_source(primary: Column | str, fallback: Column | str, unknown: str = UNKNOWN) -> Column:
    """Master-source rule: the primary value unless it is unknown or NULL, else the fallback, else unknown."""
    return F.coalesce(F.nullif(as_col(primary), F.lit(unknown)), as_col(fallback), F.lit(unknown))
