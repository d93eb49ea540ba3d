"""Cleansing operators: narrow, per-row column rewrites (no shuffle)."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow import functions as fx


def _replace(df: DataFrame, new: Mapping[str, object]) -> DataFrame:
    """Replace columns in place, keeping the column order."""
    return df.select(*[new[c].alias(c) if c in new else F.col(c) for c in df.columns],
                     *[v.alias(k) for k, v in new.items() if k not in df.columns])


def trim_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Remove leading and trailing spaces from the given text columns."""
    return _replace(df, {c: fx.trim_spaces(c) for c in cols})


def decode_codes(df: DataFrame, col: str, mapping: Mapping[str, str], default: str = fx.UNKNOWN) -> DataFrame:
    """Replace a code column with its decoded label (see :func:`tierflow.functions.decode`)."""
    return _replace(df, {col: fx.decode(col, mapping, default)})


def standardize_values(df: DataFrame, col: str, aliases: Mapping[str, str], blank: str = fx.UNKNOWN) -> DataFrame:
    """Map aliases, blank out NULL and empty values, pass others through untrimmed."""
    return _replace(df, {col: fx.standardize(col, aliases, blank)})


def split_composite_key(df: DataFrame, col: str, category_col: str = "cat_id") -> DataFrame:
    """Split a CRM product key into ``category_col`` and the product number kept in ``col``.

    Both parts are computed from the raw key in one projection.
    """
    out = []
    for c in df.columns:
        if c == col:
            out += [fx.category_id(c).alias(category_col), fx.product_number(c).alias(c)]
        elif c != category_col:
            out.append(F.col(c))
    return df.select(*out)


def strip_key_prefix(df: DataFrame, col: str, prefix: str, lenient: bool = False) -> DataFrame:
    """Remove one leading ``prefix`` from a key column; with ``lenient`` in any case."""
    return _replace(df, {col: fx.strip_prefix(col, prefix, lenient)})


def remove_key_separators(df: DataFrame, col: str, sep: str = "-") -> DataFrame:
    """Delete every ``sep`` from a key column."""
    return _replace(df, {col: fx.remove_separators(col, sep)})


def fill_missing(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULLs by per-column defaults; other values, negatives included, stay."""
    return _replace(df, {c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def parse_int_dates(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Turn ``yyyyMMdd`` integer columns into dates; invalid values give NULL."""
    return _replace(df, {c: fx.int_to_date(c) for c in cols})


def truncate_to_date(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop the time of day of timestamp columns."""
    return _replace(df, {c: fx.date_part(c) for c in cols})


def null_future_dates(df: DataFrame, col: str, as_of: dt.date) -> DataFrame:
    """NULL out dates after ``as_of``."""
    return _replace(df, {col: fx.null_after(col, as_of)})


def repair_amounts(df: DataFrame, amount: str, quantity: str, price: str) -> DataFrame:
    """Repair line amount and unit price together, both from the raw values."""
    return _replace(df, {
        amount: fx.repaired_amount(amount, quantity, price),
        price: fx.derived_price(amount, quantity, price),
    })


def repair_amount(df: DataFrame, amount: str, quantity: str, price: str, out: str | None = None) -> DataFrame:
    """Add (or, without ``out``, replace) the repaired line amount, computed from the raw values.

    To repair amount and price together use :func:`repair_amounts`: replacing the amount first
    and deriving the price from the replaced column gives other answers.
    """
    return _replace(df, {out or amount: fx.repaired_amount(amount, quantity, price)})


def derive_unit_price(df: DataFrame, amount: str, quantity: str, price: str, out: str | None = None) -> DataFrame:
    """Add (or, without ``out``, replace) the unit price derived from the raw amount where the
    price is missing or not positive. See :func:`repair_amount` on combining the two."""
    return _replace(df, {out or price: fx.derived_price(amount, quantity, price)})


def prefer_source(df: DataFrame, out: str, primary: str, fallback: str, unknown: str = fx.UNKNOWN) -> DataFrame:
    """Resolve two sources of one attribute into ``out`` by the master-source rule."""
    return _replace(df, {out: fx.prefer_source(primary, fallback, unknown)})


def drop_null_keys(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Discard rows that have no business key."""
    cond = None
    for k in keys:
        cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
    return df if cond is None else df.where(cond)


def current_versions(df: DataFrame, end_col: str) -> DataFrame:
    """Keep versions whose validity is open-ended."""
    return df.where(F.col(end_col).isNull())
