"""Parsing one delimited text line with column expressions.

A line is split on commas that stand outside double quotes, enclosing quotes are stripped
and an empty field means NULL. Typing is strict: a non-empty field must have exactly the
declared shape and be a valid value, otherwise the line is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierflow.functions._util import as_col

# One field behind its comma, read from left to right: text without quotes, and quoted parts that
# end at the next quote or, if none follows, at the end of the line. Nothing is ever read twice.
_FIELD = r',((?:[^",]++|"[^"]*+(?:"|\z))*+)'

# Accepted text shapes per bronze type; the value must also convert.
_SHAPES = {
    "int": r"^-?[0-9]+\z",
    "bigint": r"^-?[0-9]+\z",
    "date": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
    "timestamp_ntz": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z",
}


def strip_line_end(line: Column | str) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(as_col(line), r"\r\z", "")


def _strip_enclosing_quotes(f: Column) -> Column:
    enclosed = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
    return F.when(enclosed, F.substr(f, F.lit(2), F.length(f) - 2)).otherwise(f)


def split_fields(text: Column | str, quoted: bool = True) -> Column:
    """The line's fields as an array: split on unquoted commas, enclosing quotes stripped,
    empty fields NULL. Without ``quoted``, quotes are ordinary text and every comma separates fields.

    Most lines hold no quote at all; they take Spark's plain single-character split, and only
    lines with a quote pay for the quote-aware pattern.
    """
    text = as_col(text)
    if not quoted:
        return F.transform(F.split(text, ",", -1), lambda f: F.nullif(f, F.lit("")))
    found = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD), F.lit(1))
    quoted = F.transform(found, lambda f: F.nullif(_strip_enclosing_quotes(f), F.lit("")))
    plain = F.transform(F.split(text, ",", -1), lambda f: F.nullif(f, F.lit("")))
    return F.when(text.contains('"'), quoted).otherwise(plain)


def _type_name(dtype: T.DataType) -> str:
    return dtype.simpleString()


def field_is_valid(field: Column, dtype: T.DataType) -> Column:
    """True when a field is NULL, or has its type's shape and converts to a valid value."""
    name = _type_name(dtype)
    if name not in _SHAPES:
        return F.lit(True)
    return field.isNull() | (field.rlike(_SHAPES[name]) & field.try_cast(name).isNotNull())


def typed_field(field: Column, dtype: T.DataType) -> Column:
    """A field converted to its declared type (strings stay exactly as they are)."""
    name = _type_name(dtype)
    return field if name == "string" else field.try_cast(name)
