"""Business-key repair."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierflow.functions._util import as_col


def category_id(composite_key: Column | str) -> Column:
    """Category id of a CRM product key: its first five characters with ``-`` replaced by ``_``."""
    return F.replace(F.substring(as_col(composite_key), 1, 5), F.lit("-"), F.lit("_"))


def product_number(composite_key: Column | str) -> Column:
    """Product number of a CRM product key: the text from its 7th character (``''`` if shorter)."""
    return F.substr(as_col(composite_key), F.lit(7))


def strip_prefix(c: Column | str, prefix: str, lenient: bool = False) -> Column:
    """Remove one leading ``prefix`` when present (case-sensitive unless ``lenient``)."""
    c = as_col(c)
    found = F.upper(F.substring(c, 1, len(prefix))) == prefix.upper() if lenient else c.startswith(prefix)
    return F.when(found, F.substr(c, F.lit(len(prefix) + 1))).otherwise(c)


def remove_separators(c: Column | str, sep: str = "-") -> Column:
    """Delete every occurrence of ``sep`` (literal text, not a pattern)."""
    return F.replace(as_col(c), F.lit(sep), F.lit(""))
