"""Text rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierflow.functions._util import as_col


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing space characters; tabs and other white space stay."""
    return F.trim(as_col(c))


def is_untrimmed(c: Column | str) -> Column:
    """True where the value differs from itself with spaces trimmed (NULL for NULL).

    Comparison is exact, so a trailing space is flagged as well as a leading one.
    """
    c = as_col(c)
    return c != F.trim(c)
