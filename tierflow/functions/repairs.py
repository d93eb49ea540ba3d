"""Repairs of single fields that fail their type because of a common typing error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierflow.functions.csvline import field_is_valid

EXTRA_FIELDS, LETTER_O, DATE_FORMAT = "extra_fields", "letter_o", "date_format"
# The order in which repairs are tried and reported.
REPAIRS = (EXTRA_FIELDS, LETTER_O, DATE_FORMAT)

_DAY_FIRST = r"^([0-9]{2})/([0-9]{2})/([0-9]{4})( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"


def repaired_field(field: Column, dtype: T.DataType) -> Column:
    """A field as ``struct(value, repair, valid)``.

    Only a field that fails its type is changed, and only if it is valid afterwards: the letter O
    becomes 0 in integers, and dates written day/month/year become year-month-day. ``repair`` names
    the change, if there was one.
    """
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        fixed, name = F.translate(field, "Oo", "00"), LETTER_O
    elif isinstance(dtype, (T.DateType, T.TimestampNTZType)):
        fixed, name = F.regexp_replace(field, _DAY_FIRST, "$3-$2-$1$4"), DATE_FORMAT
    else:
        fixed, name = field, None

    def outcome(value: Column, repair: str | None, valid: bool) -> Column:
        return F.struct(value.alias("value"), F.lit(repair).cast("string").alias("repair"), F.lit(valid).alias("valid"))

    if name is None:
        return outcome(field, None, True)
    return (F.when(field_is_valid(field, dtype), outcome(field, None, True))
            .when(field_is_valid(fixed, dtype), outcome(fixed, name, True))
            .otherwise(outcome(field, None, False)))
