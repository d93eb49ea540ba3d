"""Rules for order-line amounts.

Both repairs read the *raw* amount, quantity and price. Evaluate them in one ``select``:
chaining them would feed the repaired amount into the price rule and give other answers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierflow.functions._util import as_col


def repaired_amount(amount: Column | str, quantity: Column | str, price: Column | str) -> Column:
    """``quantity * |price|`` when the amount is NULL, not positive or differs from it; else the amount.

    A positive amount stays when quantity or price is NULL, because the comparison is then unknown.
    """
    s, q, p = as_col(amount), as_col(quantity), as_col(price)
    expected = q * F.abs(p)
    return F.when(s.isNull() | (s <= 0) | (s != expected), expected).otherwise(s)


def derived_price(amount: Column | str, quantity: Column | str, price: Column | str) -> Column:
    """The price, or when it is NULL or not positive, the raw amount divided by quantity
    truncated toward zero (NULL for a zero or NULL quantity or a NULL amount)."""
    s, q, p = as_col(amount), as_col(quantity), as_col(price)
    # Integral division truncates toward zero and yields a bigint; cast back to the price's type.
    derived = F.call_function("div", s, F.nullif(q, F.lit(0))).cast("int")
    return F.when(p.isNull() | (p <= 0), derived).otherwise(p)


def amount_breaks_rule(
    amount: Column | str, quantity: Column | str, price: Column | str, allow_negative: bool = False
) -> Column:
    """True when ``amount != quantity * price``, any of the three is NULL, or any is ``<= 0``
    (``= 0`` with ``allow_negative``). Never NULL."""
    s, q, p = as_col(amount), as_col(quantity), as_col(price)
    if allow_negative:
        bad_sign = (s == 0) | (q == 0) | (p == 0)
    else:
        bad_sign = (s <= 0) | (q <= 0) | (p <= 0)
    any_null = s.isNull() | q.isNull() | p.isNull()
    # As bigint: a corrupt line must be reported, not stop the check by an overflow.
    return any_null | F.coalesce(bad_sign | (s != q.cast("long") * p.cast("long")), F.lit(True))
