"""Data-quality operators. Each check returns the offending rows (or keys); empty means pass.

A predicate that evaluates to NULL does not flag its row, as in SQL ``WHERE``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow import functions as fx
from tierflow.operators.dimensional import Lookup, enrich
from tierflow.sources.intermediate import store


def _any(conds: Iterable[Column]) -> Column:
    out = None
    for c in conds:
        out = c if out is None else out | c
    return out if out is not None else F.lit(False)


# -- referential checks ---------------------------------------------------------------------

def find_unreferenced(df: DataFrame, key: Column | str, other: DataFrame, other_key: Column | str,
                      null_aware: bool = False) -> DataFrame:
    """Rows of ``df`` whose (possibly derived) key equals no key of ``other``.

    ``null_aware=True`` gives SQL ``NOT IN`` semantics instead: nothing is reported when
    ``other`` holds a NULL key, and NULL keys of ``df`` are reported only when ``other`` is
    empty. Spark runs that as a broadcast null-aware anti join, so keep it for small ``other``.

    A NULL key in ``df`` is reported; NULL keys in ``other`` hide nothing (an anti join, not
    ``NOT IN``). The other side's keys are de-duplicated first: the partial aggregate collapses
    a hot key (one product number on a tenth of all order lines) to one row per map task, so
    the anti join never shuffles the big table's copies of it.
    """
    key = F.col(key) if isinstance(key, str) else key
    other_key = F.col(other_key) if isinstance(other_key, str) else other_key
    if null_aware:
        return df.where(~key.isin(other.select(other_key)))
    right = other.select(other_key.alias("_tf_ref")).where(F.col("_tf_ref").isNotNull()).distinct()
    return df.join(right, key == right["_tf_ref"], "left_anti")


def fold_key(key: Column | str) -> Column:
    """A text key as a lenient comparison sees it: upper case, without trailing spaces."""
    return F.upper(F.rtrim(F.col(key) if isinstance(key, str) else key))


def find_spelling_mismatches(df: DataFrame, key: str, master: DataFrame, master_key: str,
                             folded: Column | None = None) -> DataFrame:
    """Keys of ``df`` that equal no master key exactly, but one or more when letter case and trailing
    spaces are ignored: ``(child_key, master_key, child_rows)``.

    ``folded`` is the child's folded key where it is not simply :func:`fold_key` of ``key``. NULL keys match
    nothing; leading spaces and tabs count. Both sides are reduced to distinct keys before they
    are joined, so a frequent key travels once per task.
    """
    child = df.select(F.col(key).alias("child_key"), (fold_key(key) if folded is None else folded).alias("folded"))
    children = child.where(F.col("child_key").isNotNull()).groupBy("child_key", "folded").agg(
        F.count(F.lit(1)).alias("n"))
    masters = master.select(F.col(master_key).alias("master_key")).where(F.col("master_key").isNotNull()).distinct()
    missing = children.join(masters, F.col("child_key") == F.col("master_key"), "left_anti")
    near = missing.join(masters, F.col("folded") == fold_key("master_key"))
    return near.groupBy("child_key", "master_key").agg(F.sum("n").alias("child_rows"))


def flag_missing_parents(df: DataFrame, refs: Mapping[str, tuple[str, DataFrame, str]]) -> DataFrame:
    """Add one boolean per parent: ``refs`` maps a flag name to ``(df_key, parent, parent_key)``.

    The flag is true when the key matches no parent key (a NULL key counts as missing).

    Distinct keys are compared first, and those without a parent stored. Only these few meet the rows, so
    the rows need not be shuffled or sorted by each key, and a frequent key gathers in no task. ``df`` is
    read once more per parent: store it if it is costly.
    """
    out = df
    for i, (flag, (key, parent, parent_key)) in enumerate(refs.items()):
        marker = f"_tf_ref{i}"
        known = parent.select(F.col(parent_key).alias("_tf_known")).where(F.col("_tf_known").isNotNull()).distinct()
        held = df.select(F.col(key).alias(marker)).where(F.col(marker).isNotNull()).distinct()
        missing = store(held.join(known, held[marker] == known["_tf_known"], "left_anti"), "missing-keys")
        out = out.join(missing, out[key] == missing[marker], "left")
        out = out.withColumn(flag, F.col(key).isNull() | F.col(marker).isNotNull()).drop(marker)
    return out


def find_orphans(df: DataFrame, refs: Mapping[str, tuple[str, DataFrame, str]], how: str = "any") -> DataFrame:
    """Rows missing at least one parent (``how="any"``) or every parent (``how="all"``), with one
    flag column per parent."""
    flagged = flag_missing_parents(df, refs)
    flags = [F.col(f) for f in refs]
    if how == "any":
        cond = _any(flags)
    elif how == "all":
        cond = flags[0]
        for f in flags[1:]:
            cond = cond & f
    else:
        raise ValueError(f"how must be 'any' or 'all', not {how!r}")
    return flagged.where(cond)


def check_star_integrity(fact: DataFrame, dims: Iterable[tuple[str, DataFrame, str]]) -> DataFrame:
    """Fact rows whose surrogate key reaches no dimension row, for any of ``(fact_key, dim, dim_key)``.
    NULL keys match nothing."""
    dims = list(dims)
    refs = {f"_tf_miss{i}": (fk, dim, dk) for i, (fk, dim, dk) in enumerate(dims)}
    return find_orphans(fact, refs, "any").drop(*refs)


# -- counts and profiles --------------------------------------------------------------------

def count_rows(tables: Mapping[str, DataFrame], name_col: str = "table_name", count_col: str = "rows") -> DataFrame:
    """One row per table with its row count (repeats included)."""
    parts = [df.agg(F.count(F.lit(1)).alias(count_col)).select(F.lit(name).alias(name_col), count_col)
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def profile_distinct(df: DataFrame, cols: Sequence[str], table_name: str | None = None) -> DataFrame:
    """Value domain of each column, NULL included, with row counts:
    ``(table_name, column_name, value, n_rows)``. Values are compared exactly, as text."""
    long = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
        [], list(cols), "column_name", "value")
    out = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_rows"))
    return out.select(F.lit(table_name).cast("string").alias("table_name"), "column_name", "value", "n_rows")


def check_primary_key(df: DataFrame, keys: Sequence[str], count_col: str = "row_count") -> DataFrame:
    """Keys that repeat or are NULL, with their row counts. All NULL keys form one group,
    reported whatever its size."""
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))
    return counted.where((F.col(count_col) > 1) | _any(F.col(k).isNull() for k in keys))


def check_unique(df: DataFrame, keys: Sequence[str], count_col: str = "duplicate_count") -> DataFrame:
    """Keys held by more than one row, with their counts (a single NULL passes)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col)).where(F.col(count_col) > 1)


def check_join_fanout(df: DataFrame, lookups: Iterable[Lookup], keys: Sequence[str],
                      count_col: str = "duplicate_count") -> DataFrame:
    """Business keys that repeat after enrichment, because a lookup key repeats."""
    return check_unique(enrich(df, lookups), keys, count_col)


def profile_source_conflicts(df: DataFrame, primary: str, fallback: str, out: str = "resolved",
                             unknown: str = fx.UNKNOWN, count_col: str = "n_rows") -> DataFrame:
    """Distinct combinations of two sources' values beside the master-source resolution."""
    return df.groupBy(primary, fallback).agg(F.count(F.lit(1)).alias(count_col)).select(
        primary, fallback, fx.prefer_source(primary, fallback, unknown).alias(out), count_col)


# -- row-level predicates -------------------------------------------------------------------

def check_untrimmed(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where any listed column has leading or trailing spaces."""
    return df.where(_any(fx.is_untrimmed(c) for c in cols))


def check_non_negative(df: DataFrame, col: str) -> DataFrame:
    """Rows where the column is NULL or below zero (zero passes)."""
    return df.where(F.col(col).isNull() | (F.col(col) < 0))


def check_date_order(df: DataFrame, pairs: Iterable[tuple[str, str]]) -> DataFrame:
    """Rows where, for any ``(earlier, later)`` pair, the earlier date is after the later one."""
    return df.where(_any(F.col(a) > F.col(b) for a, b in pairs))


def check_int_dates(df: DataFrame, col: str, lo: int = 19000101, hi: int = 20500101) -> DataFrame:
    """Rows whose raw ``yyyyMMdd`` integer is not positive, not eight digits long, or outside
    ``[lo, hi]``; a NULL is not flagged.

    For a positive integer "eight digits long" is the range 10,000,000 to 99,999,999, so the
    whole predicate is a disjunction of comparisons that the Parquet scan evaluates itself
    (row groups whose statistics exclude it are skipped).
    """
    c = F.col(col)
    return df.where(c.isNotNull() & ((c <= 0) | (c < 10_000_000) | (c > 99_999_999) | (c > hi) | (c < lo)))


def check_date_range(df: DataFrame, col: str, lo: dt.date, as_of: dt.date) -> DataFrame:
    """Distinct dates before ``lo`` or after ``as_of``."""
    c = F.col(col)
    return df.where((c < F.lit(lo)) | (c > F.lit(as_of))).select(col).distinct()


def check_amount_consistency(df: DataFrame, amount: str, quantity: str, price: str,
                             allow_negative: bool = False, count_col: str = "n_rows") -> DataFrame:
    """Distinct ``(amount, quantity, price)`` triples breaking ``amount = quantity * price``
    (or with a NULL or non-positive member), with their row counts."""
    return (df.where(fx.amount_breaks_rule(amount, quantity, price, allow_negative))
            .groupBy(amount, quantity, price).agg(F.count(F.lit(1)).alias(count_col)))


def preview_repairs(df: DataFrame, amount: str, quantity: str, price: str) -> DataFrame:
    """Distinct inconsistent raw triples (zero or NULL members included, consistent negatives
    excluded) beside the amount and price the repairs would give."""
    triples = (df.where(fx.amount_breaks_rule(amount, quantity, price, allow_negative=True))
               .select(amount, quantity, price).distinct())
    return triples.select(
        F.col(amount).alias(f"old_{amount}"), F.col(quantity), F.col(price).alias(f"old_{price}"),
        fx.repaired_amount(amount, quantity, price).alias(amount),
        fx.derived_price(amount, quantity, price).alias(price),
    )


def sort_report(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Sort a report ascending with NULLs first."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in cols])
