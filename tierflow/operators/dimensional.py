"""Dimensional-modelling operators: dedup, validity ranges, surrogate keys and key lookups."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierflow.session import checkpoint_dir


def _asc(cols: Iterable[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in cols]


def _sorted_in_ranges(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Range-partition and sort the rows by ``order``, then by all columns, and store the result.

    Exact copies are counted and numbered first. So every row has a place of its own: a large group of
    equal rows is split over ranges, and a task that is repeated after an executor is lost finds the same order."""
    cols = df.columns
    numbered = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_tf_copies")).select(
        *cols, F.explode(F.sequence(F.lit(1).cast("long"), F.col("_tf_copies"))).alias("_tf_copy"))
    return numbered.orderBy(*order, *_asc([*cols, "_tf_copy"])).drop("_tf_copy").checkpoint(eager=True)


def keep_latest(df: DataFrame, keys: Sequence[str], order_col: str, tiebreak: Sequence[str] = ()) -> DataFrame:
    """Keep the newest row per key: the latest ``order_col``, a NULL losing to any value;
    among equal values the first in ascending order of ``tiebreak`` (NULLs first).

    Planned as a ``row_number() = 1`` filter, which Spark turns into a group limit applied on
    both sides of the shuffle, so a key holding many rows ships one row per map task.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc_nulls_last(), *_asc(tiebreak))
    return df.withColumn("_tf_rn", F.row_number().over(w)).where(F.col("_tf_rn") == 1).drop("_tf_rn")


def derive_validity(
    df: DataFrame, keys: Sequence[str], start_col: str, end_col: str, order: Sequence[str] = ()
) -> DataFrame:
    """Rebuild validity ranges: each version ends the day before the next version of its key
    starts (ordered by ``start_col`` then ``order``, NULLs first); the last version stays open
    (NULL end). ``end_col`` is written as a date, replacing any source value.

    Runs on :func:`sequence_within_keys`, so a key with very many versions is spread over tasks.
    """
    seq = sequence_within_keys(df, keys, _asc([start_col, *order]), {"_tf_next_start": start_col},
                               "_tf_pos", "_tf_last")
    end = F.date_sub(F.col("_tf_next_start").cast("date"), 1)
    cols = [end.alias(end_col) if c == end_col else F.col(c) for c in df.columns]
    if end_col not in df.columns:
        cols.append(end.alias(end_col))
    return seq.select(*cols)


def assign_surrogate_key(df: DataFrame, name: str, order_cols: Sequence[str]) -> DataFrame:
    """Number the rows 1..N without gaps in ascending order of ``order_cols`` (NULLs first).

    A plain ``row_number()`` over the whole table runs in one task. Instead the rows are
    range-partitioned on the full sort key (Spark samples the boundaries, so a hot leading
    value is split by the later columns, and exact copies by their number), sorted within each range and written to the session's reliable checkpoint folder.
    That fixes which row sits where, so the per-range row counts, their running offsets (one
    small row per partition, broadcast) and each row's position inside its range all read
    the same materialised data, also when a task is retried on another executor.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    cols = df.columns
    ranged = _sorted_in_ranges(df, _asc(order_cols))
    part = F.spark_partition_id()
    indexed = ranged.select(
        *cols,
        part.alias("_tf_part"),
        (F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)).alias("_tf_pos"),
    )
    counts = sorted(tuple(r) for r in indexed.groupBy("_tf_part").count().collect())
    offsets, running = [], 0
    for part_id, n in counts:
        offsets.append((part_id, running))
        running += n
    offset_df = spark.createDataFrame(offsets, "_tf_part int, _tf_offset long")
    keyed = indexed.join(F.broadcast(offset_df), "_tf_part")
    return keyed.select((F.col("_tf_offset") + F.col("_tf_pos") + F.lit(1)).alias(name), *cols)


@dataclass(frozen=True)
class Lookup:
    """A table to left-join: ``left_key`` of the driving table equals ``right_key`` of ``table``.

    ``columns`` maps lookup columns to the names they take in the result.
    """

    table: DataFrame
    left_key: str
    right_key: str
    columns: dict


def enrich(df: DataFrame, lookups: Iterable[Lookup], lenient: bool = False) -> DataFrame:
    """Left-join attribute tables in order. A miss gives NULLs; a repeated lookup key
    multiplies rows. Spark picks broadcast or sort-merge per join from measured sizes.

    With ``lenient``, text keys match regardless of case and trailing spaces."""
    def comparable(key: Column, kind: T.DataType) -> Column:
        return F.upper(F.rtrim(key)) if lenient and isinstance(kind, T.StringType) else key

    out = df
    for i, lk in enumerate(lookups):
        key = f"_tf_lk{i}"
        right = lk.table.select(comparable(F.col(lk.right_key), lk.table.schema[lk.right_key].dataType).alias(key), *[F.col(a).alias(b) for a, b in lk.columns.items()])
        out = out.join(right, comparable(out[lk.left_key], out.schema[lk.left_key].dataType) == right[key], "left").drop(key)
    return out


def resolve_dimension_keys(fact: DataFrame, dims: Iterable[tuple[DataFrame, str, str, str]],
                           lenient: bool = False) -> DataFrame:
    """Swap natural keys for surrogate keys.

    ``dims`` holds ``(dimension, fact_natural_key, dim_natural_key, surrogate_key)``. Unmatched
    facts stay, with a NULL key; the natural key columns are kept for the caller to drop.
    ``lenient`` is that of :func:`enrich`.
    """
    lookups = [Lookup(dim, fk, dk, {key: key}) for dim, fk, dk, key in dims]
    return enrich(fact, lookups, lenient)


def sequence_within_keys(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                         next_of: dict | None = None, position: str = "position", last: str = "is_last") -> DataFrame:
    """Number the rows of each key 1, 2, ... in ``order`` and fetch values of the next row of the
    same key (``next_of`` maps output names to source columns), like ``row_number()`` and
    ``lead()`` over ``partitionBy(keys)``, and flag each key's last row.

    A window partitioned by the key sends a whole key group to one task; a key holding a third
    of all rows would stall and spill there. Instead the rows are range-partitioned on
    ``(keys, order)`` and then by the other columns and the number of a copy -- so even a group of
    identical rows is split -- and checkpointed to reliable storage. Positions and next values are computed per
    (partition, key), which is bounded by the partition size, and corrected where a key
    crosses a partition boundary from one summary row per partition (a small broadcast table).
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    next_of = dict(next_of or {})
    cols = df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    ranged = _sorted_in_ranges(df, [*_asc(keys), *order])
    base = ranged.select(*cols, F.spark_partition_id().alias("_tf_part"),
                         F.monotonically_increasing_id().alias("_tf_mid"))

    # One summary row per partition: its first key (with that row's values) and its last key
    # (with the number of rows it has in the partition).
    key_struct = [F.col(k).alias(f"k{i}") for i, k in enumerate(keys)]
    groups = base.groupBy("_tf_part", *keys).agg(
        F.min("_tf_mid").alias("lo"), F.max("_tf_mid").alias("hi"), F.count(F.lit(1)).alias("n"),
        F.min_by(F.struct(*[F.col(src).alias(out) for out, src in next_of.items()], F.lit(1).alias("_")),
                 "_tf_mid").alias("fv"))
    summary = groups.groupBy("_tf_part").agg(
        F.min_by(F.struct(*key_struct, F.col("fv")), "lo").alias("first"),
        F.max_by(F.struct(*key_struct, F.col("n")), "hi").alias("last"))
    parts = sorted(summary.collect(), key=lambda r: r["_tf_part"])

    def key_of(s):
        return tuple(s[f"k{i}"] for i in range(len(keys)))

    fixes, carry, prev_last = [], 0, None
    for i, r in enumerate(parts):
        first_key, last_key = key_of(r["first"]), key_of(r["last"])
        offset = carry if prev_last is not None and prev_last == first_key else 0
        carry = (offset if first_key == last_key else 0) + r["last"]["n"]
        following = parts[i + 1] if i + 1 < len(parts) else None
        continues = following is not None and key_of(following["first"]) == last_key
        nxt = [following["first"]["fv"][out] if continues else None for out in next_of]
        if first_key == last_key:
            fixes.append((r["_tf_part"], *first_key, offset, continues, *nxt))
        else:
            fixes.append((r["_tf_part"], *first_key, offset, False, *[None] * len(next_of)))
            fixes.append((r["_tf_part"], *last_key, 0, continues, *nxt))
        prev_last = last_key
    fix_schema = T.StructType([
        T.StructField("_tf_fpart", T.IntegerType()),
        *[T.StructField(f"_tf_fk{i}", types[k]) for i, k in enumerate(keys)],
        T.StructField("_tf_off", T.LongType()), T.StructField("_tf_cont", T.BooleanType()),
        *[T.StructField(f"_tf_fn_{out}", types[src]) for out, src in next_of.items()],
    ])
    fix = spark.createDataFrame(fixes, fix_schema)

    w = Window.partitionBy("_tf_part", *keys).orderBy("_tf_mid")
    local = base.select(
        "*", F.row_number().over(w).alias("_tf_lpos"),
        F.count(F.lit(1)).over(Window.partitionBy("_tf_part", *keys)).alias("_tf_lcnt"),
        *[F.lead(src).over(w).alias(f"_tf_ln_{out}") for out, src in next_of.items()])
    cond = local["_tf_part"] == fix["_tf_fpart"]
    for i, k in enumerate(keys):
        cond = cond & local[k].eqNullSafe(fix[f"_tf_fk{i}"])
    joined = local.join(F.broadcast(fix), cond, "left")
    at_end = F.col("_tf_lpos") == F.col("_tf_lcnt")
    cont = F.coalesce(F.col("_tf_cont"), F.lit(False))
    return joined.select(
        *cols,
        (F.col("_tf_lpos") + F.coalesce(F.col("_tf_off"), F.lit(0))).alias(position),
        *[F.when(at_end, F.when(cont, F.col(f"_tf_fn_{out}"))).otherwise(F.col(f"_tf_ln_{out}")).alias(out)
          for out in next_of],
        (at_end & ~cont).alias(last),
    )
