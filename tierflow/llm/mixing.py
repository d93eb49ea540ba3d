"""Mixing documents of several sources to target weights, by weighted sampling without replacement.

Sources share a word budget by weight. A source whose target is larger than itself is repeated in
whole epochs first; the rest of its target is a sample. For the sample, every document draws an
exponential key divided by its quality weight (the method of Efraimidis and Spirakis), and the
documents with the smallest keys are taken until their sizes add up to the rest. Only the first words of
the last one are taken, so a source meets its target whatever its documents' lengths.

The running sum over a source's keys is never one task's work: rows are sorted by source and key in
ranges, each range's sizes are added up, and a running sum inside the range starts from there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierflow.llm.common import WORD, text_of
from tierflow.session import checkpoint_dir
from tierflow.sources.intermediate import store


def text_quality(text: Column) -> Column:
    """A quality weight from 0.1 to 1: one minus the share of words that start with no letter."""
    odd = F.regexp_count(text, F.lit(r"(?<![^\x20\x09-\x0D])[^\p{L}\x20\x09-\x0D]"))
    return F.greatest(F.lit(0.1), 1 - odd / F.greatest(F.regexp_count(text, F.lit(WORD)), F.lit(1)))


def source_targets(sizes: DataFrame, weights: Sequence[float], max_epochs: float) -> DataFrame:
    """Share the sum of ``source_size`` among sources by weight, none above ``max_epochs`` times its size.

    ``sizes`` has one row per source (``source``, ``source_size``); the k-th source by code point
    (NULL last) has the k-th weight, repeating. A source that reaches its cap leaves its excess to
    the others. Sources reach their caps in order of cap divided by weight, so one sorted pass
    finds the common level that the others share.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())  # one row per source
    position = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    ranked = sizes.withColumn("weight", F.element_at(F.lit([float(w) for w in weights]), position.cast("int")))
    cap = F.col("source_size") * float(max_epochs)
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy())
    # The level if exactly the sources before this one were capped.
    level = (total - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    found = ranked.withColumn("cap", cap).withColumn("level", level)
    # The first source that stays below its cap has the level that holds for all later ones.
    free = F.col("cap") > F.col("level") * F.col("weight")
    common = F.min_by("level", F.when(free, F.struct(F.col("cap") / F.col("weight"), "source"))).over(Window.partitionBy())
    return found.select("source", "source_size",
                        F.least(F.col("cap"), F.coalesce(common * F.col("weight"), F.col("cap"))).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", quality: Column | None = None, max_epochs: int = 3,
                seed: int = 17, draw_by: Sequence[str] | None = None) -> DataFrame:
    """Decide how often each document enters a mix in which sources have target weights.

    Returns one row per input row: the id, ``source``, ``size`` (words), ``source_size``, ``target``
    (words, of the document's source), ``copies`` (whole ones), ``part`` (how many of its first words enter once
    more) and ``taken`` (words with repeats). ``quality`` is a positive weight per row, by default
    :func:`text_quality`.

    A NULL text has size 0; a NULL source is a source of its own, the last one. Documents without
    words are taken as often as their source has whole epochs. Random keys come from the columns
    ``draw_by``, by default the id: rows that agree in them share their random number, and reruns
    draw the same ones. Other columns are ignored, whatever their names. An empty table gives no rows.
    """
    checkpoint_dir(docs.sparkSession)
    text = text_of(text_col)
    weight = F.greatest(F.coalesce((text_quality(text) if quality is None else quality).cast("double"), F.lit(0.0)),
                        F.lit(1e-6))
    uniform = (F.pmod(F.xxhash64(*(draw_by or [id_col]), F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    rows = store(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"), (-F.log(uniform) / weight).alias("key"),
        F.monotonically_increasing_id().alias("row")), "mix-sizes")
    ranged = rows.orderBy(F.col("source").asc_nulls_last(), "key", "size", "row").checkpoint(eager=True).select(
        "id", "source", "size", F.spark_partition_id().alias("range"), F.monotonically_increasing_id().alias("at"))

    # One row per source and range, with the words in the source's ranges before.
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = store(ranged.groupBy("source", "range").agg(F.sum("size").alias("words")), "mix-ranges")
    targets = store(source_targets(sums.groupBy("source").agg(F.sum("words").alias("source_size")), weights, max_epochs),
                    "mix-targets")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    starts = sums.select("source", "range", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before")).join(
        targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).select(
        "of", F.col("range").alias("in_range"), "before", "source_size", "target", epochs.cast("int").alias("copies"))

    inside = Window.partitionBy("range", "source").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    summed = ranged.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    rest = F.round(F.col("target") - F.col("copies") * F.col("source_size")).cast("long")
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("before") - F.col("inside")))
    placed = summed.join(starts, (F.col("range") == F.col("in_range")) & F.col("source").eqNullSafe(F.col("of")))
    whole = (part == F.col("size")) & (F.col("size") > 0)
    return placed.withColumns({"copies": F.col("copies") + whole.cast("int"), "part": F.when(whole, 0).otherwise(part)}).select(
        F.col("id").alias(id_col), "source", "size", "source_size", "target", "copies", F.col("part").cast("long").alias("part"),
        (F.col("size") * F.col("copies") + F.col("part")).cast("long").alias("taken"))
