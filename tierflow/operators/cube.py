"""Totals for every combination of attributes, with distinct counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.sources.intermediate import store


def _levels(attributes: Sequence[str]) -> list[tuple[str, ...]]:
    return [subset for size in range(len(attributes) + 1) for subset in combinations(attributes, size)]


def _cells_at(level: int) -> Column:
    """The different cells of one level among ``met``, a list of each finest cell's numbers by level."""
    cells = F.array_distinct(F.transform("met", lambda by_level: by_level[level]))
    return F.transform(cells, lambda cell: F.struct(F.lit(level).alias("level"), cell.alias("cell")))


def cube_totals(rows: DataFrame, attributes: Sequence[str], sums: Mapping[str, str], distinct: Mapping[str, str],
                lines: str = "lines") -> DataFrame:
    """Totals of ``rows`` for each subset of ``attributes``, from the grand total to the finest cells.

    ``sums`` and ``distinct`` map result columns to the columns that they add up (NULLs ignored) or whose
    non-NULL values they count once; ``lines`` counts rows. ``level`` names the subset, joined by ``+``.
    NULL is a value of its own; attributes outside the subset are NULL.

    Spark's CUBE copies every row once per level and distinct count. Here only the few finest cells are
    copied and numbered. For a distinct count, each value (such as an order) gathers the numbers of the finest
    cells that it touches, the only time that rows are shuffled for it; it then counts once in each cell of
    every level. The rows and the cells are stored, so that Spark knows how small the cells are.
    """
    def same(a: str, b: str, columns: Sequence[str]) -> Column:
        return reduce(Column.__and__, [F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}")) for c in columns])

    levels = [subset for size in range(len(attributes) + 1) for subset in combinations(attributes, size)]
    held = store(rows.select(*dict.fromkeys([*attributes, *distinct.values(), *sums.values()])), "cube-rows")
    finest = store(held.groupBy(*attributes).agg(
        *[F.sum(c).cast("long").alias(out) for out, c in sums.items()], F.count(F.lit(1)).alias(lines)).withColumn(
        "finest", F.monotonically_increasing_id()), "finest-cells")
    at_level = F.explode(F.array(*[F.struct(
        F.lit(k).alias("level"), *[(F.col(a) if a in subset else F.lit(None).cast(rows.schema[a].dataType)).alias(a)
                                   for a in attributes]) for k, subset in enumerate(levels)])).alias("at")
    spread = finest.select("finest", *sums, lines, at_level).select(
        "finest", "at.*", *sums, lines)
    # A cell of a level has the number of its first finest cell.
    cells = spread.groupBy("level", *attributes).agg(
        F.min("finest").alias("cell"), *[F.sum(m).alias(m) for m in (*sums, lines)]).checkpoint(eager=True)
    out = cells

    if distinct:
        numbered = store(spread.alias("s").join(cells.alias("c"), same("s", "c", ["level", *attributes])).groupBy("finest").agg(
            F.sort_array(F.collect_list(F.struct("s.level", "c.cell"))).getField("cell").alias("cells")), "cells-by-level")
    for name, column in distinct.items():
        placed = held.where(F.col(column).isNotNull()).alias("t").join(finest.alias("p"), same("t", "p", attributes))
        touched = placed.groupBy(F.col(f"t.{column}").alias("value")).agg(F.collect_set("p.finest").alias("touched"))
        met = touched.select("value", F.explode("touched").alias("finest")).join(numbered, "finest").groupBy("value").agg(
            F.collect_list("cells").alias("met"))
        each = F.concat(*[_cells_at(k) for k in range(len(levels))])
        counts = met.select(F.inline(each)).groupBy("level", "cell").agg(F.count(F.lit(1)).alias(name))
        out = out.join(counts, ["level", "cell"], "left")
    names = F.lit(["+".join(subset) for subset in levels])
    return out.select(names[F.col("level")].alias("level"), *attributes, *sums,
                      *[F.coalesce(name, F.lit(0)).alias(name) for name in distinct], lines)
