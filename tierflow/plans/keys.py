"""Surrogate keys that survive reloads: a stored register of every key ever given."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.operators.dimensional import assign_surrogate_key, enrich, Lookup
from tierflow.sources.releases import Release, current_release
from tierflow.sources.storage import Warehouse

LAYER, REGISTER, POINTER = "gold", "dimension_keys", "key_release"
REGISTER_SCHEMA = "dimension string, natural_key string, surrogate_key bigint, load_no int"


def key_register(wh: Warehouse) -> DataFrame:
    """All keys given so far: ``(dimension, natural_key, surrogate_key, load_no)``."""
    if not current_release(wh, LAYER, POINTER):
        return wh.spark.createDataFrame([], REGISTER_SCHEMA)
    return wh.read(LAYER, REGISTER)


def register_members(wh: Warehouse, members: Mapping[str, DataFrame]) -> int:
    """Give a key to every member that has none yet; returns the number of this load.

    ``members`` maps a dimension's name to a table with one column, the natural key; repeated and NULL
    keys count for nothing. New members get the numbers after the largest one given, in ascending order
    of the natural key. Only they are sorted and written; keys given earlier are never touched, and the
    keys of one load appear all at once or, if it fails, not at all.
    """
    known, release = key_register(wh), Release(wh, LAYER, POINTER)
    top = {r["dimension"]: r["top"] for r in
           known.groupBy("dimension").agg(F.max("surrogate_key").alias("top")).collect()}
    given = wh.spark.createDataFrame([], REGISTER_SCHEMA)
    for dimension, rows in members.items():
        natural = F.col(rows.columns[0])
        named = rows.where(natural.isNotNull()).distinct().select(
            natural.alias("member"), natural.cast("string").alias("natural_key"))
        new = named.join(known.where(F.col("dimension") == dimension), "natural_key", "left_anti")
        numbered = assign_surrogate_key(new, "position", ["member"])
        given = given.unionByName(numbered.select(
            F.lit(dimension).alias("dimension"), "natural_key",
            (F.col("position") + top.get(dimension, 0)).alias("surrogate_key"),
            F.lit(release.number).cast("int").alias("load_no")))
    release.write(REGISTER, given, add=True)
    release.publish()
    return release.number


def with_stable_key(rows: DataFrame, register: DataFrame, dimension: str, natural_key: str, name: str) -> DataFrame:
    """Add a dimension's registered key to its rows, or to facts that name its natural key; NULL if
    there is none."""
    mine = register.where(F.col("dimension") == dimension)
    keyed = rows.withColumn("_tf_natural", F.col(natural_key).cast("string"))
    return enrich(keyed, [Lookup(mine, "_tf_natural", "natural_key", {"surrogate_key": name})]).drop("_tf_natural")
