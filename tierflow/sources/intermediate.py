"""Intermediate tables on the shared checkpoint storage."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from tierflow.session import new_run_dir

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def store(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared checkpoint storage and read it back.

    Cuts the lineage: a lost executor costs a re-read of this table, not a new run of its plan.
    Nothing needs the plan's shuffle files after that, so Spark frees them at once.
    """
    spark, path = df.sparkSession, new_run_dir(df.sparkSession, label)
    before = spark.conf.get(_FREE_SHUFFLES)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
    stored = spark.read.schema(df.schema).parquet(path)
    _folders[stored] = path
    return stored


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``store`` returned in this run and that no later step reads."""
    for table in tables:
        context = table.sparkSession.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
