"""Finding near names without comparing all pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.session import checkpoint_dir


def shortened(text: Column, max_edits: int) -> Column:
    """Every text that is left after deleting up to ``max_edits`` characters, each once."""
    def without_one(t: Column) -> Column:
        return F.when(F.length(t) > 0, F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(t), F.lit(1))),
            lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substr(t, i + 1)))).otherwise(F.array())

    level = found = F.array(text)
    for _ in range(max_edits):
        level = F.array_distinct(F.flatten(F.transform(level, without_one)))
        found = F.array_union(found, level)
    return found


def near_texts(df: DataFrame, group: str, text: str, max_edits: int = 2) -> DataFrame:
    """Pairs of different texts of one group that at most ``max_edits`` single-character insertions,
    deletions or replacements turn into each other: ``(group, text_a, text_b, edits)``, ``text_a`` first
    in code-point order. NULLs pair with nothing.

    Two such texts have a text in common that deleting up to ``max_edits`` characters of each leaves, so
    they meet in an equality join on it. Each text travels a fixed number of times, about half its length
    squared for two edits, and few but near texts meet. This holds in a group of any size, where
    a join on parts of the text would bring together all people of one first name.

    What travels is a hash and the text's number. Spark estimates sizes before it knows how many rows a text
    becomes, and would send all of them to every executor; so the join is told to sort both sides instead.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    names = df.where(F.col(group).isNotNull() & F.col(text).isNotNull()).select(group, text).distinct().select(
        F.monotonically_increasing_id().alias("id"), F.col(group).alias("of"), F.col(text).alias("text")).checkpoint(eager=True)
    # A fixed number of partitions: few bytes come in, but each text becomes some hundred rows.
    left = F.explode(shortened(F.col("text"), max_edits)).alias("left")
    keys = names.repartition(parts).select("id", "of", left).select("id", F.xxhash64("of", "left").alias("left"))
    a, b = keys.alias("a"), keys.alias("b").hint("merge")
    met = a.join(b, (F.col("a.left") == F.col("b.left")) & (F.col("a.id") < F.col("b.id"))).select(
        F.col("a.id").alias("one"), F.col("b.id").alias("two")).distinct()
    both = met.join(names.toDF("one", "of", "text_one"), "one").join(names.toDF("two", "of_two", "text_two"), "two")
    edits = F.levenshtein("text_a", "text_b", max_edits)  # -1 beyond that
    return both.where("of = of_two").select(
        F.col("of").alias(group), F.least("text_one", "text_two").alias("text_a"),
        F.greatest("text_one", "text_two").alias("text_b")).withColumn("edits", edits).where("edits >= 0")
