"""Dense surrogate keys: 1..N in the requested order, whatever the partitioning."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from tierflow.operators.dimensional import assign_surrogate_key


def _expected(df, order):
    w = Window.orderBy(*[F.col(c).asc_nulls_first() for c in order])
    return df.withColumn("k", F.row_number().over(w))


def test_keys_are_dense_and_follow_order_with_nulls_and_copies(spark):
    rows = [(i % 7 if i % 11 else None, f"n{i % 5}", dt.date(2020, 1, 1 + i % 28)) for i in range(500)]
    rows += [(3, "n3", dt.date(2020, 1, 4))] * 200  # many exact copies of one row
    df = spark.createDataFrame(rows, "a int, b string, c date").repartition(13)
    order = ["a", "b", "c"]
    keyed = assign_surrogate_key(df, "k", order)
    got = sorted((r.k, r.a, r.b, r.c) for r in keyed.collect())
    assert [g[0] for g in got] == list(range(1, len(rows) + 1))
    want = sorted((r.k, r.a, r.b, r.c) for r in _expected(df, order).collect())
    assert got == want


def test_keys_do_not_depend_on_input_partitioning(spark):
    df = spark.range(0, 3000).select((F.col("id") * 7919 % 3001).alias("x"), (F.col("id") % 3).alias("y"))
    a = {(r.x, r.y): r.k for r in assign_surrogate_key(df.repartition(1), "k", ["x", "y"]).collect()}
    b = {(r.x, r.y): r.k for r in assign_surrogate_key(df.repartition(17), "k", ["x", "y"]).collect()}
    assert a == b


def test_empty_input(spark):
    df = spark.createDataFrame([], "a int")
    assert assign_surrogate_key(df, "k", ["a"]).count() == 0


def test_plan_has_no_single_partition_exchange(spark):
    df = spark.range(0, 1000).select((F.col("id") % 97).alias("x"))
    keyed = assign_surrogate_key(df, "k", ["x"])
    plan = keyed._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan


def test_sequence_within_keys_matches_window_with_a_hot_key(spark):
    import random
    from collections import Counter

    from tierflow.operators.dimensional import sequence_within_keys

    rng = random.Random(7)
    # Made-up rows: one key holds over half of them, some keys and order values are NULL.
    rows = [(rng.choice(["a", "b", None, "hot", "hot", "hot", "hot"]),
             rng.randint(0, 50) if rng.random() > 0.1 else None, rng.randint(0, 3)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "k string, d int, t int").repartition(5)
    order = [F.col("d").asc_nulls_first(), F.col("t").desc_nulls_last()]
    got = sequence_within_keys(df, ["k"], order, {"nd": "d"}, "pos", "last")
    w = Window.partitionBy("k").orderBy(*order)
    want = df.select("*", F.row_number().over(w).alias("pos"), F.lead("d").over(w).alias("nd"),
                     F.lead(F.lit(1)).over(w).isNull().alias("last"))
    cols = ["k", "d", "t", "pos", "nd", "last"]
    assert Counter(tuple(r) for r in got.select(*cols).collect()) == Counter(
        tuple(r) for r in want.select(*cols).collect())
