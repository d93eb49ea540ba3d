"""Making rows about people indistinguishable within groups."""

from __future__ import annotations

import secrets
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.operators.dimensional import assign_surrogate_key
from tierflow.session import checkpoint_dir


def hide_in_groups(df: DataFrame, attributes: Sequence[str], give_up: Sequence[str], person: str,
                   k: int) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that ``attributes`` cannot single out, and the rest.

    A row is hidden if at least ``k`` distinct values of ``person`` share its attributes (NULL equals
    NULL). The other rows lose the attributes of ``give_up`` one after another, each becoming NULL, and
    after every loss are compared again, among themselves only. Returns the hidden rows, with their
    attributes as they were when hidden, and the rows left over, which have lost all of ``give_up``.

    Rows without a ``person`` count for nobody, but can hide in a group of others. Every step stores its
    rows, and the next reads only those still left.
    """
    checkpoint_dir(df.sparkSession)
    hidden, left = [], df
    for lost in (None, *give_up):
        if lost is not None:
            left = left.withColumn(lost, F.lit(None).cast(df.schema[lost].dataType))
        groups = left.groupBy(*[F.col(a).alias(f"_tf_{a}") for a in attributes]).agg(
            F.count_distinct(person).alias("_tf_people"))
        same = reduce(and_, [F.col(a).eqNullSafe(F.col(f"_tf_{a}")) for a in attributes])
        sized = left.join(groups, same).select(*df.columns, (F.col("_tf_people") >= k).alias("_tf_hidden")).checkpoint(eager=True)
        hidden.append(sized.where("_tf_hidden").drop("_tf_hidden"))
        left = sized.where("NOT _tf_hidden").drop("_tf_hidden")
    return reduce(DataFrame.unionByName, hidden), left


def assign_alias(df: DataFrame, name: str, key: str) -> DataFrame:
    """Number the rows 1..N in an order that cannot be told from their data.

    They are sorted by a hash of the unique ``key`` and of a secret that is drawn for this call and kept
    nowhere. So a task repeated after a lost executor gives the same numbers, and a later call others.
    """
    secret = F.lit(secrets.token_hex(32))
    shuffled = df.withColumn("_tf_order", F.sha2(F.concat_ws(":", secret, F.col(key).cast("string")), 256))
    return assign_surrogate_key(shuffled, name, ["_tf_order"]).drop("_tf_order")
