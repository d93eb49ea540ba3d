"""Groups of linked rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.session import checkpoint_dir


def linked_groups(links: DataFrame, a: str, b: str) -> DataFrame:
    """The smallest node that each node of undirected links reaches, over chains of any length:
    ``(node, group)``, one row per node that has a link.

    Each round lets every node join its smallest neighbour, and that one's choice in turn, and then draws
    the links between what is left. Only nodes smaller than all their neighbours stay, so few rounds are
    needed even for long chains. Every round is stored.
    """
    checkpoint_dir(links.sparkSession)
    left = links.select(F.col(a).alias("node"), F.col(b).alias("other"))
    groups = None
    while True:
        # Both directions come from one row, as a union would hold and run the plan of the links twice.
        left = left.where("node != other").select(F.inline(F.array(
            F.struct("node", "other"), F.struct(F.col("other").alias("node"), F.col("node").alias("other"))))).distinct().checkpoint(eager=True)
        if groups is not None and left.isEmpty():
            return groups
        chosen = left.groupBy("node").agg(F.min("other").alias("next")).select("node", F.least("node", "next").alias("next"))
        after = chosen.select(F.col("node").alias("next"), F.col("next").alias("last"))
        joined = chosen.join(after, "next").select("node", F.col("last").alias("group")).checkpoint(eager=True)
        ends = joined.select(F.col("node").alias("end"), F.col("group").alias("moved"))
        groups = joined if groups is None else groups.join(ends, F.col("group") == F.col("end"), "left").select(
            "node", F.coalesce("moved", "group").alias("group")).checkpoint(eager=True)
        left = left.join(joined, "node").select(F.col("group").alias("node"), "other").join(
            ends, F.col("other") == F.col("end")).select("node", F.col("moved").alias("other"))
