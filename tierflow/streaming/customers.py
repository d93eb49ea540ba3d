"""The silver customer table kept up to date from a stream of CRM records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierflow.operators.cleanse import drop_null_keys
from tierflow.plans.silver import CUSTOMER_TIEBREAK, customer_values
from tierflow.sources.storage import Warehouse, publish_view
from tierflow.streaming.sales import Trigger, state_in_rocksdb

_NO_DATE = (1 << 31) - 1


def winning_records(customers: DataFrame) -> DataFrame:
    """The record that each customer id keeps, cleansed, as an aggregate that can run on a stream.

    It picks what :func:`tierflow.plans.silver.silver_customers` picks: the latest creation date (a
    missing one loses), then the first in ascending order of the raw tie-break columns. As the smallest
    of ordered structs, the winner needs one record of state per customer and no order of arrival.
    """
    age = F.coalesce(-F.unix_date("cst_create_date"), F.lit(_NO_DATE)).alias("age")
    best = drop_null_keys(customers, ["cst_id"]).groupBy("cst_id").agg(
        F.min(F.struct(age, *CUSTOMER_TIEBREAK, "cst_create_date")).alias("best"))
    return best.select("cst_id", "best.*").select("cst_id", *customer_values(), "cst_create_date")


class UpsertedTable:
    """A stored table whose rows are replaced by key, one micro-batch at a time.

    A batch only writes the rows that it changes, as a partition of ``<table>_changes``; the table itself
    is a view that shows each key's row from the latest batch. Every ``fold_every`` batches the
    whole table is written as one partition and the view starts from there, so neither writing nor
    reading grows with the number of batches. Writing a batch again replaces what it wrote before.
    """

    def __init__(self, wh: Warehouse, layer: str, table: str, key: str, rows: DataFrame, fold_every: int = 20):
        self.wh, self.layer, self.table, self.key, self.fold_every = wh, layer, table, key, fold_every
        self.schema, self.changes = rows.schema, f"{table}_changes"
        self.folder = wh.stream_folder(layer, self.changes, rows.schema, by_batch=True)
        if not wh.exists(layer, table):
            self._show_from(0)

    def _latest(self, changes: str) -> str:
        columns = ", ".join(f"`{c}`" for c in self.schema.names)
        return (f"SELECT latest.* FROM (SELECT max_by(struct({columns}), batch) AS latest FROM {changes} "
                f"GROUP BY `{self.key}`)")

    def _show_from(self, first_batch: int) -> None:
        changes = self.wh.table_name(self.layer, self.changes)
        publish_view(self.wh.spark, self.wh.table_name(self.layer, self.table),
                     self._latest(f"(SELECT * FROM {changes} WHERE batch >= {first_batch})"))

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Insert or replace the rows of one micro-batch, at most one per key."""
        wh, path = self.wh, f"{self.folder}/changed={batch_id:012d}"
        rows.write.mode("overwrite").parquet(path)
        folds = batch_id > 0 and batch_id % self.fold_every == 0
        if folds:
            earlier = wh.read(self.layer, self.changes).where(
                (F.col("batch") >= batch_id - self.fold_every) & (F.col("batch") < batch_id))
            changed = wh.spark.read.schema(self.schema).parquet(path).withColumn("batch", F.lit(batch_id).cast("long"))
            path = f"{self.folder}/whole={batch_id:012d}"
            wh.spark.sql(self._latest("{changes}"), changes=earlier.unionByName(changed)).write.mode(
                "overwrite").parquet(path)
        wh.add_batch(self.layer, self.changes, batch_id, path)
        if folds:  # until now the view finds the same rows, as the latest batch wins
            self._show_from(batch_id)


def stream_silver_customers(customers: DataFrame, table: UpsertedTable, checkpoint: str,
                            trigger: Trigger = Trigger()) -> StreamingQuery:
    """Keep one current, cleansed record per customer id while CRM records arrive in any order.

    A newer record replaces the stored one, an older one never does, however late it comes. The state
    holds the winning raw record of each customer, in RocksDB on the executors' disks. ``table`` takes the
    rows of each micro-batch and lets a batch be repeated after a restart.
    """
    writer = (winning_records(customers).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .queryName("silver_customers").foreachBatch(table.write_batch))
    with state_in_rocksdb(customers.sparkSession):
        return trigger.apply(writer).start()
