"""Contiguous shards of equal size, cut from one running sum of bytes over all documents.

Documents are sorted by id in ranges. Each range's total is one small row; added up they tell where each
range starts in the whole, and a running sum inside the range does the rest. No task sees more than its
own range, and a shard is a contiguous stretch of ids.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.llm.common import map_batches, text_of
from tierflow.session import checkpoint_dir
from tierflow.sources.intermediate import store

# Counted for each document beside its text, for the id and the length that a file stores with it.
ROW_BYTES = 16


def shard_documents(docs: DataFrame, shards: int = 40, id_col: str = "doc_id", text_col: str = "text",
                    keep: Sequence[str] = ()) -> DataFrame:
    """Deal documents to ``shards`` shards of nearly equal bytes, contiguous by id.

    Returns one row per input row: the id, the columns named in ``keep`` (such as the text, to write the
    shards out), ``size`` (UTF-8 bytes and :data:`ROW_BYTES`), ``text_crc32``, ``shard`` from 0 and ``slot``, the
    row's place in its shard from 0 without gaps. A document belongs to the shard in which its middle
    byte falls, so a shard misses the common size by less than one document at each end; one
    longer than that size may leave a neighbour empty.

    A NULL text counts as empty. Rows without an id come first; equal ids are ordered by text, and
    repeated rows are dealt like others. Other columns, and kept ones
    named like a result, are left out. An empty table gives no rows.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    text = text_of(text_col)
    kept = [c for c in keep if c not in (id_col, "size", "text_crc32", "shard", "slot")]
    # Stored first: the last sort key must not change when a task is repeated, even among equal rows.
    rows = store(docs.select(
        F.struct(id_col, *kept).alias("row"), (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("crc"), F.monotonically_increasing_id().alias("place")), "shard-sizes")
    sorted_rows = rows.orderBy(F.col(f"row.{id_col}").asc_nulls_first(), "crc", "place").drop("place").checkpoint(eager=True)
    totals = sorted(tuple(r) for r in sorted_rows.groupBy(F.spark_partition_id()).agg(
        F.sum("size"), F.count(F.lit(1))).collect())  # one row per range
    starts, total, count = {}, 0, 0
    for part, size, n in totals:
        starts[part] = total, count
        total, count = total + size, count + n

    def place_rows(batches):
        before, index = starts.get(TaskContext.get().partitionId(), (0, 0))
        for b in batches:
            size = np.array(b["size"], np.int64)
            ends = before + np.cumsum(size)
            shard = ((ends - size / 2) * shards // total).astype(np.int64)
            yield {"row": b["row"], "size": size, "text_crc32": b["crc"], "shard": np.minimum(shard, shards - 1),
                   "number": index + np.arange(len(size))}
            before, index = int(ends[-1]), index + len(size)

    row_type = rows.schema["row"].dataType.simpleString()
    placed = map_batches(sorted_rows, f"row {row_type}, size long, text_crc32 long, shard int, number long", place_rows)
    first = {r["shard"]: r["first"] for r in placed.groupBy("shard").agg(F.min("number").alias("first")).collect()}
    starts_at = F.element_at(F.lit([first.get(k, 0) for k in range(shards)]), F.col("shard") + 1)
    return placed.select("row.*", "size", "text_crc32", "shard", (F.col("number") - starts_at).alias("slot"))
