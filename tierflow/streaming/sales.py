"""Streaming loads of order lines and extract files.

All jobs take a streaming DataFrame and folders for the sink and the checkpoint, start the
query and return the :class:`~pyspark.sql.streaming.StreamingQuery`. Restarting a job with
the same checkpoint folder resumes where it stopped, losing and repeating nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tierflow.plans.gold import fact_sales as build_fact_sales
from tierflow.plans.schemas import KIND_BY_NAME, SILVER_COLUMNS
from tierflow.plans.silver import silver_sales
from tierflow.sources import extracts
from tierflow.sources.storage import is_folder
from tierflow.sources.tables import table_path


def table_stream(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of one raw table as they appear; ``<tables_dir>/<name>.parquet``
    is one file or a folder of part files."""
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    if is_folder(spark, path):
        return folder_stream(spark, path, schema, max_files_per_trigger)
    reader = spark.readStream.schema(schema).option("pathGlobFilter", f"{name}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(tables_dir)


def folder_stream(spark: SparkSession, folder: str, schema: T.StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files landing in ``folder``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


@contextmanager
def state_in_rocksdb(spark: SparkSession):
    """Streams started here keep their state in RocksDB; a query keeps the settings it was started with."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


@dataclass(frozen=True)
class Trigger:
    """How often to run: ``available_now`` processes what has arrived and stops; otherwise
    a micro-batch every ``interval``."""

    available_now: bool = True
    interval: str = "1 minute"

    def apply(self, writer):
        return writer.trigger(availableNow=True) if self.available_now else writer.trigger(processingTime=self.interval)


def _append_files(df: DataFrame, sink: str, checkpoint: str, trigger: Trigger, name: str) -> StreamingQuery:
    writer = (df.writeStream.format("parquet").outputMode("append").option("path", sink)
              .option("checkpointLocation", checkpoint).queryName(name))
    return trigger.apply(writer).start()


def _write_batch_version(batch: DataFrame, batch_id: int, sink: str, publish: Callable[[str], None] | None) -> None:
    # One folder per micro-batch id: a batch replayed after a restart overwrites its own folder.
    path = f"{sink}/batch={batch_id:012d}"
    batch.write.mode("overwrite").parquet(path)
    if publish:
        publish(path)


def latest_version(spark: SparkSession, sink: str) -> DataFrame:
    """The newest complete version written by a ``complete``-mode aggregation job."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(sink)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = [s.getPath().getName() for s in fs.listStatus(path)
            if s.getPath().getName().startswith("batch=")
            and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{sink}/{s.getPath().getName()}/_SUCCESS"))]
    return spark.read.parquet(f"{sink}/{max(done)}")


def stream_silver_sales(sales: DataFrame, sink: str, checkpoint: str, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Cleanse each arriving order line by the silver rules and append it to the silver sales files.

    Nothing is dropped, deduplicated or held back; the query is stateless.
    """
    return _append_files(silver_sales(sales), sink, checkpoint, trigger, "silver_sales")


def stream_fact_sales(sales: DataFrame, dim_products: DataFrame, dim_customers: DataFrame, sink: str,
                      checkpoint: str, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Cleanse arriving order lines and resolve their surrogate keys against stored dimensions.

    A stream-static left join: the dimensions are read from storage and held fixed; every line
    goes out, with a NULL key where its natural key has no dimension row.
    """
    fact = build_fact_sales(silver_sales(sales), dim_products, dim_customers)
    return _append_files(fact, sink, checkpoint, trigger, "fact_sales")


def stream_dedup_resent_sales(sales: DataFrame, sink: str, checkpoint: str,
                              trigger: Trigger = Trigger()) -> StreamingQuery:
    """Append raw order lines to the bronze files, dropping any line identical in every column
    (NULL equal to NULL) to one already passed, however late the copy arrives.

    Because a copy may arrive at any time, the state keeps every distinct line. It lies in RocksDB,
    on the executors' disks, rather than in memory.
    """
    with state_in_rocksdb(sales.sparkSession):
        return _append_files(sales.dropDuplicates(), sink, checkpoint, trigger, "dedup_resent_sales")


def daily_totals(silver_lines: DataFrame) -> DataFrame:
    """Lines, revenue and quantity per order date of cleansed order lines (NULL dates left out)."""
    return silver_lines.where(F.col("sls_order_dt").isNotNull()).groupBy(
        F.col("sls_order_dt").alias("order_date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("sls_sales").cast("long").alias("total_sales"),
        F.sum("sls_quantity").cast("long").alias("total_quantity"),
    )


def stream_daily_sales_totals(sales: DataFrame, sink: str, checkpoint: str, trigger: Trigger = Trigger(),
                              publish: Callable[[str], None] | None = None) -> StreamingQuery:
    """Maintain revenue, quantity and line totals per order date as lines stream in.

    Late lines update their day: there is no watermark, and the state holds one row per
    calendar day seen, which stays small. Each micro-batch writes the full, updated table as
    a new version (see :func:`latest_version`) and hands its folder to ``publish``, which can
    point a catalog table at it.
    """
    totals = daily_totals(silver_sales(sales))
    writer = (totals.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .queryName("daily_sales_totals").foreachBatch(lambda df, i: _write_batch_version(df, i, sink, publish)))
    return trigger.apply(writer).start()


def file_audit(classified: DataFrame) -> DataFrame:
    """Per extract file: kind, arrival, lines, data lines and rejected lines."""
    return classified.groupBy("file_name", "kind").agg(
        F.max("loaded_at").alias("loaded_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if("is_data").alias("data_lines"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected_lines"),
    ).select("file_name", "kind", "loaded_at", "lines", "data_lines", "rejected_lines")


def stream_extract_file_audit(lines: DataFrame, sink: str, checkpoint: str, trigger: Trigger = Trigger(),
                              publish: Callable[[str], None] | None = None) -> StreamingQuery:
    """Keep a running audit of extract files as their lines arrive.

    The state holds one row per file; each micro-batch writes the full audit as a new version
    and hands its folder to ``publish``.
    """
    audit = file_audit(extracts.classify_lines(lines))
    writer = (audit.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .queryName("extract_file_audit").foreachBatch(lambda df, i: _write_batch_version(df, i, sink, publish)))
    return trigger.apply(writer).start()


SALES_KIND = KIND_BY_NAME["sales_details"]


def _ingest_batch(batch: DataFrame, batch_id: int, sink: str, rows_dir: str, rejects_dir: str,
                  publish: Callable[[int, str, str], None] | None) -> None:
    """Parse one micro-batch of sales extract lines, skipping files an earlier batch processed."""
    spark = batch.sparkSession
    files_dir = f"{sink}/files"
    tag = f"batch={batch_id:012d}"
    lines = batch.dropDuplicates(["file_name", "line_no"])
    try:
        seen = spark.read.parquet(files_dir).where(F.col("batch") < batch_id).select("file_name").distinct()
        lines = lines.join(seen, "file_name", "left_anti")
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
            raise
    classified = extracts.classify_lines(lines, [SALES_KIND]).persist()
    try:
        extracts.typed_rows(classified, SALES_KIND).write.mode("overwrite").parquet(f"{rows_dir}/{tag}")
        extracts.rejected_lines(classified).write.mode("overwrite").parquet(f"{rejects_dir}/{tag}")
        if publish:
            publish(batch_id, f"{rows_dir}/{tag}", f"{rejects_dir}/{tag}")
        classified.select("file_name").distinct().write.mode("overwrite").parquet(f"{files_dir}/{tag}")
    finally:
        classified.unpersist()


def stream_ingest_sales_files(lines: DataFrame, sink: str, checkpoint: str, trigger: Trigger = Trigger(),
                              rows_dir: str | None = None, rejects_dir: str | None = None,
                              publish: Callable[[int, str, str], None] | None = None) -> StreamingQuery:
    """Ingest newly arriving sales extract files: typed rows to ``<sink>/rows``, rejected lines
    with reasons to ``<sink>/rejects``, processed file names to ``<sink>/files``.

    A file is processed once however often it is offered: each micro-batch skips files that an
    earlier batch recorded. Outputs are written per batch id, so a batch replayed after a
    restart replaces its own output. ``rows_dir`` and ``rejects_dir`` name other folders for the
    rows and rejects; ``publish`` gets each batch's number and its two folders.
    """
    sales_lines = lines.where(extracts.kind_of("file_name") == SALES_KIND.kind)
    writer = (sales_lines.writeStream.option("checkpointLocation", checkpoint).queryName("ingest_sales_files")
              .foreachBatch(lambda df, i: _ingest_batch(
                      df, i, sink, rows_dir or f"{sink}/rows", rejects_dir or f"{sink}/rejects", publish)))
    return trigger.apply(writer).start()


def read_batches(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """All per-batch output folders of ``folder`` as one table (empty if none was written)."""
    try:
        return spark.read.schema(T.StructType([*schema.fields, T.StructField("batch", T.LongType())])).parquet(
            folder).drop("batch")
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], schema)


SILVER_SALES_COLUMNS = SILVER_COLUMNS["crm_sales_details"]
