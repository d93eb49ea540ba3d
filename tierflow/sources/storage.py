"""The warehouse's storage: catalog databases per layer, tables on Parquet, and the load audit.

Tables are replaced safely: each load writes a new version folder and only then points the
catalog table at it, so a failed load leaves the previous version readable. Row counts are
taken with an :class:`~pyspark.sql.Observation` during the write itself, not by a second scan.
"""

from __future__ import annotations

import datetime as dt
import threading
import time
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"

AUDIT_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("layer", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("seconds", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("finished_at", T.TimestampNTZType()),
])


def conform_schema(df: DataFrame, schema: T.StructType, text_limit: int | None = None) -> DataFrame:
    """Fit rows to a declared table: the declared columns, in order, cast to the declared types.

    With ``text_limit``, a text of more characters stops the job, naming its column."""
    def fitted(f: T.StructField) -> Column:
        value = F.col(f.name).cast(f.dataType)
        if text_limit is None or not isinstance(f.dataType, T.StringType):
            return value.alias(f.name)
        error = F.raise_error(F.lit(f"{f.name} holds a text of more than {text_limit} characters"))
        return F.when(F.length(value) > text_limit, error).otherwise(value).alias(f.name)

    return df.select(*[fitted(f) for f in schema.fields])


def stamp_load_time(df: DataFrame, at: dt.datetime, col: str = "dwh_create_date") -> DataFrame:
    """Add the load-time audit column, one value for the whole run."""
    return df.withColumn(col, F.lit(at).cast("timestamp_ntz"))


def scan_table(spark: SparkSession, name: str, cols: dict | list | None = None) -> DataFrame:
    """Read a catalog table, optionally only some columns, optionally renamed (``{old: new}``)."""
    df = spark.table(name)
    if cols is None:
        return df
    if isinstance(cols, dict):
        return df.select(*[F.col(a).alias(b) for a, b in cols.items()])
    return df.select(*cols)


def publish_view(spark: SparkSession, name: str, query: DataFrame | str) -> None:
    """Name a query so that other queries can read it: a temporary view for a DataFrame, a
    catalog view for SQL text."""
    if isinstance(query, DataFrame):
        query.createOrReplaceTempView(name)
    else:
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")


def _q(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


@dataclass
class Warehouse:
    """A warehouse rooted at a shared folder, with one catalog database per layer.

    ``as_of`` is the run's reporting date (for rules such as "no birth date in the future")
    and ``load_time`` the single timestamp stamped on every silver row of a run.
    ``prefix`` is put before each database name, to keep several warehouses in one catalog.
    """

    spark: SparkSession
    root: str
    as_of: dt.date = field(default_factory=dt.date.today)
    prefix: str = ""
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex[:12])
    load_time: dt.datetime = field(default_factory=lambda: dt.datetime.now().replace(microsecond=0))

    def __post_init__(self):
        self.root = self.root.rstrip("/")
        self._databases: set[str] = set()
        # Independent table loads may run as concurrent Spark jobs; catalog changes and audit
        # appends are serialised, the table writes themselves are not.
        self._catalog_lock = threading.RLock()

    # -- naming -------------------------------------------------------------------------
    def database(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def table_name(self, layer: str, table: str) -> str:
        return f"{self.database(layer)}.{table}"

    def ensure_database(self, layer: str) -> str:
        db = self.database(layer)
        with self._catalog_lock:
            if db not in self._databases:
                self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{self.root}/{layer}'")
                self._databases.add(db)
        return db

    def exists(self, layer: str, table: str) -> bool:
        return self.spark.catalog.tableExists(self.table_name(layer, table))

    def read(self, layer: str, table: str) -> DataFrame:
        return self.spark.table(self.table_name(layer, table))

    # -- writes -------------------------------------------------------------------------
    def _new_version_dir(self, layer: str, table: str) -> str:
        stamp = dt.datetime.now().strftime("%Y%m%dT%H%M%S")
        return f"{self.root}/{layer}/{table}/v{stamp}-{uuid.uuid4().hex[:8]}"

    def _point_table_at(self, layer: str, table: str, path: str, schema: T.StructType | None = None) -> None:
        with self._catalog_lock:
            self._point_table_at_locked(layer, table, path, schema)

    def _point_table_at_locked(self, layer: str, table: str, path: str, schema: T.StructType | None) -> None:
        name = _q(self.table_name(layer, table))
        if self.exists(layer, table):
            known = {c.lower() for c in self.read(layer, table).columns}
            added = [f for f in (schema or self.spark.read.parquet(path).schema).fields if f.name.lower() not in known]
            if added:  # the old version reads them as NULL until the location moves
                self.spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({table_ddl(T.StructType(added))})")
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            self.spark.catalog.refreshTable(self.table_name(layer, table))
        else:
            self.spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")

    def write_version(self, df: DataFrame, layer: str, table: str, partition_by: list | None = None) -> tuple[str, int]:
        """Write ``df`` to a new version folder of a table without publishing it; returns
        ``(path, rows)``. Call :meth:`publish_version` to make readers see it."""
        self.ensure_database(layer)
        obs = Observation(f"rows_{layer}_{table}_{uuid.uuid4().hex[:6]}")
        path = self._new_version_dir(layer, table)
        writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
        if not partition_by:
            writer.parquet(path)
            return path, int(obs.get["rows"])
        # A few files open at once save each task from sorting its rows by partition.
        before = self.spark.conf.get(_OPEN_FILES)
        self.spark.conf.set(_OPEN_FILES, "8")
        try:
            writer.partitionBy(*partition_by).parquet(path)
        finally:
            self.spark.conf.set(_OPEN_FILES, before)
        return path, int(obs.get["rows"])

    def publish_version(self, layer: str, table: str, path: str, schema: T.StructType | None = None) -> None:
        """Point a catalog table at a written version folder (creating the table if absent).

        With ``schema`` the table is declared with those columns, so that a folder holding no
        files yet reads as an empty table.
        """
        self.ensure_database(layer)
        if schema is not None and not self.exists(layer, table):
            name = _q(self.table_name(layer, table))
            self.spark.sql(f"CREATE TABLE {name} ({table_ddl(schema)}) USING parquet LOCATION '{path}'")
            return
        self._point_table_at(layer, table, path, schema)

    def refresh_table(self, df: DataFrame, layer: str, table: str) -> int:
        """Replace a table's contents with ``df``; returns the rows written.

        The rows go to a new version folder; the catalog table is pointed at it only after the
        write succeeded, so readers never see a half-written table. Columns that the table did not
        have yet are added to it.
        """
        path, rows = self.write_version(df, layer, table)
        self._point_table_at(layer, table, path, df.schema)
        return rows

    def append_table(self, df: DataFrame, layer: str, table: str) -> int:
        """Insert rows without clearing the table (created if absent); returns the rows written.

        A rerun appends the same rows again.
        """
        self.ensure_database(layer)
        obs = Observation(f"rows_{layer}_{table}_{uuid.uuid4().hex[:6]}")
        observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        if self.exists(layer, table):
            cols = self.read(layer, table).columns
            observed.select(*cols).write.insertInto(self.table_name(layer, table))
        else:
            path = f"{self.root}/{layer}/{table}/appended"
            observed.write.mode("append").parquet(path)
            self._point_table_at(layer, table, path)
        return int(obs.get["rows"])

    def stream_folder(self, layer: str, table: str, schema: T.StructType, by_batch: bool = False) -> str:
        """The folder that a stream appends to, with the catalog table already pointing at it.

        Every start of the stream gets the same folder. A table of that name which other loads
        filled is refused: readers would lose sight of its rows. With ``by_batch`` the table shows
        the folders named to :meth:`add_batch`, with the batch number as last column.
        """
        db, name = self.ensure_database(layer), _q(self.table_name(layer, table))
        path = f"{self.root}/{layer}/{table}/streamed"
        if self.exists(layer, table):
            as_path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
            held = self.spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()
            if held is None or as_path(held["data_type"]).toUri().getPath() != as_path(path).toUri().getPath():
                raise ValueError(f"{db}.{table} holds rows of other loads; stream into a table of its own")
        else:
            columns, parts = table_ddl(schema), ""
            if by_batch:
                columns, parts = f"{columns}, `batch` bigint", "PARTITIONED BY (`batch`)"
            self.spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet {parts} LOCATION '{path}'")
        return path

    def add_batch(self, layer: str, table: str, batch_id: int, path: str) -> None:
        """Show the rows that a stream's micro-batch wrote to ``path``; repeating it changes nothing."""
        self.spark.sql(f"ALTER TABLE {_q(self.table_name(layer, table))} ADD IF NOT EXISTS "
                       f"PARTITION (batch = {batch_id}) LOCATION '{path}'")

    # -- audit --------------------------------------------------------------------------
    AUDIT_LAYER = "audit"
    AUDIT_TABLE = "load_log"

    def record_load(self, layer: str, table: str, rows: int | None, seconds: float, status: str,
                    error: str | None = None) -> None:
        """Append one audit row for a table load."""
        row = [(self.run_id, layer, table, None if rows is None else int(rows), float(seconds), status, error,
                dt.datetime.now().replace(microsecond=0))]
        with self._catalog_lock:
            self.append_table(self.spark.createDataFrame(row, AUDIT_SCHEMA), self.AUDIT_LAYER, self.AUDIT_TABLE)

    def audit(self) -> DataFrame:
        """The load audit trail (empty before the first load)."""
        if not self.exists(self.AUDIT_LAYER, self.AUDIT_TABLE):
            return self.spark.createDataFrame([], AUDIT_SCHEMA)
        return self.read(self.AUDIT_LAYER, self.AUDIT_TABLE)

    def timed_load(self, layer: str, table: str, load) -> int:
        """Run ``load()`` (which returns rows written), record it in the audit, re-raise failures."""
        start = time.monotonic()
        try:
            rows = load()
        except Exception as exc:
            self.record_load(layer, table, None, time.monotonic() - start, "failed", f"{type(exc).__name__}: {exc}")
            raise
        self.record_load(layer, table, rows, time.monotonic() - start, "ok")
        return rows


def run_concurrently(tasks: dict) -> dict:
    """Run independent loads (name -> callable) as concurrent Spark jobs; return name -> result.

    Every task runs to its end; the first failure is raised afterwards.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, len(tasks))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
    results, errors = {}, []
    for name, future in futures.items():
        try:
            results[name] = future.result()
        except Exception as exc:
            errors.append(exc)
    if errors:
        raise errors[0]
    return results


def table_ddl(schema: T.StructType) -> str:
    """Column definitions for ``CREATE TABLE`` from a schema."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path names a folder, in whatever storage it lies."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath).isDirectory()


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (such as a staging area), through Hadoop's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
