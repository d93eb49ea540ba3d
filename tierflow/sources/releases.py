"""Sets of tables that change together, shown to readers by a single switch.

Repointing tables one after another lets a reader, or a crash in between, join new facts to old
dimensions. Here each table of a set keeps its rows in ``<table>_versions``, partitioned by release
number, and readers query a view of the table's own name. All views of a set look up the number of the
current release in one table with one row. Moving that table to its next version is the only step that
readers notice, and it is a single catalog change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tierflow.sources.storage import Warehouse, _q, table_ddl

POINTER_SCHEMA = T.StructType([T.StructField("release", T.LongType())])


class Release:
    """The next state of a set of tables in one layer.

    Write every table that changes, then call :meth:`publish`. Until then, and after a failure at any
    point, readers see the previous release of the whole set. A release that was never published is
    overwritten by the next one. ``pointer`` names the table that holds the current number and so
    tells apart several sets of one layer. A set has one writer at a time.
    """

    def __init__(self, wh: Warehouse, layer: str, pointer: str = "current_release"):
        self.wh, self.layer, self.pointer = wh, layer, pointer
        self.number = current_release(wh, layer, pointer) + 1
        self._written: dict[str, tuple[str, T.StructType, bool]] = {}

    def write(self, table: str, df: DataFrame, add: bool = False) -> int:
        """Write a table's rows without showing them; returns how many.

        They replace the table's earlier rows or, with ``add``, join them. A replaced table that a
        release doesn't write is empty in it.
        """
        path, rows = self.wh.write_version(df, self.layer, f"{table}_versions")
        self._written[table] = (path, df.schema, add)
        return rows

    def written(self, table: str) -> DataFrame:
        """The rows that this release wrote to a table, read back."""
        path, schema, _ = self._written[table]
        return self.wh.spark.read.schema(schema).parquet(path)

    def publish(self) -> None:
        """Show all tables written to this release at once."""
        wh, spark = self.wh, self.wh.spark
        if not wh.exists(self.layer, self.pointer):  # before the first release all tables are empty
            wh.publish_version(self.layer, self.pointer, f"{wh.root}/{self.layer}/{self.pointer}/none", POINTER_SCHEMA)
        replaced = []
        for table, (path, schema, add) in self._written.items():
            changed = self._attach(table, path, schema)
            if self._is_plain_table(table):
                replaced.append(table)
            elif changed or not wh.exists(self.layer, table):
                self._create_view(table, add)
        wh.refresh_table(spark.createDataFrame([(self.number,)], POINTER_SCHEMA), self.layer, self.pointer)
        for table in replaced:  # filled by plain loads so far; its files stay
            spark.sql(f"DROP TABLE {_q(wh.table_name(self.layer, table))}")
            self._create_view(table, self._written[table][2])

    def _attach(self, table: str, path: str, schema: T.StructType) -> bool:
        """Add the written rows as this release's partition; returns whether the columns changed."""
        wh, spark, versions = self.wh, self.wh.spark, f"{table}_versions"
        name = _q(wh.table_name(self.layer, versions))
        added = []
        if wh.exists(self.layer, versions):
            known = {c.lower() for c in wh.read(self.layer, versions).columns}
            added = [f for f in schema.fields if f.name.lower() not in known]
            if added:  # earlier releases show them as NULL
                spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({table_ddl(T.StructType(added))})")
        else:
            spark.sql(f"CREATE TABLE {name} ({table_ddl(schema)}, `release` bigint) USING parquet "
                      f"PARTITIONED BY (`release`) LOCATION '{wh.root}/{self.layer}/{versions}/released'")
        part = f"PARTITION (release = {self.number})"
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {part} LOCATION '{path}'")
        spark.sql(f"ALTER TABLE {name} {part} SET LOCATION '{path}'")  # an unpublished attempt may have left another
        return bool(added)

    def _is_plain_table(self, table: str) -> bool:
        return (self.wh.exists(self.layer, table)
                and self.wh.spark.catalog.getTable(self.wh.table_name(self.layer, table)).tableType != "VIEW")

    def _create_view(self, table: str, add: bool) -> None:
        wh = self.wh
        versions = wh.read(self.layer, f"{table}_versions")
        columns = ", ".join(f"`{c}`" for c in versions.columns if c != "release")
        wh.spark.sql(
            f"CREATE OR REPLACE VIEW {_q(wh.table_name(self.layer, table))} AS SELECT {columns} "
            f"FROM {_q(wh.table_name(self.layer, f'{table}_versions'))} WHERE release {'<=' if add else '='} "
            f"(SELECT max(release) FROM {_q(wh.table_name(self.layer, self.pointer))})")


def current_release(wh: Warehouse, layer: str, pointer: str = "current_release") -> int:
    """The number of the published release of a set; 0 before the first."""
    if not wh.exists(layer, pointer):
        return 0
    row = wh.read(layer, pointer).first()
    return row["release"] if row else 0
