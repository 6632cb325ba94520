"""Warehouse layers as Spark databases of managed Parquet tables.

A layer (landing, transformation, warehouse per subject) is one database
located under the warehouse root; a table is written whole with
``saveAsTable``. Replacing a table or a layer is left to Spark's catalog
(``mode('overwrite')``, ``DROP DATABASE ... CASCADE``), which removes only
what the catalog owns.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SAFE = re.compile(r"[^a-z0-9_]")


def _ident(name: str) -> str:
    clean = _SAFE.sub("_", name.lower())
    if not clean or clean != name.lower():
        raise ValueError(f"table and layer names must be lower-case ASCII identifiers: {name!r}")
    return clean


class Warehouse:
    """Layers and tables under ``root``; ``prefix`` namespaces the databases.

    ``kept`` is the warehouse of tables that people edit, which outlive a
    version; by default this one.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = "", kept: Warehouse | None = None) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix
        self.kept = kept or self
        self._layers: set[str] = set()

    def database(self, layer: str) -> str:
        """The database of ``layer``, created at ``root/layer`` when missing."""
        name = _ident(f"{self.prefix}{layer}")
        location = f"{self.root}/{_ident(layer)}"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
        self._layers.add(layer)
        return name

    def name(self, layer: str, table: str) -> str:
        return f"`{self.database(layer)}`.`{_ident(table)}`"

    def exists(self, layer: str, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database(layer)}.{_ident(table)}")

    def read(self, layer: str, table: str, columns: Sequence[str] | None = None) -> DataFrame:
        """Scan a layer table, optionally only some columns.

        The table's file listing is refreshed first: streaming micro-batches
        write through their own session, and a cached listing would miss them.
        """
        target = self.name(layer, table)
        self.spark.catalog.refreshTable(target)
        df = self.spark.table(target)
        return df.select(*columns) if columns else df

    def write(
        self,
        df: DataFrame,
        layer: str,
        table: str,
        partition_by: Sequence[str] | None = None,
    ) -> str:
        """Full refresh: replace the table with ``df``."""
        writer = df.write.mode("overwrite").format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        target = self.name(layer, table)
        writer.saveAsTable(target)
        return target

    def write_many(self, items: Sequence[tuple], threads: int = 4) -> list[str]:
        """Full refresh of several independent tables, as concurrent Spark jobs.

        ``items`` are ``(frame, layer, table)`` or ``(frame, layer, table,
        partition_by)``. Small tables each cost mostly fixed job overhead;
        submitting them together lets the scheduler overlap them. Any failure
        is raised.
        """
        for item in items:
            self.database(item[1])
        with ThreadPoolExecutor(max_workers=max(1, min(threads, len(items)))) as pool:
            futures = [pool.submit(self.write, *item) for item in items]
            return [f.result() for f in futures]

    def create_if_absent(self, df: DataFrame, layer: str, table: str) -> str:
        """Write ``df`` only when the table is missing; existing rows stay."""
        target = self.name(layer, table)
        df.write.mode("ignore").format("parquet").saveAsTable(target)
        return target

    def append(self, df: DataFrame, layer: str, table: str) -> str:
        """Append by column name; columns the frame lacks are written as typed NULLs."""
        target = self.name(layer, table)
        if not self.exists(layer, table):
            df.write.mode("append").format("parquet").saveAsTable(target)
            return target
        schema = self.spark.table(target).schema
        aligned = df.select(
            *[
                (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                for f in schema.fields
            ]
        )
        # insertInto follows the table's own column order and partitioning.
        aligned.write.insertInto(target)
        return target

    def replace_batch(
        self, df: DataFrame, layer: str, table: str, batch: str, partition_by: Sequence[str] = ()
    ) -> str:
        """Make ``df`` the rows of one batch, kept in a partition of their own (column ``batch``).

        A batch that runs again replaces what it wrote before.
        """
        target = self.name(layer, table)
        rows = df.select(*[c for c in df.columns if c not in partition_by], *partition_by)
        if not self.exists(layer, table):
            empty = rows.limit(0).withColumn("batch", F.lit(batch))
            empty.write.format("parquet").partitionBy("batch", *partition_by).saveAsTable(target)
        parts = ", ".join([f"batch = '{_ident(batch)}'", *partition_by])
        df.sparkSession.sql(f"INSERT OVERWRITE {target} PARTITION ({parts}) SELECT * FROM {{rows}}", rows=rows)
        return target

    def drop_layer(self, layer: str) -> None:
        """Drop a layer and every table in it through the catalog."""
        name = _ident(f"{self.prefix}{layer}")
        self.spark.sql(f"DROP DATABASE IF EXISTS `{name}` CASCADE")

    def rebuild_layer(self, layer: str) -> str:
        """Drop and recreate a layer empty; never call it on an input layer."""
        self.drop_layer(layer)
        return self.database(layer)

    def row_count(self, layer: str, table: str) -> DataFrame:
        """One row ``(table_name, row_count)`` for a written table."""
        return self.read(layer, table).agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(table).alias("table_name"), "row_count"
        )

    def row_counts(self, layer_tables: Sequence[tuple[str, str]]) -> DataFrame:
        """Stack ``row_count`` for several written tables (one job when collected)."""
        out = None
        for layer, table in layer_tables:
            one = self.row_count(layer, table)
            out = one if out is None else out.unionByName(one)
        return out

    def drop(self) -> None:
        """Drop every layer that was opened through this object."""
        for layer in sorted(self._layers):
            self.drop_layer(layer)


class Releases:
    """Versions of a warehouse side by side, of which readers see the one published last.

    A version is written under its own folder and databases, out of readers'
    sight. Publishing adds one empty file, named after the version, to a list of
    releases: a single step that any shared file system takes whole or not at
    all. So readers that open ``current()`` find all tables of one version.
    Earlier versions stay, for readers that still use them, until someone drops
    their databases. Publish from one job at a time.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = "") -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._path = lambda name: path(f"{self.root}/releases{name}")
        self._files = self._path("").getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _open(self, version: str) -> Warehouse:
        kept = Warehouse(self.spark, f"{self.root}/kept", f"{self.prefix}kept_")
        return Warehouse(self.spark, f"{self.root}/{version}", f"{self.prefix}{version}_", kept)

    def _published(self) -> list[str]:
        """Names of the releases, the last one last."""
        self._files.mkdirs(self._path(""))
        return sorted(status.getPath().getName() for status in self._files.listStatus(self._path("")))

    def begin(self) -> Warehouse:
        """A new version to write, which no reader sees yet."""
        return self._open(f"v{uuid.uuid4().hex[:12]}")

    def publish(self, version: Warehouse) -> None:
        """Let readers find ``version``, all of its tables at once."""
        name = version.root.rsplit("/", 1)[1]
        self._files.createNewFile(self._path(f"/{len(self._published()):08d}-{name}"))

    def current(self) -> Warehouse | None:
        """The version published last; None before the first."""
        published = self._published()
        return self._open(published[-1].split("-")[1]) if published else None
