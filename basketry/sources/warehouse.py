"""Stored tables: Parquet folders under one warehouse location, named in Spark's catalog.

Each table ``t`` is registered as an external table ``<database>.t``, so it can be
read with ``spark.table`` or SQL. Writes replace the whole table (rows and schema),
so a rerun never appends.

A table has two folders, ``<location>/t/a`` and ``<location>/t/b``. A write goes to the
one that is not in use, and only then does the catalog entry switch to it. Readers
therefore find all old or all new rows, a failed write leaves the old table as it
was, and a table may be replaced by rows computed from itself. The folder in use is
the one whose write finished last, told by the ``_SUCCESS`` file that Spark adds at
the end of a write, so a new session finds it too. One writer per table is assumed.
A DataFrame that was read before a replacement stays valid until the next one.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

COPIES = ("a", "b")


class Warehouse:
    """A database of Parquet tables at ``location``."""

    def __init__(self, spark: SparkSession, location: str, database: str = "basketry"):
        self.spark = spark
        self.location = location.rstrip("/")
        self.database = database
        # tables whose catalog entry already reflects their files (written or
        # refreshed by this object); one writer per table is assumed
        self._current: set[str] = set()
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.location}'")

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def _finished_copy(self, name: str) -> str | None:
        """The folder of the table's last finished write."""
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        finished = []
        for copy in COPIES:
            success = hadoop.Path(f"{self.path(name)}/{copy}/_SUCCESS")
            files = success.getFileSystem(self.spark._jsc.hadoopConfiguration())
            if files.exists(success):
                finished.append((files.getFileStatus(success).getModificationTime(), copy))
        return max(finished)[1] if finished else None

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> int:
        """Create ``name`` or replace all of its rows and its schema with ``df``.

        ``df`` may be computed from ``name`` itself. Returns the number of rows
        written, counted by the write job itself (an observed metric), so no second
        pass reads the table back.
        """
        if name not in self._current and self.exists(name):
            self.read(name)  # readers must not be left on the folder that is written next
        observation = Observation(f"rows_{name}_{uuid.uuid4().hex[:8]}")
        observed = df.observe(observation, F.count(F.lit(1)).alias("rows"))
        copy = COPIES[1] if self._finished_copy(name) == COPIES[0] else COPIES[0]
        writer = observed.write.mode("overwrite").format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(f"{self.path(name)}/{copy}")
        self._register(name, copy, df, list(partition_by or []))
        return int(observation.get["rows"])

    def _register(self, name: str, copy: str, df: DataFrame, partition_by: list[str]) -> None:
        """Switch the catalog entry to the files just written, with their schema and partitions."""
        key = f"{self.database}.{name}"
        location = f"{self.path(name)}/{copy}"
        # a partitioned table reads back with its partition columns last
        fields = [f for f in df.schema.fields if f.name not in partition_by] + [df.schema[c] for c in partition_by]
        if self.spark.catalog.tableExists(key):
            registered = self.spark.table(self.qualified(name)).schema
            same = [(f.name, f.dataType) for f in registered] == [(f.name, f.dataType) for f in fields]
            if same and not partition_by and not self._partitioned(key):
                self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET LOCATION '{location}'")
            else:
                self.spark.sql(f"DROP TABLE {self.qualified(name)}")
        if not self.spark.catalog.tableExists(key):
            # declaring the schema spares Spark a job that infers it from the files
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
            partitioning = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
            self.spark.sql(f"CREATE TABLE {self.qualified(name)} ({columns}) USING parquet{partitioning} LOCATION '{location}'")
        if partition_by:
            # the catalog tracks a partitioned table's folders
            self.spark.sql(f"MSCK REPAIR TABLE {self.qualified(name)} SYNC PARTITIONS")
        self.spark.catalog.refreshTable(key)
        self._current.add(name)

    def _partitioned(self, key: str) -> bool:
        return any(column.isPartition for column in self.spark.catalog.listColumns(key))

    def exists(self, name: str) -> bool:
        return self._finished_copy(name) is not None

    def read(self, name: str) -> DataFrame:
        """The stored rows of ``name``; brings the catalog up to date if this object has not yet."""
        if name not in self._current and (copy := self._finished_copy(name)):
            stored = self.spark.read.parquet(f"{self.path(name)}/{copy}")
            key = f"{self.database}.{name}"
            known = self.spark.catalog.tableExists(key)
            partition_by = [c.name for c in self.spark.catalog.listColumns(key) if c.isPartition] if known else []
            self._register(name, copy, stored, partition_by)
        return self.spark.table(self.qualified(name))

    def sql(self, text: str) -> DataFrame:
        """Run SQL with this warehouse's database as the current one."""
        self.spark.catalog.setCurrentDatabase(self.database)
        return self.spark.sql(text)

    def tables(self) -> DataFrame:
        """Tables of this database known to the session: (namespace, tableName, isTemporary)."""
        return self.spark.sql(f"SHOW TABLES IN `{self.database}`").where(~F.col("isTemporary"))

    def write_all(self, tables: dict[str, DataFrame], parallelism: int = 8) -> dict[str, int]:
        """Write independent tables concurrently; returns rows written per table.

        Each write is its own Spark job; submitting them together lets small
        tables run alongside a large one instead of waiting for it.
        """
        if len(tables) <= 1 or parallelism <= 1:
            return {name: self.write(df, name) for name, df in tables.items()}
        with ThreadPoolExecutor(max_workers=min(parallelism, len(tables))) as pool:
            futures = {name: pool.submit(self.write, df, name) for name, df in tables.items()}
            return {name: future.result() for name, future in futures.items()}
