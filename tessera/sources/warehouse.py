"""Versioned parquet tables in a warehouse folder.

Each table is a folder of versions ``v=000001``, ``v=000002`` ... A version is
complete once Spark's commit has written its ``_SUCCESS`` marker; readers use
the newest complete version. A merge writes its result as a new version and so
never overwrites the files it reads; switching to the new version is the
appearance of its marker. One writer per table is assumed. Appends add files to
the current version.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from tessera.session import new_work_dir
from tessera.tables import TABLES, WAREHOUSE_TABLES, TableSpec

_PREFIX = "v="


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession, name: str = "warehouse") -> "Warehouse":
        """An empty warehouse in a new folder under the checkpoint root."""
        return cls(spark, new_work_dir(spark, name))

    # -- file system -------------------------------------------------------
    def _path(self, *parts: str):
        jvm = self.spark.sparkContext._jvm
        return jvm.org.apache.hadoop.fs.Path("/".join((self.root,) + parts))

    def _fs(self):
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        return self._path().getFileSystem(conf)

    def table_path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def versions(self, table: str) -> list[int]:
        fs = self._fs()
        base = self._path(table)
        if not fs.exists(base):
            return []
        found = []
        for status in fs.listStatus(base):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(_PREFIX):
                if fs.exists(self._path(table, name, "_SUCCESS")):
                    found.append(int(name[len(_PREFIX):]))
        return sorted(found)

    def version_path(self, table: str, version: int) -> str:
        return f"{self.root}/{table}/{_PREFIX}{version:06d}"

    def exists(self, table: str) -> bool:
        return bool(self.versions(table))

    def current_path(self, table: str) -> str | None:
        versions = self.versions(table)
        return self.version_path(table, versions[-1]) if versions else None

    # -- reads and writes --------------------------------------------------
    def read(self, table: str) -> DataFrame:
        path = self.current_path(table)
        if path is None:
            raise FileNotFoundError(f"table {table} does not exist in {self.root}")
        spec = TABLES.get(table)
        reader = self.spark.read
        if spec is not None:
            reader = reader.schema(spec.schema)
        return reader.parquet(path)

    def _writer(self, table: str, df: DataFrame, mode: str):
        spec = TABLES.get(table)
        if spec is not None:
            df = df.select(*spec.columns)
        writer = df.write.mode(mode).option("compression", "zstd")
        if spec is not None and spec.partition_by:
            writer = writer.partitionBy(*spec.partition_by)
        return writer

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next version of ``table`` and switch to it."""
        versions = self.versions(table)
        nxt = (versions[-1] + 1) if versions else 1
        self._writer(table, df, "errorifexists").parquet(self.version_path(table, nxt))
        return self.read(table)

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Add the rows of ``df`` to the current version of ``table``."""
        if not self.exists(table):
            self.create(TABLES[table])
        self._writer(table, df, "append").parquet(self.current_path(table))
        return self.read(table)

    def create(self, spec: TableSpec) -> None:
        """Create ``spec`` as an empty table unless it already exists."""
        if self.exists(spec.name):
            return
        empty = self.spark.createDataFrame([], spec.schema)
        self._writer(spec.name, empty, "ignore").parquet(self.version_path(spec.name, 1))

    def create_tables(self, specs: Iterable[TableSpec] = WAREHOUSE_TABLES) -> list[str]:
        """Create every missing table of ``specs``; existing tables are left alone.

        The empty writes are independent small jobs, submitted concurrently.
        """
        missing = [spec for spec in specs if not self.exists(spec.name)]
        with ThreadPoolExecutor(max_workers=max(1, min(8, len(missing)))) as pool:
            list(pool.map(self.create, missing))
        return [spec.name for spec in missing]
