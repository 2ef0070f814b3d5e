"""A folder of Parquet tables: write by replace or append and report rows written."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroframe.sources.tables import stored


class Warehouse:
    """Named Parquet tables under one root folder.

    Writes report the number of rows written, counted from the written
    files' footers, so counting reads no data pages.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def exists(self, name: str) -> bool:
        """Whether table ``name`` has been written (asks the cluster file system)."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(self.path(name))
        return bool(path.getFileSystem(conf).exists(path))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def count(self, name: str) -> int:
        """Rows of a table, from the Parquet footers (no data pages are read)."""
        return self.read(name).count() if self.exists(name) else 0

    def write(self, df: DataFrame, name: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> int:
        """Write ``df`` as table ``name``; returns the number of rows in the table afterwards, less those before an append."""
        before = self.count(name) if mode == "append" or partition_by else 0
        writer = df.write.mode(mode)
        if partition_by:
            # Overwriting a partitioned table replaces only the partitions present in ``df``.
            writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path(name))
        return self.count(name) - before

    def replace_keys(self, df: DataFrame, name: str, key: str, buckets: int = 64) -> None:
        """Replace all rows of the keys in ``df`` and leave those of other keys.

        Keys are spread over ``buckets`` folders by their hash, so that many small keys share files, and only the
        folders of the given keys are rewritten.  The table gets a column ``bucket``.
        """
        rows = stored(df.withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")), "replacing-rows")
        if self.exists(name):
            touched = [r["bucket"] for r in rows.select("bucket").distinct().collect()]
            current = self.read(name).where(F.col("bucket").isin(touched))
            others = current.join(rows.select(F.col(key).alias("_key")).distinct(), F.col(key).eqNullSafe(F.col("_key")), "left_anti")
            rows = stored(rows.unionByName(others), "replacing-folders")
        self.write(rows.hint("rebalance", "bucket"), name, partition_by=["bucket"])

    def append_missing(self, candidates: DataFrame, name: str, key: list[str]) -> int:
        """Insert-if-absent: append candidate rows whose key is not yet in the table.

        Existing rows win.  Appending adds files and never rewrites the
        table that is being read, so the step is safe on plain Parquet.
        """
        if self.exists(name):
            current = self.read(name).select(*key)
            new_rows = candidates.join(current, on=[candidates[k].eqNullSafe(current[k]) for k in key], how="left_anti")
            return self.write(new_rows, name, mode="append")
        return self.write(candidates, name, mode="overwrite")
