"""Reading the input tables: one Parquet dataset per table name under a folder."""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroframe.session import run_dir, settings


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(table_path(folder, name))


def read_in_file_order(spark: SparkSession, folder: str, name: str, order_col: str = "_file_order") -> DataFrame:
    """Read a table with its physical position as a sortable struct column.

    File order is (file name, row index inside the file), taken from the
    Parquet reader's hidden metadata, so it does not depend on how Spark
    splits or packs the files into tasks.
    """
    df = read_table(spark, folder, name)
    return df.withColumn(
        order_col,
        F.struct(F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row")),
    )


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the session's shared folder and read it back: it is computed once, and Spark knows its size."""
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def dealt(df: DataFrame) -> DataFrame:
    """The rows of ``df`` dealt evenly into partitions of moderate size.

    A task that reads files gets whole row groups, so it may have very many rows to sort or to hash.
    """
    return df.repartition(F.monotonically_increasing_id())


@contextmanager
def small_shuffles(df: DataFrame, most: int = 500_000) -> Iterator[None]:
    """Run jobs on ``df`` with enough shuffle partitions for at most about ``most`` of its rows in each.

    The session's number of partitions is fixed, so with it the memory of a task would grow with the table.
    Spark may still join small partitions up to its target size, which doesn't depend on the table.
    """
    name = "spark.sql.shuffle.partitions"
    wanted = max(int(df.sparkSession.conf.get(name)), math.ceil(df.count() / most))
    with settings(df.sparkSession, {name: str(wanted)}):
        yield


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on the cluster file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def stream_source(spark: SparkSession, folder: str, name: str) -> tuple[str, str | None]:
    """Folder and file filter to stream table ``name``: its own folder, or its single file in ``folder``."""
    path = table_path(folder, name)
    if is_directory(spark, path):
        return path, None
    return folder, os.path.basename(path)
