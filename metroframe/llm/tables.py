"""Shared steps of the corpus operators: reading documents, Arrow batches and tables written between steps."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroframe.session import run_dir, settings

#: Rows go to Python in batches of about this size, as each running task holds several copies of one.
BATCH_BYTES = 8_000_000
WRITING = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES),
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def written(df: DataFrame, label: str, compression: str = "zstd") -> DataFrame:
    """Write ``df`` under the shared folder and read it back.

    Later steps start from the files, so a lost executor costs a re-read and not the work before it.  What Spark
    shuffled to make them has no further use, and its disk space is freed at once.
    """
    path = run_dir(df.sparkSession, label)
    with settings(df.sparkSession, WRITING):
        df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def early_filters(spark: SparkSession) -> AbstractContextManager[None]:
    """Let Spark drop rows without a partner before a join shuffles them, whatever the size of the tables.

    It uses a Bloom filter of a fixed size, so that more rows than needed pass where the other table is very long.
    """
    prefix = "spark.sql.optimizer.runtime.bloomFilter."
    return settings(spark, {prefix + "applicationSideScanSizeThreshold": "0", prefix + "creationSideThreshold": "1t"})


def map_batches(df: DataFrame, fn: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str) -> DataFrame:
    """Apply ``fn`` to each Arrow batch; None or an empty batch adds no rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and (out := fn(batch)) is not None:
                yield out

    return df.mapInArrow(run, schema)


def utf8_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column as one array, and the offsets of its rows (nulls are empty)."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(column: pa.Array, most_bytes: int) -> Iterator[tuple[int, int]]:
    """Row ranges of a text column that hold about ``most_bytes`` each, one row at least."""
    _, offsets = utf8_buffer(column)
    start = 0
    while start < len(column):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + most_bytes, side="right")) - 1)
        yield start, end
        start = end


def binary_column(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary column whose row i holds ``data[bounds[i]:bounds[i + 1]]`` (bounds in items of ``data``)."""
    offsets = (np.asarray(bounds, np.int64) * data.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:8]}"


def null_safe_text(name: str = "text"):
    return F.coalesce(F.col(name), F.lit("")).alias(name)
