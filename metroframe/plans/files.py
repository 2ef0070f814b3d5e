"""Queries over files: schema discovery, uploads, text encodings and URL loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroframe.plans.warehouse import new_warehouse
from metroframe.sources import files, urls
from metroframe.sources.tables import read_table
from metroframe.sources.warehouse import Warehouse
from metroframe.sources.workbooks import read_workbooks


def discover_streams(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Column kinds of each header CSV source, one stream per source named by its file stem."""
    parts = [files.discover_schema(spark, path, stream) for stream, path in paths.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def upload(spark: SparkSession, source: str | DataFrame, table: str, root: str, mode: str = "append") -> tuple[DataFrame, int, int]:
    """Load uploaded data into table ``table`` under ``root``; returns the table, rows and columns loaded.

    ``source`` is the path of a file or folder, read by its suffix, or workbooks received as ``path`` and ``content``.
    """
    wh = Warehouse(spark, root)
    df = files.load_file(spark, source) if isinstance(source, str) else read_workbooks(source)
    rows = wh.write(df, table, mode=mode)
    return wh.read(table), rows, len(df.columns)


def decode_texts(spark: SparkSession, path: str) -> DataFrame:
    """Decoded text files with the encoding that worked; the file stem is the record id."""
    decoded = files.decode_files(spark, path)
    stem = F.regexp_extract(F.col("path"), r"([^/]+?)(\.[^./]*)?$", 1)
    return decoded.select(stem.try_cast("long").alias("feedback_id"), "encoding", "text")


def url_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load stored responses of fetched URLs by format: web pages, API bodies and downloaded data files.

    Records are appended to a table; the result reports each URL's format, rows loaded and error.  The tables hold
    the responses, so nothing is requested again; with live URLs, ``urls.fetch`` produces the same response rows.
    """
    wh = new_warehouse(spark, "url_ingest")
    response = F.struct("fetched_at", "url", "status", "content_type", F.col("body").cast("binary").alias("body"))
    pages = read_table(spark, folder, "web_pages").select("page_id", response.alias("response"))
    downloads = read_table(spark, folder, "fetched_files").select(F.col("file_id").alias("page_id"), response.alias("response"))
    first = pages.union(downloads).groupBy("page_id").agg(F.min("response").alias("response")).select("page_id", "response.*")
    records, report = urls.load_responses(first.drop("fetched_at"))
    wh.write(records, "url_records", mode="append")
    wh.write(report, "url_report")
    return wh.read("url_report")
