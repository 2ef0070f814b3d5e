"""Fetching URLs and loading each response body as rows by its format.

Fetching runs on the executors (``mapInPandas``), one request per URL, with
a fetch function given by the caller; only http and https URLs are fetched.
Bodies stay bytes until their format is known.  It follows the URL suffix, then
the content type: JSON, spreadsheet, otherwise CSV.
"""

from __future__ import annotations

import csv
import io
import json
import urllib.request
import zipfile
import zlib
from collections.abc import Callable, Iterator
from xml.etree import ElementTree

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metroframe.sources import web
from metroframe.sources.tables import stored
from metroframe.sources.workbooks import first_sheet_rows

RESPONSE_SCHEMA = "url string, status int, content_type string, body binary"


def http_get(url: str, timeout: float = 30.0) -> tuple[int, str | None, bytes | None]:
    """GET a URL; returns (status, content type, body)."""
    with urllib.request.urlopen(url, timeout=timeout) as resp:
        return resp.status, resp.headers.get("Content-Type"), resp.read()


def fetch(urls: DataFrame, get: Callable[[str], tuple] = http_get) -> DataFrame:
    """Responses of the http(s) URLs in column ``url``; other schemes are refused with status 0.

    ``get`` returns the status, the content type and the body, as bytes or text.
    """

    def run(batches):
        for b in batches:
            out = []
            for url in b["url"]:
                if not str(url).lower().startswith(("http://", "https://")):
                    out.append((url, 0, None, None))
                    continue
                try:
                    status, ctype, body = get(url)
                except Exception:
                    status, ctype, body = 0, None, None
                out.append((url, int(status), ctype, body.encode() if isinstance(body, str) else body))
            yield pd.DataFrame(out, columns=["url", "status", "content_type", "body"])

    return urls.select("url").mapInPandas(run, RESPONSE_SCHEMA)


def body_format(url: F.Column, content_type: F.Column) -> F.Column:
    """json, spreadsheet, html or csv, by URL suffix and then content type."""
    path = F.lower(F.regexp_replace(url, r"[?#].*$", ""))
    ctype = F.lower(F.coalesce(content_type, F.lit("")))
    return (F.when(path.endswith(".json") | ctype.contains("json"), "json")
            .when(path.rlike(r"\.xlsx?$") | ctype.contains("spreadsheet") | ctype.contains("excel"), "spreadsheet")
            .when(ctype.contains("html"), "html")
            .otherwise("csv"))


def decoded(body: bytes) -> str:
    """Text of a body in UTF-8, with or without a byte-order mark, else in Latin-1."""
    try:
        return body.decode("utf-8-sig")
    except UnicodeDecodeError:
        return body.decode("latin-1")


def table_lines(kind: str, body: bytes) -> list[list[str | None]] | None:
    """Header and rows of a CSV body or of a workbook's first sheet; None if the workbook is damaged."""
    if kind == "csv":
        return [line for line in csv.reader(io.StringIO(decoded(body), newline="")) if line]
    try:
        return [line for line in first_sheet_rows(body) if any(v not in (None, "") for v in line)]
    except (zipfile.BadZipFile, zlib.error, ElementTree.ParseError, LookupError, EOFError, AttributeError, StopIteration, ValueError):
        return None


def table_records(responses: DataFrame) -> DataFrame:
    """Rows of CSV and spreadsheet bodies (``page_id``, ``format``, ``body``) as JSON objects keyed by the header.

    Lines with more fields than the header are skipped, and missing fields are left out.  A body that can't be read
    gives one row without a record.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for page_id, kind, body in zip(*b.columns):
                lines = table_lines(kind.as_py(), body.as_py())
                if lines is None:
                    records = [None]
                else:
                    header = [h.strip() if h else str(i) for i, h in enumerate(lines[0])] if lines else []
                    records = [json.dumps(dict(zip(header, line)), ensure_ascii=False) for line in lines[1:] if len(line) <= len(header)]
                columns = [[page_id.as_py()] * len(records), range(len(records)), records]
                kinds = [pa.int64(), pa.int32(), pa.string()]
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds)], ["page_id", "record_index", "record"])

    return responses.select("page_id", "format", "body").mapInArrow(run, "page_id long, record_index int, record string")


def load_responses(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records, report): records of successful JSON, spreadsheet and CSV bodies, and one report row per URL.

    ``body`` may be bytes or text.  Web pages are no tables, and URLs that aren't http(s) count as failed.
    """
    body = F.col("body").cast("binary")
    allowed = F.lower(F.col("url")).rlike("^https?://")
    ok = F.coalesce(allowed & (F.col("status") == 200) & body.isNotNull(), F.lit(False))
    tagged = responses.withColumn("body", body).withColumn("format", body_format(F.col("url"), F.col("content_type")))
    good = tagged.where(ok)
    text = F.regexp_replace(F.try_validate_utf8(F.col("body").cast("string")), "^\ufeff", "")
    json_bodies = good.where(F.col("format") == "json").withColumn("body", text)
    found = stored(web.json_records(json_bodies).unionByName(table_records(good.where(F.col("format").isin("csv", "spreadsheet")))), "url-records")
    counts = found.groupBy("page_id").agg(F.count("record").alias("rows_loaded"), F.count_if(F.col("record").isNull()).alias("damaged"))
    rows = F.coalesce(F.col("rows_loaded"), F.lit(0))
    error = (F.when(~ok, "fetch failed").when(F.col("format") == "html", "unsupported body").when(F.col("damaged") > 0, "unreadable body")
             .when(rows == 0, "no records"))
    report = tagged.join(counts, "page_id", "left").select("page_id", "url", "format", rows.alias("rows_loaded"), error.alias("error"))
    return found.where(F.col("record").isNotNull()), report
