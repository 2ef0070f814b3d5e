"""Spreadsheet (.xlsx) files: the first sheet of each workbook, first row as header.

Workbooks are read with Spark's ``binaryFile`` source and unpacked on the
executors with the standard library (an .xlsx file is a zip of XML parts).
Cells come out as long rows ``(path, row_index, column, value)``; a folder of
workbooks with one header becomes a wide table with inferred column types.
"""

from __future__ import annotations

import io
import re
import xml.etree.ElementTree as ET
import zipfile

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
      "p": "http://schemas.openxmlformats.org/package/2006/relationships"}


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{NS['m']}}}t"))


def first_sheet_rows(content: bytes) -> list[list[str | None]]:
    """Cell texts of the first sheet, row by row (missing cells are None)."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        names = set(z.namelist())
        shared = []
        if "xl/sharedStrings.xml" in names:
            root = ET.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in root.findall("m:si", NS)]
        book = ET.fromstring(z.read("xl/workbook.xml"))
        sheet = book.find("m:sheets/m:sheet", NS)
        rel_id = sheet.get(f"{{{NS['r']}}}id")
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.findall("p:Relationship", NS) if r.get("Id") == rel_id)
        path = target.lstrip("/") if target.startswith("/") else f"xl/{target}"
        data = ET.fromstring(z.read(path))
    rows = []
    for row in data.findall("m:sheetData/m:row", NS):
        cells = {}
        for c in row.findall("m:c", NS):
            kind, v = c.get("t"), c.find("m:v", NS)
            if kind == "s" and v is not None:
                value = shared[int(v.text)]
            elif kind == "inlineStr":
                value = _text(c)
            elif kind == "b" and v is not None:
                value = "true" if v.text == "1" else "false"
            else:
                value = v.text if v is not None else None
            cells[_column_index(c.get("r"))] = value
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(i) for i in range(width)])
    return rows


def workbook_files(spark: SparkSession, path: str) -> DataFrame:
    """``path`` and ``content`` of every workbook under a path."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path).select("path", "content")


def workbook_cells(files: DataFrame) -> DataFrame:
    """Long rows (path, row_index, position, column, value) of the first sheet of workbooks given as ``path`` and ``content``."""

    def run(batches):
        for b in batches:
            out = []
            for p, content in zip(b["path"], b["content"]):
                rows = first_sheet_rows(bytes(content))
                if not rows:
                    continue
                header = [h.strip() if h else str(i) for i, h in enumerate(rows[0])]
                for ri, row in enumerate(rows[1:]):
                    if all(v in (None, "") for v in row):
                        continue
                    for ci, name in enumerate(header):
                        out.append((p, ri, ci, name, row[ci] if ci < len(row) else None))
            yield pd.DataFrame(out, columns=["path", "row_index", "position", "column", "value"])

    return files.select("path", "content").mapInPandas(
        run, "path string, row_index int, position int, column string, value string")


INT_TEXT = r"^[+-]?\d+$"
NUM_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def read_workbooks(files: DataFrame) -> DataFrame:
    """A wide table of the workbooks' first sheets (``path``, ``content``), header from the first row, types inferred.

    Whole numbers become bigint and other numbers double, except columns with
    leading-zero codes, which stay text.
    """
    cells = workbook_cells(files)
    header = [r["column"] for r in cells.groupBy("position", "column").agg(F.lit(1)).orderBy("position").collect()]
    wide = cells.groupBy("path", "row_index").pivot("column", header).agg(F.first("value"))
    kinds = wide.agg(*[F.count_if(F.col(f"`{c}`").isNotNull() & ~F.col(f"`{c}`").rlike(INT_TEXT)).alias(f"i{n}")
                       for n, c in enumerate(header)],
                     *[F.count_if(F.col(f"`{c}`").isNotNull() & ~F.col(f"`{c}`").rlike(NUM_TEXT)).alias(f"f{n}")
                       for n, c in enumerate(header)],
                     *[F.count_if(F.col(f"`{c}`").rlike(r"^0\d")).alias(f"z{n}") for n, c in enumerate(header)]).first()
    cols = []
    for n, c in enumerate(header):
        v = F.col(f"`{c}`")
        if kinds[f"z{n}"] == 0 and kinds[f"i{n}"] == 0:
            cols.append(v.try_cast("bigint").alias(c))
        elif kinds[f"z{n}"] == 0 and kinds[f"f{n}"] == 0:
            cols.append(v.try_cast("double").alias(c))
        else:
            cols.append(v.alias(c))
    return wide.select(*cols)
