"""File sources on hand-written files: quoting, delimiters, byte-order marks, empty files, console limits."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from metroframe.plans import rows as rq
from metroframe.plans.jobs import run_sql_model
from metroframe.sources import files
from metroframe.sources.warehouse import Warehouse


def write(folder, name, data: bytes):
    path = os.path.join(folder, name)
    with open(path, "wb") as fh:
        fh.write(data)
    return path


def test_csv_quoting_and_leading_zeros(spark, tmp_folder):
    path = write(tmp_folder, "s.csv", b'name,code,n\n"Line\nbreak",012345,1\n"say ""hi""",123456,2\n')
    df = files.load_file(spark, path)
    got = {r["n"]: r for r in df.collect()}
    assert dict(df.dtypes) == {"name": "string", "code": "string", "n": "bigint"}
    assert got[1]["name"] == "Line\nbreak" and got[1]["code"] == "012345" and got[2]["name"] == 'say "hi"'


def test_semicolon_file_is_sniffed(spark, tmp_folder):
    path = write(tmp_folder, "semi.csv", b"a;b\n1;x\n2;y\n")
    df = files.load_file(spark, path)
    assert df.columns == ["a", "b"] and df.count() == 2


def test_ragged_lines_are_skipped(spark, tmp_folder):
    # Deliberately malformed rows made up for the test.
    path = write(tmp_folder, "ragged.csv", b"a,b,c\n1,2,3\n4,5\n6,7,8,9\n10,11,12\n")
    df = files.load_file(spark, path)
    assert df.columns == ["a", "b", "c"]
    assert sorted(r["a"] for r in df.collect()) == [1, 10]


def test_empty_file_is_an_error(spark, tmp_folder):
    path = write(tmp_folder, "empty.csv", b"")
    with pytest.raises(ValueError):
        files.load_file(spark, path)


def test_json_array_and_lines(spark, tmp_folder):
    a = write(tmp_folder, "a.json", b'[{"x": 1, "y": "p"}, {"x": 2, "y": null}]')
    b = write(tmp_folder, "b.jsonl", b'{"x": 1}\n{"x": 2}\n')
    assert files.load_file(spark, a).count() == 2 and files.load_file(spark, b).count() == 2


def test_encoding_fallback(spark, tmp_folder):
    texts = {1: ("utf-8", "café"), 2: ("utf-8-sig", "naïve"), 3: ("cp1252", "price €5 “ok”"), 4: ("latin-1", "año")}
    for fid, (enc, t) in texts.items():
        write(tmp_folder, f"{fid}.txt", t.encode(enc))
    got = {int(os.path.basename(r["path"]).split(".")[0]): (r["encoding"], r["text"])
           for r in files.decode_files(spark, tmp_folder).collect()}
    assert got[1] == ("utf-8", "café") and got[2] == ("utf-8", "naïve")
    assert got[3] == ("cp1252", "price €5 “ok”") and got[4][1] == "año"


def test_schema_discovery(spark, tmp_folder):
    path = write(tmp_folder, "t.csv", b"i,f,b,s,e,z\n1,1.5,true,x,,007\n-2,3,FALSE,y,,010\n")
    kinds = {r["column"]: r["type"] for r in files.discover_schema(spark, path, "t").collect()}
    assert kinds == {"i": "integer", "f": "number", "b": "boolean", "s": "string", "e": "string", "z": "integer"}


def test_record_envelope_round_trip(spark):
    df = spark.createDataFrame([(1, float("nan"), "a"), (2, None, None)], "id long, v double, s string")
    env = files.record_envelope(df, "energy")
    state = env.where("type = 'STATE'").first()["record"]
    assert state == '{"bookmarks":{"energy":{"row_count":2}}}'
    back = files.load_records(env, df.schema).orderBy("id").collect()
    assert back[0]["v"] is None and back[1]["s"] is None and len(back) == 2


def test_console_cap_and_refusal(spark):
    spark.range(501).createOrReplaceTempView("numbers")
    out = rq.console_query(spark, "SELECT id FROM numbers ORDER BY id")
    assert out.count() == 500 and out.first()["truncated"] is True
    exact = rq.console_query(spark, "SELECT id FROM numbers WHERE id < 500")
    assert exact.count() == 500 and exact.first()["truncated"] is False
    with pytest.raises(PermissionError):
        rq.console_query(spark, "DROP TABLE numbers")
    with pytest.raises(PermissionError):
        rq.console_query(spark, "SELECT 1; DELETE FROM numbers")
    assert rq.console_query(spark, "SELECT ';' AS mark").first()["mark"] == ";"


def test_console_refuses_a_write_behind_with(spark, tmp_folder):
    target = os.path.join(tmp_folder, "export")
    with pytest.raises(PermissionError):
        rq.console_query(spark, f"WITH s AS (SELECT 1 AS a) INSERT OVERWRITE DIRECTORY '{target}' USING parquet SELECT * FROM s")
    assert not os.path.exists(target)


def test_model_sees_only_its_dependencies(spark, tmp_folder):
    wh = Warehouse(spark, os.path.join(tmp_folder, "models"))
    wh.write(spark.range(3), "loaded")
    spark.range(5).createOrReplaceTempView("left_over")
    assert run_sql_model(spark, wh, "copy", "SELECT * FROM loaded", ["loaded"]) == 3
    with pytest.raises(AnalysisException):
        run_sql_model(spark, wh, "wrong", "SELECT * FROM left_over", ["loaded"])
    assert not wh.exists("wrong")


def test_malformed_lines_are_skipped_beside_leading_zeros(spark, tmp_folder):
    path = write(tmp_folder, "codes.csv", b"code,n\n01234,1\n05678,2,9,9\n04321,3\n")
    assert sorted(r["code"] for r in files.tolerant_csv(spark, path).collect()) == ["01234", "04321"]


def test_partition_reload_replaces_one_month(spark, tmp_folder):
    df = spark.createDataFrame([("2024-05", 1), ("2024-06", 2), ("2024-06", 2), (None, 3)], "month string, v int")
    path = os.path.join(tmp_folder, "t")
    files.partition_reload(df, path, "month")
    files.partition_reload(df, path, "month", "2024-06")
    files.partition_reload(df, path, "month", "2024-06")
    back = files.read_partitioned(spark, path, df.schema)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    assert back.where(F.col("month").isNull()).count() == 1


def _workbook(rows):
    """A minimal .xlsx made up for the test: shared strings for text, numbers inline."""
    import io
    import zipfile
    strings, cells_xml = [], []
    for r, row in enumerate(rows, start=1):
        cells = []
        for c, v in enumerate(row):
            ref = f"{chr(65 + c)}{r}"
            if v is None:
                continue
            if isinstance(v, str):
                strings.append(v)
                cells.append(f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>')
            else:
                cells.append(f'<c r="{ref}"><v>{v}</v></c>')
        cells_xml.append(f'<row r="{r}">{"".join(cells)}</row>')
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>'
                                      f'<sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml" Type="worksheet"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}">' + "".join(f"<si><t>{s}</t></si>" for s in strings)
                   + "</sst>")
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{main}"><sheetData>{"".join(cells_xml)}</sheetData>'
                                               "</worksheet>")
    return buf.getvalue()


def test_workbook_first_sheet(spark, tmp_folder):
    write(tmp_folder, "book.xlsx", _workbook([["name", "count", "code"], ["a", 3, "012"], ["b", 5, None],
                                             [None, None, None]]))
    df = files.load_file(spark, os.path.join(tmp_folder, "book.xlsx"))
    got = sorted((r["name"], r["count"], r["code"]) for r in df.collect())
    assert dict(df.dtypes)["count"] == "bigint" and dict(df.dtypes)["code"] == "string"
    assert got == [("a", 3, "012"), ("b", 5, None)]


def test_csv_with_byte_order_mark(spark, tmp_folder):
    path = write(tmp_folder, "bom.csv", "﻿name,n\nA,1\n".encode("utf-8"))
    df = files.load_file(spark, path)
    assert df.columns == ["name", "n"] and df.first()["n"] == 1


def test_empty_text_files_are_decoded_too(spark, tmp_folder):
    for name, data in {"1 a.txt": b"", "2.txt": b"text", "3.txt": b"\xef\xbb\xbf"}.items():
        with open(os.path.join(tmp_folder, name), "wb") as f:
            f.write(data)
    got = sorted((os.path.basename(r["path"]), r["encoding"], r["text"]) for r in files.decode_files(spark, tmp_folder).collect())
    assert got == [("1 a.txt", "utf-8", ""), ("2.txt", "utf-8", "text"), ("3.txt", "utf-8", "")]


def test_keys_are_replaced_within_shared_folders(spark, tmp_folder):
    wh = Warehouse(spark, tmp_folder)
    wh.replace_keys(spark.range(200).selectExpr("id % 100 AS k", "id AS v"), "cells", "k", buckets=4)
    wh.replace_keys(spark.createDataFrame([(3, -1), (500, -2)], "k long, v long"), "cells", "k", buckets=4)
    got = {(r["k"], r["v"]) for r in wh.read("cells").collect()}
    assert got == {(i % 100, i) for i in range(200) if i % 100 != 3} | {(3, -1), (500, -2)}
    assert len([x for x in os.listdir(wh.path("cells")) if x.startswith("bucket=")]) <= 4


def test_lines_of_a_csv_file_are_shared_out_unless_values_have_line_breaks(spark, tmp_folder):
    kinds = {}
    for name, text in {"plain": 'a,b\n1,"x ""y"""\n2,z\n', "broken": 'a,b\n1,"x\n7,y"\n2,z\n'}.items():
        path = os.path.join(tmp_folder, f"{name}.csv")
        with open(path, "w") as f:
            f.write(text)
        kinds[name] = [(r.column, r.type) for r in files.discover_schema(spark, path, name).collect()]
        assert files.one_line_records(spark, path) == (name == "plain")
    assert kinds["plain"] == kinds["broken"] == [("a", "integer"), ("b", "string")]


def test_encoded_files_are_read_once(spark, tmp_folder):
    for i, data in enumerate(["é".encode(), "é".encode("cp1252"), b""]):
        with open(os.path.join(tmp_folder, f"{i}.txt"), "wb") as f:
            f.write(data)
    decoded = files.decode_files(spark, tmp_folder)
    assert sorted((r.path[-5:], r.encoding, r.text) for r in decoded.collect()) == [("0.txt", "utf-8", "é"), ("1.txt", "cp1252", "é"), ("2.txt", "utf-8", "")]
    assert not [f for f in decoded.inputFiles() if f.endswith(".txt")]
