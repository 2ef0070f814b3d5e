"""HTML and JSON extraction on hand-written pages with broken markup."""

from __future__ import annotations

import datetime as dt
import io
import json
import zipfile

import pytest
from pyspark.sql import functions as F

from metroframe.sources import web

SCHEMA = "page_id long, url string, fetched_at timestamp, status int, content_type string, body string"
T0 = dt.datetime(2024, 1, 1)

# A page made up for the test, with deliberately broken markup (unclosed cells, a script).
PAGE = """<html><body><nav><a href='/datasets'>Nav</a></nav><main><h1>Title</h1>
<p>See <a href='../archive/x.html'> the <b>archive</b> </a> and <a href='/datasets/1'>one</a>,
<a href='/datasets/1'>again</a>, <a href='mailto:a@b.example'>mail</a>, <a href='#top'>top</a>.</p>
<table><thead><tr><th> Name </th><th>Value ($)</th><th>Empty</th></tr></thead>
<tbody><tr><td>A<td>1,200</td><td></td></tr><tr><td><span>B</span></td><td>$3</td><td></td></tr>
<tr><td></td><td></td><td></td></tr><tr><td>C</td><td>n/a</td><td></td></tr></tbody></table>
<script>var x = '<p>hidden</p>';</script></main><footer><p>Footer</p></footer></body></html>"""


@pytest.fixture()
def pages(spark):
    rows = [
        (1, "https://Data.Example/reports/page.html", T0, 200, "text/html", PAGE),
        (1, "https://Data.Example/reports/page.html", T0, 200, "text/html", PAGE),
        (2, "https://api.example/v1", T0, 200, "application/json",
         '{"result": {"records": [{"b": 1, "a": 2}, 5, {"c": null}]}, "next": null}'),
        (3, "https://api.example/v2", T0, 200, "application/json", '{"status": "ok", "count": 3}'),
        (4, "https://api.example/v3", T0, 200, "application/json", '[{"x": 1}]'),
        (5, "http://files.example:8080/missing", T0, 500, None, None),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_links_resolved_deduped_filtered(spark, pages):
    got = web.page_links(pages, "datasets|archive").orderBy("position").collect()
    assert [r["url"] for r in got] == ["https://Data.Example/datasets", "https://Data.Example/archive/x.html",
                                       "https://Data.Example/datasets/1"]
    assert got[1]["text"] == "the archive" and got[2]["text"] == "one" and got[0]["total"] == 3


def test_page_text_skips_hidden_parts(spark, pages):
    texts = [r["text"] for r in web.page_text(pages).orderBy("position").collect()]
    assert texts[0] == "Title" and "Footer" not in texts and not any("hidden" in t for t in texts)
    assert "A" in texts and "1,200" in texts


def test_table_cleaning_and_kinds(spark, pages):
    inv = {r["column"]: r for r in web.table_inventory(pages).collect()}
    assert set(inv) == {"Name", "Value ($)"}
    assert inv["Name"]["rows"] == 3 and inv["Name"]["columns"] == 2
    assert inv["Value ($)"]["kind"] == "text"
    cells = {(r["row_index"], r["column"]): r["value"] for r in web.table_cells(pages, 20, 0).collect()}
    assert cells[(1, "Name")] == "B" and cells[(0, "Value ($)")] == "1,200"


def test_json_records_under_result_and_root(spark, pages):
    got = sorted((r["page_id"], r["record_index"], r["record"]) for r in web.json_records(pages).collect())
    assert got == [(2, 0, '{"b":1,"a":2}'), (2, 2, '{"c":null}'), (4, 0, '{"x":1}')]
    assert [r["page_id"] for r in web.non_tabular(pages).collect()] == [3]


def test_known_domain(spark, pages):
    got = {r["page_id"]: (r["host"], r["known"]) for r in web.known_domain(pages, ["data.example"]).collect()}
    assert got[1] == ("data.example", True) and got[5] == ("files.example", False)


def test_url_fetch_and_load_with_given_fetcher(spark):
    from metroframe.sources import urls

    # Responses made up for the test; no request leaves the process.
    bodies = {"https://h.example/a.json": (200, "application/json", '{"data": [{"k": 1}, {"k": 2}]}'),
              "https://h.example/b.csv": (200, "text/csv", "x,y\n1,2\n3,4\n"),
              "https://h.example/c": (500, None, None)}
    urls_df = spark.createDataFrame([(u,) for u in [*bodies, "ftp://h.example/d"]], "url string")
    responses = urls.fetch(urls_df, lambda u: bodies[u]).withColumn("page_id", F.monotonically_increasing_id())
    records, report = urls.load_responses(responses)
    got = {r["url"]: (r["format"], r["rows_loaded"], r["error"]) for r in report.collect()}
    assert got["https://h.example/a.json"] == ("json", 2, None)
    assert got["https://h.example/b.csv"] == ("csv", 2, None)
    assert got["https://h.example/c"][2] == "fetch failed" and got["ftp://h.example/d"][2] == "fetch failed"
    assert records.count() == 4


def test_downloaded_files_of_every_format(spark):
    from metroframe.sources import urls

    book = io.BytesIO()
    with zipfile.ZipFile(book, "w") as z:
        main = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
        rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
        z.writestr("xl/workbook.xml", f'<workbook {main} xmlns:r="{rel}"><sheets><sheet name="s" sheetId="1" r:id="r1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                                                 '<Relationship Id="r1" Type="t" Target="worksheets/sheet1.xml"/></Relationships>')
        cell = lambda at, text: f'<c r="{at}" t="inlineStr"><is><t>{text}</t></is></c>'
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet {main}><sheetData><row r="1">{cell("A1", "town")}{cell("B1", "value")}</row>'
                                               f'<row r="2">{cell("A2", "Elm")}<c r="B2"><v>7</v></c></row></sheetData></worksheet>')
    rows = [  # Bodies made up for the test, some of them damaged on purpose.
        ("https://h.example/a.XLSX", "application/octet-stream", book.getvalue()),
        ("https://h.example/cut.xlsx", None, book.getvalue()[:-40]),
        ("https://h.example/b", "text/plain", b'\xef\xbb\xbftown,value\r\n"Ash, ""old""\r\nhill",1\r\n\r\nOak,2,surplus\r\nFir\r\n'),
        ("https://h.example/c.json", None, b'\xef\xbb\xbf[{"town": "Yew"}]'),
        ("https://h.example/cut.json", None, b'[{"town": "Yew"}, {"to'),
        ("https://h.example/d", "text/html", b"<html></html>"),
        ("https://h.example/empty.csv", None, b"town,value\n"),
        ("ftp://h.example/e.csv", None, b"town,value\nElm,1\n"),
    ]
    responses = spark.createDataFrame([(i, url, 200, kind, body) for i, (url, kind, body) in enumerate(rows)],
                                      "page_id long, url string, status int, content_type string, body binary")
    records, report = urls.load_responses(responses)
    got = [[json.loads(r["record"]) for r in records.where(F.col("page_id") == i).orderBy("record_index").collect()] for i in range(4)]
    assert got == [[{"town": "Elm", "value": "7"}], [], [{"town": 'Ash, "old"\r\nhill', "value": "1"}, {"town": "Fir"}], [{"town": "Yew"}]]
    errors = [r["error"] for r in report.orderBy("page_id").collect()]
    assert errors == [None, "unreadable body", None, None, "no records", "unsupported body", "no records", "fetch failed"]


def test_page_text_selector(spark, pages):
    got = [r["text"] for r in web.page_text(pages, 200, "h1").collect()]
    assert got == ["Title"]


def test_broken_declarations_and_addresses_leave_the_rest_of_a_page(spark):
    # A page made up for the test, with a section of an unknown kind and an address that can't be read.
    body = "<html><body><![foo[x]]><a href='http://[x'>bad</a><a href='/good'>good</a></body></html>"
    pages = spark.createDataFrame([(1, "https://a.example/", T0, 200, "text/html", body)], SCHEMA)
    assert [r.url for r in web.page_links(pages).collect()] == ["https://a.example/good"]


def test_records_are_found_by_type_and_keep_all_digits():
    body = '{"data": "[see note]", "items": [{"a": 12345678901234567890.12345678901234567890, "b": "x\\u00e9"}, "{x", 3]}'
    assert web.record_texts(body) == (True, ['{"a":12345678901234567890.12345678901234567890,"b":"xé"}', None, None])
    assert web.record_texts('{"result": {"rows": [{}]}}') == (True, ["{}"])
    assert web.record_texts('{"a": 1}') == (True, None)
    assert web.record_texts('[{"a": NaN}]') == web.record_texts("[1") == web.record_texts(None) == (False, None)


def test_hosts_of_unusual_urls(spark):
    urls = ["http://my_host.example/x", "https://A.example/a b", "http://u:p@h.example:80?q", "mailto:a@b.example", "http:///x", None]
    got = web.known_domain(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), ["example"]).orderBy("page_id").collect()
    assert [r["host"] for r in got] == ["my_host.example", "a.example", "h.example", None, None, None]
    assert [r["known"] for r in got] == [True, True, True, False, False, False]
