"""Exact copies: the index alone, updates with withdrawals, and whole tables against grouping by text."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from metroframe.llm.exact_copies import CuckooIndex, copies_of_texts, text_digests, updated_index

DOCS = "doc_id long, text string, sha256 string"


def test_index_keeps_all_entries_while_it_grows():
    index, digests = CuckooIndex(2), [hashlib.sha256(str(i).encode()).digest() for i in range(5000)]
    for digest in digests:
        assert index.find(digest) < 0
        index.insert((digest,))
    for digest in digests[::2]:
        index.delete(index.find(digest))
    assert index.size == 2500
    assert [index.find(x) >= 0 for x in digests] == [i % 2 == 1 for i in range(5000)]


def test_equal_marks_are_told_apart_by_the_stored_digest():
    index = CuckooIndex(2)
    first, second = b"\1" * 31 + b"a", b"\1" * 31 + b"b"
    index.insert((first,))
    assert index.find(first) >= 0 and index.find(second) < 0


def test_groups_equal_grouping_by_text(spark):
    texts = ["same"] * 400 + ["", None, " ", "Same", "é" * 200_000, "é" * 200_000] + [f"text {i % 70}" for i in range(200)]
    rows = [(i * 7 % 1009, t, "own column") for i, t in enumerate(texts)]
    got = {r["doc_id"]: r for r in copies_of_texts(spark.createDataFrame(rows, DOCS).repartition(5)).collect()}
    groups = {}
    for key, text, _ in rows:
        groups.setdefault(text or "", []).append(key)
    assert len(got) == len(rows)
    for text, keys in groups.items():
        for key in keys:
            assert tuple(got[key])[1:] == (max(keys), len(keys), key == max(keys), hashlib.sha256(text.encode()).hexdigest())


def test_one_row_stays_where_ids_repeat_or_are_null(spark):
    rows = spark.createDataFrame([(1, "a", ""), (1, "a", ""), (None, "a", ""), (None, "b", ""), (None, "b", "")], DOCS)
    got = copies_of_texts(rows).groupBy("text_sha256").agg(F.sum(F.col("kept").cast("int")).alias("n"), F.max("keep_id").alias("id"), F.max("group_size").alias("size"))
    assert sorted((r["n"], r["id"] or 0, r["size"]) for r in got.collect()) == [(1, 0, 2), (1, 1, 3)]


def test_no_documents(spark):
    assert copies_of_texts(spark.createDataFrame([], DOCS)).count() == 0


@pytest.mark.parametrize("again", [False, True])
def test_withdrawn_texts_count_as_new_when_they_return(spark, again):
    digests = lambda *rows: text_digests(spark.createDataFrame(rows, "doc_id long, text string"))
    stored = updated_index(digests((1, "a"), (2, "a"), (3, "b")))
    added = digests((9, "a"), (4, "c")) if again else digests((4, "c"))
    got = updated_index(added, stored, withdrawn=digests((0, "a"), (0, "never seen")))
    want = [(3, 1), (4, 1), (9, 1)] if again else [(3, 1), (4, 1)]
    assert sorted((r["doc_id"], r["copies"]) for r in got.collect()) == want
