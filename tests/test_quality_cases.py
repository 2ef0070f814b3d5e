"""Data quality checks on hand-built tables: boundaries and empty input."""

from __future__ import annotations

from metroframe.operators import quality


def test_exactly_half_null_passes(spark):
    df = spark.createDataFrame([(1, None), (2, "x")], "a long, b string")
    out = quality.validate_frame(spark, df, ["a", "b"]).collect()
    assert [(r["kind"], r["valid"]) for r in out] == [("ok", True)]


def test_missing_column_and_mostly_null(spark):
    df = spark.createDataFrame([(1, None), (2, None), (3, "x")], "a long, b string")
    kinds = {(r["kind"], r["column"]) for r in quality.validate_frame(spark, df, ["a", "b", "c"]).collect()}
    assert kinds == {("missing_column", "c"), ("mostly_null", "b")}


def test_empty_table(spark):
    df = spark.createDataFrame([], "a long")
    assert [r["kind"] for r in quality.validate_frame(spark, df, ["a"]).collect()] == ["empty"]


def test_domain_rules_boundaries(spark):
    rows = [(300.0, 1.0, "A"), (300.5, 1.0, "B"), (50.0, 0.0, "C"), (50.0, 1.0, ""), (None, None, None)]
    df = spark.createDataFrame(rows, "floor_area_sqm double, resale_price double, town string")
    got = {r["check"]: (r["observed"], r["status"]) for r in quality.resale_domain_rules(df).collect()}
    assert got["invalid_area"] == (1, "fail")
    assert got["non_positive_price"] == (1, "fail")
    assert got["missing_town"] == (2, "fail")
    assert got["town_diversity"] == (4, "warn")


def test_schema_match(spark):
    df = spark.createDataFrame([(1, "x", 1.0)], "month int, town string, resale_price double")
    got = {r["column"]: r["actual"] for r in quality.schema_match(
        spark, df, {"month": "int", "town": "string", "resale_price": "float", "postal": "string"}).collect()}
    assert got == {"postal": "MISSING"}


def test_key_report_duplicates_and_nulls(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b")], "k long, v string")
    got = {(r["kind"], r["key_value"], r["count"]) for r in quality.key_report(df, "t", "pk", ["k"]).collect()}
    assert got == {("duplicate", "1", 2), ("null_key", None, 1)}
