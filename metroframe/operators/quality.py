"""Data quality: integrity checks, domain rules, schema checks and key reports.

Each check fuses its counts into a single aggregation over its table and
returns result rows ``(table_name, check, column, observed, status)``.  Only
the one aggregated row per table is turned into result rows; no table data
reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metroframe.functions.columns import key_text
from metroframe.sources.tables import dealt

RESULT_SCHEMA = "table_name string, check string, column string, observed bigint, status string"


def _null_or_nan(df: DataFrame, c: str) -> F.Column:
    dt = df.schema[c].dataType
    if isinstance(dt, (T.DoubleType, T.FloatType)):
        return F.col(c).isNull() | F.isnan(c)
    return F.col(c).isNull()


def _rows(table: str, items: list[tuple[str, str | None, F.Column, F.Column]]) -> list[F.Column]:
    return [
        F.struct(
            F.lit(table).alias("table_name"), F.lit(check).alias("check"), F.lit(column).cast("string").alias("column"),
            observed.cast("long").alias("observed"), status.alias("status"),
        )
        for check, column, observed, status in items
    ]


def table_integrity(df: DataFrame, table: str, required: list[str]) -> DataFrame:
    """Row and column counts and nulls in required columns, in one scan."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(required)
    ]
    summary = df.agg(*aggs)
    ncols = len(df.columns)
    items = [
        ("row_count", None, F.col("_rows"), F.lit("pass")),
        ("column_count", None, F.lit(ncols), F.lit("pass")),
    ]
    for i, c in enumerate(required):
        n = F.col(f"_null_{i}")
        items.append(("nulls", c, n, F.when(n == 0, "pass").otherwise("warn")))
    return summary.select(F.inline(F.array(*_rows(table, items))))


def resale_domain_rules(df: DataFrame, table: str = "resale_raw", min_towns: int = 5) -> DataFrame:
    """Resale rules: positive prices, areas in (0, 300], a town on every row, enough towns."""
    summary = df.agg(
        F.count_if(F.col("resale_price") <= 0).alias("_price"),
        F.count_if((F.col("floor_area_sqm") <= 0) | (F.col("floor_area_sqm") > 300)).alias("_area"),
        F.count_if(F.col("town").isNull() | (F.col("town") == "")).alias("_town"),
        F.count_distinct("town").alias("_towns"),
    )

    def fail_if_any(c):
        return F.when(F.col(c) == 0, "pass").otherwise("fail")

    items = [
        ("non_positive_price", "resale_price", F.col("_price"), fail_if_any("_price")),
        ("invalid_area", "floor_area_sqm", F.col("_area"), fail_if_any("_area")),
        ("missing_town", "town", F.col("_town"), fail_if_any("_town")),
        ("town_diversity", "town", F.col("_towns"), F.when(F.col("_towns") >= min_towns, "pass").otherwise("warn")),
    ]
    return summary.select(F.inline(F.array(*_rows(table, items))))


def read_error(spark: SparkSession, table: str, message: str) -> DataFrame:
    return spark.createDataFrame([(table, "read", None, None, "error")], RESULT_SCHEMA)


def validation_suite(
    spark: SparkSession,
    loaders: dict[str, Callable[[], DataFrame]],
    required: dict[str, list[str]],
    rules: dict[str, Callable[[DataFrame, str], DataFrame]] | None = None,
) -> DataFrame:
    """Integrity checks per table plus domain rules; one table's failure does not stop the rest.

    ``loaders`` maps a table name to a function returning its DataFrame; a
    table that cannot be read gives one ``read`` row with status ``error``.
    """
    parts = []
    for table, load in loaders.items():
        try:
            df = load()
            checks = table_integrity(df, table, required.get(table, []))
            if rules and table in rules:
                checks = checks.unionByName(rules[table](df, table))
            # A damaged file shows only when it is read; the result has a row for each check.
            parts.append(spark.createDataFrame(checks.collect(), checks.schema))
        except Exception as exc:
            parts.append(read_error(spark, table, str(exc)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validate_frame(spark: SparkSession, df: DataFrame, expected: list[str], max_null_share: float = 0.5) -> DataFrame:
    """Missing expected columns, emptiness and mostly-null columns; one ``ok`` row when clean."""
    schema = "kind string, column string, observed double, valid boolean"
    present = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(_null_or_nan(df, c)).alias(f"_n{i}") for i, c in enumerate(present)],
    ).first()
    rows = counts["_rows"]
    issues = [("missing_column", c, None) for c in expected if c not in present]
    if rows == 0:
        issues.append(("empty", None, None))
    else:
        for i, c in enumerate(present):
            share = counts[f"_n{i}"] / rows
            if share > max_null_share:
                issues.append(("mostly_null", c, float(share)))
    if not issues:
        return spark.createDataFrame([("ok", None, None, True)], schema)
    return spark.createDataFrame([(k, c, o, False) for k, c, o in issues], schema)


FAMILIES = {
    "int": (T.ByteType, T.ShortType, T.IntegerType, T.LongType),
    "float": (T.FloatType, T.DoubleType),
    "string": (T.StringType, T.VarcharType, T.CharType),
    "timestamp": (T.TimestampType, T.TimestampNTZType),
    "bool": (T.BooleanType,),
}


def schema_match(spark: SparkSession, df: DataFrame, expected: dict[str, str]) -> DataFrame:
    """Columns whose type is not of the expected family; absent columns are ``MISSING``."""
    schema = "column string, expected string, actual string, valid boolean"
    fields = {f.name: f.dataType for f in df.schema.fields}
    bad = []
    for name, family in expected.items():
        if name not in fields:
            bad.append((name, family, "MISSING"))
        elif not isinstance(fields[name], FAMILIES.get(family, ())):
            bad.append((name, family, fields[name].simpleString()))
    if not bad:
        return spark.createDataFrame([(None, None, None, True)], schema)
    return spark.createDataFrame([(c, e, a, False) for c, e, a in bad], schema)


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per table plus a ``_total`` row with the sum and the number of tables."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    counts = counts.withColumn("table_count", F.lit(None).cast("int"))
    total = counts.agg(
        F.lit("_total").alias("table_name"),
        F.sum("row_count").cast("long").alias("row_count"),
        F.count(F.lit(1)).cast("int").alias("table_count"),
    )
    return counts.unionByName(total)


KEY_SCHEMA = "table_name string, constraint_name string, kind string, key_value string, count bigint"


def key_report(df: DataFrame, table: str, constraint: str, key: list[str]) -> DataFrame:
    """Duplicate key values and rows with a null key part."""
    has_null = F.lit(False)
    for k in key:
        has_null = has_null | F.col(k).isNull()
    grouped = dealt(df.select(*key)).groupBy(*key).agg(F.count(F.lit(1)).alias("count"))
    dups = grouped.where(F.col("count") > 1).select(
        F.lit(table).alias("table_name"), F.lit(constraint).alias("constraint_name"), F.lit("duplicate").alias("kind"),
        key_text(key).alias("key_value"), F.col("count").cast("long").alias("count"),
    )
    nulls = df.where(has_null).agg(F.count(F.lit(1)).alias("count")).where("count > 0").select(
        F.lit(table).alias("table_name"), F.lit(constraint).alias("constraint_name"), F.lit("null_key").alias("kind"),
        F.lit(None).cast("string").alias("key_value"), F.col("count").cast("long").alias("count"),
    )
    return dups.unionByName(nulls)


def orphan_report(fact: DataFrame, dim: DataFrame, table: str, constraint: str, fk: str) -> DataFrame:
    """Fact rows whose id has no dimension row, counted per id."""
    missing = fact.select(fk).join(dim.select(fk).distinct(), fk, "left_anti")
    return missing.groupBy(fk).agg(F.count(F.lit(1)).alias("count")).select(
        F.lit(table).alias("table_name"), F.lit(constraint).alias("constraint_name"), F.lit("orphan").alias("kind"),
        F.col(fk).cast("string").alias("key_value"), F.col("count").cast("long").alias("count"),
    )
