"""File sources and sinks: CSV, JSON, Parquet, workbooks and text files in any encoding.

Readers return lazy DataFrames; nothing is parsed on the driver.  CSV is
written and read with RFC 4180 quoting (doubled quotes, quoted line breaks)
and without trimming, so text such as postal codes with leading zeros and
padded names round-trips unchanged.
"""

from __future__ import annotations

import os
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metroframe.session import settings
from metroframe.sources.tables import stored
from metroframe.sources.workbooks import read_workbooks, workbook_files

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Header CSV files with doubled quotes; nulls become empty fields."""
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_csv_text(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """CSV files read back with every column as text."""
    reader = spark.read.options(**CSV_OPTIONS)
    if columns is not None:
        reader = reader.schema(T.StructType([T.StructField(c, T.StringType()) for c in columns]))
    return reader.csv(path)


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)


def csv_export(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as header CSV files under ``path`` and return the files read back as text."""
    write_csv(df, path)
    return read_csv_text(df.sparkSession, path, df.columns)


def format_round_trip(df: DataFrame, folder: str) -> DataFrame:
    """Parquet, then JSON Lines, then header CSV, each in its own folder; read back with the source schema."""
    spark = df.sparkSession
    parquet_dir, json_dir, csv_dir = (os.path.join(folder, n) for n in ("parquet", "json", "csv"))
    df.write.mode("overwrite").parquet(parquet_dir)
    spark.read.parquet(parquet_dir).write.mode("overwrite").option("ignoreNullFields", "false").json(json_dir)
    write_csv(spark.read.schema(df.schema).json(json_dir), csv_dir)
    return read_csv_typed(spark, csv_dir, df.schema)


def partition_reload(df: DataFrame, path: str, partition: str, value: str | None = None) -> None:
    """Write ``df`` partitioned by ``partition``; with ``value``, replace only that partition.

    Uses dynamic partition overwrite, so a reload of one month rewrites that
    month's folder and leaves the others untouched.  Rows are brought together
    by partition value first, so that a folder gets a few files, and more only
    where it is large.
    """
    writer_df = df if value is None else df.where(F.col(partition) == value)
    (writer_df.hint("rebalance", partition).write.mode("overwrite").option("partitionOverwriteMode", "dynamic" if value is not None else "static")
     .partitionBy(partition).parquet(path))


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned table with its declared schema (no type guessing of folder names)."""
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])


# --- schema discovery ----------------------------------------------------------

INT_TEXT = r"^[+-]?\d+$"
NUM_TEXT = r"^(?i)([+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|[+-]?inf(inity)?)$"
BOOL_TEXT = r"^(?i)(true|false)$"


def one_line_records(spark: SparkSession, path: str) -> bool:
    """Whether no value of the CSV files under ``path`` goes on in the next line, as no line leaves a quote open."""
    line = F.col("value")
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    # A line of white space is a record only for the reader of long values.
    blank = line.rlike(r"^[\x00-\x20]+$")
    return spark.read.text(path).agg(F.count_if((quotes % 2 == 1) | blank)).first()[0] == 0


def discover_schema(spark: SparkSession, path: str, stream: str) -> DataFrame:
    """Name and kind (integer, number, boolean, string) of each column of a header CSV file.

    One aggregation counts, per column, the non-empty values and how many of
    them look like whole numbers, numbers or booleans; a kind holds when all
    non-empty values agree.  An all-empty column is a string.  Many tasks share
    a large file, unless it holds values with line breaks.
    """
    df = spark.read.options(**CSV_OPTIONS | {"multiLine": str(not one_line_records(spark, path)).lower()}).csv(path)
    aggs = []
    for i, c in enumerate(df.columns):
        v = F.col(f"`{c}`")
        filled = v.isNotNull() & (v != "")
        aggs += [
            F.count_if(filled).alias(f"n{i}"),
            F.count_if(filled & v.rlike(INT_TEXT)).alias(f"i{i}"),
            F.count_if(filled & v.rlike(NUM_TEXT)).alias(f"f{i}"),
            F.count_if(filled & v.rlike(BOOL_TEXT)).alias(f"b{i}"),
        ]
    summary = df.agg(*aggs)
    rows = []
    for i, c in enumerate(df.columns):
        n = F.col(f"n{i}")
        kind = (F.when(n == 0, "string").when(F.col(f"i{i}") == n, "integer").when(F.col(f"f{i}") == n, "number")
                .when(F.col(f"b{i}") == n, "boolean").otherwise("string"))
        rows.append(F.struct(F.lit(stream).alias("stream"), F.lit(i).cast("int").alias("ordinal"),
                             F.lit(c).alias("column"), kind.alias("type")))
    return summary.select(F.inline(F.array(*rows)))


# --- record messages -----------------------------------------------------------


def record_envelope(df: DataFrame, stream: str) -> DataFrame:
    """RECORD messages of every row plus a final STATE bookmark holding the row count.

    NaN and null become JSON null; null fields are kept in the record.
    """
    clean = df.select(*[
        F.nanvl(F.col(f.name), F.lit(None).cast("double")).alias(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else F.col(f.name)
        for f in df.schema.fields
    ])
    now = F.current_timestamp()
    records = clean.select(
        F.lit("RECORD").alias("type"), F.lit(stream).alias("stream"),
        F.to_json(F.struct(*clean.columns), {"ignoreNullFields": "false"}).alias("record"),
        now.alias("time_extracted"),
    )
    state = clean.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("STATE").alias("type"), F.lit(stream).alias("stream"),
        F.to_json(F.struct(F.create_map(F.lit("bookmarks"), F.create_map(
            F.lit(stream), F.create_map(F.lit("row_count"), F.col("n")))).alias("m"))["m"]).alias("record"),
        now.alias("time_extracted"),
    )
    return records.unionByName(state)


def load_records(messages: DataFrame, schema: T.StructType) -> DataFrame:
    """Keep RECORD messages and parse them back into rows of ``schema``."""
    return messages.where(F.col("type") == "RECORD").select(F.from_json("record", schema).alias("r")).select("r.*")


# --- uploaded files ------------------------------------------------------------


def _is_empty(spark: SparkSession, path: str) -> bool:
    return spark.read.format("binaryFile").load(path).where(F.col("length") > 0).isEmpty()


def tolerant_csv(spark: SparkSession, path: str) -> DataFrame:
    """Header CSV with inferred types, falling back step by step.

    Strict parse; else skip malformed lines; else, when a single column
    results, sniff the delimiter from the header line; failing all, one
    ``raw_text`` column.  Leading-zero codes stay text.  Empty input is an
    error.
    """
    if _is_empty(spark, path):
        raise ValueError(f"empty file: {path}")
    base = dict(CSV_OPTIONS, inferSchema="true", preferDate="false", timestampFormat="yyyy-MM-dd'T'HH:mm:ss")

    def read(mode: str, sep: str = ",") -> DataFrame:
        df = spark.read.options(**base).option("mode", mode).option("sep", sep).csv(path)
        df.schema
        return keep_leading_zeros(spark, path, df, sep, mode)

    try:
        df = read("FAILFAST")
        df.count()
    except Exception:
        try:
            df = read("DROPMALFORMED")
        except Exception:
            df = None
    if df is not None and len(df.columns) == 1:
        header = spark.read.text(path).first()[0]
        for sep in (";", "\t", "|"):
            if sep in header:
                df = read("DROPMALFORMED", sep)
                break
    if df is None:
        return spark.read.text(path).withColumnRenamed("value", "raw_text")
    return df


def keep_leading_zeros(spark: SparkSession, path: str, df: DataFrame, sep: str, mode: str) -> DataFrame:
    """Re-read as text any inferred numeric column whose text has a leading zero (codes such as postal codes)."""
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.IntegerType, T.LongType, T.DoubleType))]
    if not numeric:
        return df
    text = spark.read.options(**CSV_OPTIONS).option("sep", sep).csv(path)
    flags = text.agg(*[F.count_if(F.col(f"`{c}`").rlike(r"^0\d")).alias(str(i)) for i, c in enumerate(numeric)]).first()
    as_text = [c for i, c in enumerate(numeric) if flags[str(i)] > 0]
    if not as_text:
        return _widen_ints(df)
    schema = T.StructType([T.StructField(f.name, T.StringType() if f.name in as_text else f.dataType) for f in df.schema])
    return _widen_ints(spark.read.options(**CSV_OPTIONS).option("mode", mode).option("sep", sep).schema(schema).csv(path))


def _widen_ints(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f"`{f.name}`").cast("bigint").alias(f.name) if isinstance(f.dataType, T.IntegerType)
                       else F.col(f"`{f.name}`") for f in df.schema.fields])


def read_json_file(spark: SparkSession, path: str) -> DataFrame:
    """A whole JSON document (array of objects) or JSON Lines."""
    first = spark.read.text(path).where(F.trim("value") != "").first()
    multi = first is not None and first[0].lstrip().startswith("[")
    return _widen_ints(spark.read.option("multiLine", str(multi).lower()).json(path))


def load_file(spark: SparkSession, path: str) -> DataFrame:
    """Read an uploaded file by its suffix: JSON, JSON Lines, workbook, else CSV."""
    lower = path.lower()
    if lower.endswith((".json", ".jsonl", ".ndjson")):
        return read_json_file(spark, path)
    if lower.endswith(".xlsx"):
        return read_workbooks(workbook_files(spark, path))
    return tolerant_csv(spark, path)


# --- encodings -----------------------------------------------------------------

ENCODINGS = ["utf-8", "utf-8-sig", "cp1252", "latin-1"]
#: What opening a file costs, in bytes read; by Spark's own 4 MB a task gets 32 small files at most.
OPEN_COST = 64 * 1024


def decode_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode each file under ``path`` by the first encoding that works.

    Valid UTF-8 is recognised in the JVM; only the remaining files are
    decoded in a vectorised Python function over their bytes.  Each file is
    read once, and the texts are stored.  Spark reads no rows for files without
    content, so those come from the list of files.
    """
    @F.pandas_udf("struct<encoding:string,text:string>")
    def fallback(content: pd.Series) -> pd.DataFrame:
        enc, text = [], []
        for raw in content:
            for e in ENCODINGS:
                try:
                    t = raw.decode(e)
                except (UnicodeDecodeError, AttributeError):
                    continue
                enc.append(e)
                text.append(t[1:] if t.startswith("\ufeff") else t)
                break
        return pd.DataFrame({"encoding": enc, "text": text})

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    utf8 = F.is_valid_utf8(F.col("content"))
    decoded = F.when(utf8, F.struct(F.lit("utf-8").alias("encoding"),
                                    F.regexp_replace(F.decode("content", "UTF-8"), "^\ufeff", "").alias("text")))
    texts = files.select("path", F.coalesce(decoded, fallback("content")).alias("d")).select("path", "d.encoding", "d.text")
    with settings(spark, {"spark.sql.files.openCostInBytes": str(OPEN_COST)}):
        texts = stored(texts, "decoded-texts")
    # The driver holds this list in any case, as Spark lists all files before it reads them.
    listed = spark.createDataFrame([(unquote(f),) for f in files.inputFiles()], "path string")
    plain = F.regexp_replace("path", "^file:/+", "/")
    seen = texts.select(plain.alias("name"))
    empty = listed.withColumn("name", plain).join(seen, "name", "left_anti")
    return texts.union(empty.select("path", F.lit(ENCODINGS[0]), F.lit("")))
