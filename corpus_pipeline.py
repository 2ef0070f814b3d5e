"""From raw documents to training sequences: language, near-duplicates, benchmark leaks, personal data, packing.

Each stage takes the documents that the one before it kept.  All but the last return rows of the ``documents``
table; the last returns the packed sequences with their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroframe.llm.decontamination import benchmark_matches
from metroframe.llm.languages import fit, in_known_languages
from metroframe.llm.near_duplicates import near_duplicate_classes
from metroframe.llm.packing import pack_documents, sequences
from metroframe.llm.pii import redacted
from metroframe.llm.tables import unique_name, written


def numbered_rows(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number for each row, as ids may be null or repeat, and the name of its column; written, so that it stays the same."""
    row = unique_name("row")
    return written(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-rows"), row


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Set ``lang`` to the language of each text and drop texts in none that labels name; texts in more than one stay."""
    return in_known_languages(docs, fit(docs))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near-duplicates, the one with the smallest id."""
    rows, row = numbered_rows(docs)
    classes = near_duplicate_classes(rows.select(F.col(row).alias("doc_id"), "text")).select(F.col("doc_id").alias(row), "class_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", row)
    kept = rows.select(row, "doc_id").join(classes, row).groupBy("class_id").agg(F.min_by(row, order).alias(row))
    return rows.join(kept, row, "left_semi").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    rows, row = numbered_rows(docs)
    matches = benchmark_matches(rows.select(F.col(row).alias("doc_id"), "text"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return rows.join(matches.select(F.col("doc_id").alias(row)).distinct(), row, "left_anti").select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data and secrets in the texts by their kind."""
    return redacted(docs)


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the token ids of the documents into sequences, each of one language."""
    return sequences(pack_documents(docs, kind="lang"))


STAGES = [
    ("language identification", known_languages),
    ("near-duplicate removal", one_of_each),
    ("benchmark decontamination", without_benchmarks),
    ("personal data removal", without_personal_data),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each starts from the files that the one before it wrote."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
