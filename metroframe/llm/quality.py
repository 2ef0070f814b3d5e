"""Document quality by hierarchical empirical Bayes.

A classifier judges each text.  Labelled documents also tell how good a site and its sections are: a section's
rate shrinks towards its site's, and a site's towards the global one, the more the fewer labels it has.  Both
kinds of evidence multiply as odds.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metroframe.llm.tables import map_batches, read_documents, utf8_buffer, written

#: Labelled texts that the classifier learns from, chosen by a hash of their ids.
SAMPLE_TEXTS = 20_000
#: Shares of a text: kinds of bytes, then its words.
FEATURES = ["small letters", "capitals", "digits", "full stops and commas", "other marks", "distinct words", "commonest word", "log words"]
_KIND = np.full(128, 4, np.int64)
_KIND[[9, 10, 13, 32]] = 5  # white space counts as nothing
_KIND[97:123], _KIND[65:91], _KIND[48:58], _KIND[[44, 46]] = 0, 1, 2, 3
_KIND = np.concatenate([_KIND, np.zeros(128, np.int64)])


@dataclass
class Classifier:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray


def features(column: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` for each text."""
    data, offsets = utf8_buffer(column)
    out = np.zeros((len(column), len(FEATURES)))
    for i, text in enumerate(column.to_pylist()):
        kinds = np.bincount(_KIND[data[offsets[i] : offsets[i + 1]]], minlength=6)[:5]
        out[i, :5] = kinds / max(kinds.sum(), 1)
        words = (text or "").lower().split()
        if words:
            counts = np.unique(np.fromiter(map(hash, words), np.int64, len(words)), return_counts=True)[1]
            # A long text repeats common words, so distinct words are held against the square root of all.
            out[i, 5:] = min(len(counts) / np.sqrt(len(words)) / 5, 2), counts.max() / len(words), np.log1p(len(words))
    return out


def _expand(x: np.ndarray) -> np.ndarray:
    """Features, their squares and a constant."""
    return np.concatenate([x, x**2, np.ones((len(x), 1))], axis=1)


def train(x: np.ndarray, y: np.ndarray, steps: int = 25) -> Classifier:
    """Ridge logistic regression by Newton's method."""
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
    z = _expand(np.clip((x - mean) / scale, -5, 5))
    weights = np.zeros(z.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(z @ weights, -30, 30)))
        slope = z.T @ (p - y) + weights
        bend = (z * (p * (1 - p))[:, None]).T @ z + np.eye(len(weights))
        weights = weights - np.linalg.solve(bend, slope)
    return Classifier(mean, scale, weights)


def text_scores(model: Classifier, x: np.ndarray) -> np.ndarray:
    z = _expand(np.clip((x - model.mean) / model.scale, -5, 5))
    return 1 / (1 + np.exp(-np.clip(z @ model.weights, -12, 12)))


def site_rates(labelled: DataFrame, site: str, section: str) -> tuple[DataFrame, float]:
    """Share of good documents in each section after shrinking it twice, and the global share.

    ``labelled`` has ``good`` (0 or 1).  How strongly rates shrink is fitted to how much they differ beyond chance.
    """
    sections = labelled.groupBy(F.col(site).alias("site"), F.col(section).alias("section")).agg(F.count("*").alias("n"), F.sum("good").alias("k"))
    sites = sections.groupBy("site").agg(F.sum("n").alias("site_n"), F.sum("k").alias("site_k"))
    total = sites.agg(F.sum("site_n").alias("n"), F.sum("site_k").alias("k")).first()
    rate = (total["k"] + 1) / (total["n"] + 2) if total["n"] else 0.5
    site_rate = (F.col("site_k") + strength(sites, "site_k", "site_n", F.lit(rate)) * rate) / (F.col("site_n") + strength(sites, "site_k", "site_n", F.lit(rate)))
    sites = sites.select("site", site_rate.alias("site_rate"))
    both = sections.join(sites, sections["site"].eqNullSafe(sites["site"])).drop(sites["site"])
    weight = strength(both, "k", "n", F.col("site_rate"))
    return both.select("site", "section", "site_rate", ((F.col("k") + weight * F.col("site_rate")) / (F.col("n") + weight)).alias("section_rate")), rate


def strength(groups: DataFrame, k: str, n: str, mean: Column) -> float:
    """How many labels the prior of a group is worth, by the method of moments; 2 to 10,000."""
    row = groups.select(F.col(k), F.col(n), mean.alias("m")).agg(
        F.sum(F.pow(F.col(k) - F.col(n) * F.col("m"), F.lit(2))).alias("seen"),
        F.sum(F.col(n) * F.col("m") * (1 - F.col("m"))).alias("chance"),
        F.sum(F.col(n) * (F.col(n) - 1) * F.col("m") * (1 - F.col("m"))).alias("room"),
    ).first()
    within = (row["seen"] - row["chance"]) / row["room"] if row["room"] else 0.0
    return float(np.clip(1 / within - 1, 2, 10_000)) if within > 0 else 10_000.0


def document_quality(docs: DataFrame, labels: DataFrame, site: str = "source", section: str = "lang") -> DataFrame:
    """``doc_id``, ``text_score``, ``site_rate``, ``section_rate``, ``score`` (0 to 1) and ``kept`` (0.5 or more).

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1).  A site or section without labels, or a null one, takes the
    rate of what it belongs to.  Texts without words score 0.  Without any labels every other text scores 0.5.
    """
    good = labels.where("quality IN (0, 1)").groupBy("doc_id").agg(F.max("quality").cast("long").alias("good"))
    labelled = docs.select("doc_id", F.col(site).cast("string"), F.col(section).cast("string"), F.col("text").cast("string")).join(good, "doc_id")
    rates, rate = site_rates(labelled.drop("text"), site, section)
    rates = written(rates, "site-rates")  # Spark then knows its size, and a site with very many documents needs no shuffle where it is small
    sample = labelled.select("text", "good").where("text IS NOT NULL")
    known = good.count()
    if known > SAMPLE_TEXTS:
        sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.lit(1_000_000 * SAMPLE_TEXTS // known)).select("text", "good").where("text IS NOT NULL")

    def measure(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(features(batch.column(0))), pa.list_(pa.float64())), batch.column(1)], ["x", "good"])

    rows = map_batches(sample, measure, "x array<double>, good long").collect()
    y = np.array([r["good"] for r in rows], float)
    model = train(np.array([r["x"] for r in rows]), y) if len(set(y)) == 2 else None

    def judge(batch: pa.RecordBatch) -> pa.RecordBatch:
        x = features(batch.column(3))
        score = text_scores(model, x) if model else np.full(len(x), rate)
        return pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(np.where(x[:, -1] > 0, score, 0.0))], ["doc_id", "site", "section", "text_score"])

    chosen = docs.select(F.col("doc_id").cast("long"), F.col(site).cast("string").alias("site"), F.col(section).cast("string").alias("section"), F.col("text").cast("string"))
    judged = map_batches(chosen, judge, "doc_id long, site string, section string, text_score double")
    sites = rates.groupBy("site").agg(F.first("site_rate").alias("site_rate")).where("site IS NOT NULL")
    sections = rates.select("site", "section", "section_rate").where("site IS NOT NULL AND section IS NOT NULL")
    joined = judged.join(sites, "site", "left").join(sections, ["site", "section"], "left")
    joined = joined.withColumn("site_rate", F.coalesce("site_rate", F.lit(rate))).withColumn("section_rate", F.coalesce("section_rate", "site_rate"))
    odds = lambda c: F.col(c) / (1 - F.col(c))
    both = odds("text_score") * odds("section_rate") / F.lit(rate / (1 - rate))
    score = F.when(F.col("text_score") > 0, both / (1 + both)).otherwise(0.0)
    return joined.select("doc_id", "text_score", "site_rate", "section_rate", score.alias("score"), (score >= 0.5).alias("kept"))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, with each source as a site and its languages as sections."""
    return document_quality(read_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))
