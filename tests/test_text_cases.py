"""Text cleaning, naive Bayes and abbreviation rules on hand-built sentences."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from metroframe.operators import text as tx


def test_clean_text(spark):
    df = spark.createDataFrame([("Well-designed 2 GW!",), ("  Naïve   café  ",), ("",), (None,)], "t string")
    got = [r[0] for r in df.select(tx.clean_text(F.col("t"))).collect()]
    assert got == ["welldesigned gw", "nave caf", "", None]


def test_tokens_and_bigrams(spark):
    df = spark.createDataFrame([("a bb cc dd",)], "s string")
    toks = tx.tokens(F.col("s"))
    got = df.select(toks.alias("toks"), tx.bigrams(toks).alias("pairs")).first()
    assert got["toks"] == ["bb", "cc", "dd"] and got["pairs"] == ["bb cc", "cc dd"]


def test_naive_bayes_priors_for_unseen_words(spark):
    docs = spark.createDataFrame([(1, "housing", "flat rent flat"), (2, "housing", "rent lease"),
                                  (3, "transport", "train bus")], "doc long, label string, text string")
    cleaned = docs.select("doc", "label", tx.tokens(tx.clean_text(F.col("text"))).alias("_t"))
    tf = tx.term_counts(cleaned, "doc", F.col("_t"))
    vocab = tx.top_vocabulary(tf, 500)
    idf = tx.idf_table(tf, vocab, 3)
    w = tx.tfidf(tf, idf)
    priors, probs = tx.nb_fit(w, docs.select("doc", "label"), vocab, 0.1)
    new = spark.createDataFrame([(9, "zebra"), (10, "train")], "doc long, text string")
    ntf = tx.term_counts(new.select("doc", tx.tokens(tx.clean_text(F.col("text"))).alias("_t")), "doc", F.col("_t"))
    pred = {r["doc"]: r for r in tx.nb_predict(tx.nb_log_posteriors(tx.tfidf(ntf, idf), new.select("doc"), priors,
                                                                     probs)).collect()}
    assert pred[9]["probabilities"]["housing"] == pytest.approx(2 / 3, abs=1e-4)
    assert pred[9]["predicted"] == "housing"
    assert pred[10]["predicted"] == "transport"
    assert sum(pred[10]["probabilities"].values()) == pytest.approx(1.0, abs=1e-3)


def test_classification_report_zero_denominators(spark):
    pred = spark.createDataFrame([("a", "a"), ("a", "a"), ("b", "a")], "label string, predicted string")
    got = {(r["label"], r["metric"]): r["value"] for r in tx.classification_report(pred, ["a", "b"]).collect()}
    assert got[("b", "precision")] == 0.0 and got[("b", "f1")] == 0.0
    assert got[("a", "recall")] == 1.0 and got[("all", "accuracy")] == pytest.approx(2 / 3)


def test_expand_abbreviations(spark):
    mapping = {"govt": "government", "info": "information", "approx": "approximately", "w/": "with"}
    rows = [("Govt info: approx $5%",), ("govts informal w/ info-desk",), ("see w/out",), ("(govt)",)]
    df = spark.createDataFrame(rows, "c string")
    got = [r[0] for r in df.select(tx.expand_abbreviations(F.col("c"), mapping)).collect()]
    assert got == ["government information: approximately $5%", "govts informal with info-desk", "see w/out",
                   "(government)"]


def test_ngram_top_terms(spark):
    docs = spark.createDataFrame([(1, "alpha beta alpha"), (2, "beta gamma"), (3, "")], "text_id long, text string")
    got = tx.ngram_top_terms(docs, "text_id", "text", 3).collect()
    assert {r["text_id"] for r in got} == {1, 2}
    first = [r for r in got if r["text_id"] == 1 and r["rank"] == 1][0]
    assert first["term"] == "alpha"
