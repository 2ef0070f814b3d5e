"""License notices in documents, found by diagonal voting.

Each pair of neighbouring words votes for the template that holds it and for the place where that template
would start.  Votes for neighbouring places of one template merge, and the words there are compared with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metroframe.llm.tables import read_documents
from metroframe.llm.words import gram_hash, words

#: Phrases that count wherever their words stand, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Notices that may differ in a few letters, and some of them in whole words.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "you may not use this file except in compliance with the license": "apache",
    "redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "licensed under cc by 4 0": "cc-by",
    "all rights reserved": "reserved",
}
#: Pairs of these words stand in any text and don't vote.
COMMON_WORDS = {"a", "and", "are", "in", "is", "it", "of", "or", "the", "this", "to", "under", "with", "you"}
#: Share of a notice's letters that may differ.
MOST_CHANGED = 0.05
#: Words that may be missing, added or replaced in the notices of a label; in short notices a word makes another license.
WORD_CHANGES = {"mit": 2, "apache": 1, "gpl": 2, "bsd": 2, "mpl": 1}
MOST_WORDS = max(WORD_CHANGES.values())
#: Words that decide what a notice says: they have to be the same, none more and none less.
DECISIVE = ["affero", "except", "gnu", "granted", "lesser", "library", "mozilla", "never", "no", "not", "permitted", "prohibited", "with", "without"]


def word_letters(notices: dict[str, str]) -> dict[str, str]:
    """A letter for each word of the notices, so that an edit distance counts words; decisive ones get A to Z."""
    others = sorted({w for text in notices for w in text.split(" ")} - set(DECISIVE))
    return {w: chr(65 + i) for i, w in enumerate(DECISIVE)} | {w: chr(0x4E00 + i) for i, w in enumerate(others)}


def template_pairs(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """One row for each voting pair of words of each template: its hash and its place."""
    rows, letters = [], word_letters(notices)
    for text, label in [*phrases.items(), *notices.items()]:
        w = text.split(" ")
        places = [i for i in range(len(w) - 1) if text in phrases or not COMMON_WORDS >= {w[i], w[i + 1]}]
        code, changes = ("", 0) if text in phrases else ("".join(letters[x] for x in w), WORD_CHANGES.get(label, 0))
        rows += [(w[i], w[i + 1], text, label, text in phrases, i, len(w), len(places), code, changes) for i in places]
    names = "a string, b string, template string, label string, exact boolean, place int, n_template int, n_votes int, code string, changes int"
    return spark.createDataFrame(rows, names).withColumn("pair", F.xxhash64("a", "b")).drop("a", "b")


def word_changes(near: Column, code: Column) -> Column:
    """The fewest changed words (``n``) between ``code`` and a part of ``near``, and how far that part is ``moved``.

    ``near`` has MOST_WORDS more words than ``code`` on either side.  Without the same decisive words, ``n`` is large.
    """
    decisive = lambda c: F.regexp_replace(c, "[^A-Z]", "")
    found = []
    for i in range(2 * MOST_WORDS + 1):
        for j in range(2 * MOST_WORDS + 1):
            part = F.substring(near, F.lit(i + 1), F.length(code) + (j - i))
            n = F.when(decisive(part) == decisive(code), F.levenshtein(part, code)).otherwise(1000)
            found.append(F.struct(n.alias("n"), F.lit(abs(i - MOST_WORDS)).alias("far"), F.lit(i - MOST_WORDS).alias("moved")))
    return F.array_min(F.array(*found))


def license_spans(docs: DataFrame, phrases: dict[str, str] | None = None, notices: dict[str, str] | None = None) -> DataFrame:
    """``doc_id``, ``n_words`` and each license found there: ``template``, ``label``, ``exact``, ``first_word``, ``similarity``.

    A document without any gives one row of nulls, and so does a null or empty text.  Documents with the same id
    count as one.
    """
    notices = NOTICES if notices is None else notices
    pairs = template_pairs(docs.sparkSession, PHRASES if phrases is None else phrases, notices)
    # The pair 0 stands for the document itself, so that it stays in the result without a second reading.
    itself = docs.sparkSession.range(1).select(F.lit(0).cast("long").alias("pair"))
    pairs = pairs.unionByName(itself, allowMissingColumns=True)
    texts = docs.select("doc_id", words("text").alias("words")).withColumn("n_words", F.size("words"))
    places = texts.select("*", F.explode(F.sequence(F.lit(-1), F.greatest(F.col("n_words") - 2, F.lit(-1)))).alias("at"))
    places = places.withColumn("pair", F.when(F.col("at") < 0, F.lit(0)).otherwise(gram_hash("words", "at", 2)))
    # The templates are a fixed list, so they can go to every task.
    votes = places.join(F.broadcast(pairs), "pair").withColumn("start", F.col("at") - F.col("place"))
    there = F.array_join(F.slice("words", F.greatest(F.col("start"), F.lit(0)) + 1, F.col("n_template")), " ")
    letters = F.create_map(*[F.lit(x) for pair in word_letters(notices).items() for x in pair])
    around = F.sequence(F.col("start") - MOST_WORDS, F.col("start") + F.col("n_template") + MOST_WORDS - 1)
    near = F.array_join(F.transform(around, lambda i: F.coalesce(F.try_element_at(letters, F.get("words", i)), F.lit("?"))), "")
    near = F.when(F.col("changes") > 0, near)
    kept = ["template", "label", "exact", "n_votes", "code", "changes", "start"]
    diagonals = votes.select("doc_id", "n_words", *kept, there.alias("there"), near.alias("near")).groupBy("doc_id", *kept).agg(
        F.max("n_words").alias("n_words"), F.count("*").alias("votes"), F.max("there").alias("there"), F.max("near").alias("near")
    )
    # A word too many or too few moves the rest of a notice to the next diagonal.
    order = Window.partitionBy("doc_id", "template").orderBy("start")
    apart = F.coalesce(F.col("exact") | (F.col("start") - F.lag("start").over(order) > 2), F.lit(True))
    groups = diagonals.withColumn("group", F.sum(apart.cast("int")).over(order))
    spans = groups.groupBy("doc_id", "template", "label", "exact", "n_votes", "code", "changes", "group").agg(
        F.max("n_words").alias("n_words"), F.sum("votes").alias("votes"), F.max_by(F.struct("start", "there", "near"), F.struct("votes", -F.col("start"))).alias("best")
    )
    enough = F.col("votes") * 2 >= F.col("n_votes")
    spans = spans.withColumn("by_word", F.when(enough & (F.col("changes") > 0), word_changes(F.col("best.near"), F.col("code"))))
    by_word = F.coalesce(F.col("by_word.n") <= F.col("changes"), F.lit(False))
    alike = 1 - F.levenshtein("best.there", "template") / F.length("template")
    right = F.when(F.col("exact"), F.col("best.there") == F.col("template")).otherwise(enough & (by_word | (alike >= 1 - MOST_CHANGED)))
    first = F.col("best.start") + F.when(by_word, F.col("by_word.moved")).otherwise(0)
    alike = F.greatest(alike, F.when(by_word, 1 - F.col("by_word.n") / F.length("code")))
    return spans.where(F.col("template").isNull() | right).select(
        "doc_id", "n_words", "template", "label", "exact", F.greatest(first, F.lit(0)).alias("first_word"), F.greatest(alike, F.lit(0.0)).alias("similarity")
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses named in every document: counts and places of the fixed phrases, and all labels."""
    spans = license_spans(read_documents(spark, folder))
    labels = lambda c: F.array_join(F.array_sort(F.collect_set(c)), ",")
    return spans.groupBy("doc_id").agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.count_if("exact").alias("n_base"),
        F.min(F.when(F.col("exact"), F.col("first_word"))).cast("long").alias("first_word"),
        F.max(F.when(F.col("exact"), F.col("first_word"))).cast("long").alias("last_word"),
        labels(F.when(F.col("exact"), F.col("label"))).alias("base_labels"),
        labels(F.col("label")).alias("labels"),
        F.coalesce(F.max("similarity"), F.lit(0.0)).alias("score"),
    )
