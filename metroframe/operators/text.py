"""Text: cleaning, TF-IDF, naive Bayes and logistic-regression classifiers, n-grams, abbreviations.

Documents become long rows ``(doc, term, tf)`` by ``explode`` and a
``groupBy``; every later step is a join or an aggregation over those rows.
The vocabulary is capped at a fixed number of terms (500 or 300), so it and
the per-class term weights have a proven size bound and are broadcast.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StopWordsRemover
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def clean_text(c: Column) -> Column:
    """Lower case, keep only a-z and white space, collapse white space runs, trim."""
    lowered = F.lower(c)
    letters = F.regexp_replace(lowered, r"(?U)[^a-z\s]", "")
    return F.trim(F.regexp_replace(letters, r"(?U)\s+", " "))


def english_stop_words() -> list[str]:
    """Spark's built-in English stop-word list."""
    return StopWordsRemover.loadDefaultStopWords("english")


def tokens(clean: Column, stop_words: list[str] | None = None) -> Column:
    """Words of two or more letters of cleaned text, minus ``stop_words``."""
    words = F.filter(F.split(clean, " "), lambda w: F.length(w) >= 2)
    if stop_words:
        stops = F.array(*[F.lit(s) for s in stop_words])
        words = F.filter(words, lambda w: ~F.array_contains(stops, w))
    return words


def bigrams(toks: Column) -> Column:
    """Adjacent token pairs joined by a blank."""
    return F.transform(F.slice(toks, 1, F.greatest(F.size(toks) - 1, F.lit(0))),
                       lambda t, i: F.concat_ws(" ", t, F.element_at(toks, i + 2)))


def term_counts(docs: DataFrame, doc: str, terms: Column) -> DataFrame:
    """Long rows (doc, term, tf)."""
    return (docs.select(F.col(doc).alias("doc"), F.explode(terms).alias("term"))
            .groupBy("doc", "term").agg(F.count(F.lit(1)).alias("tf")))


def top_vocabulary(tf: DataFrame, size: int) -> DataFrame:
    """The ``size`` most frequent terms by corpus count (ties by term), with a 0-based index."""
    totals = tf.groupBy("term").agg(F.sum("tf").alias("_n"))
    top = totals.orderBy(F.col("_n").desc(), F.col("term")).limit(size)
    return top.select("term", (F.row_number().over(Window.orderBy(F.col("_n").desc(), F.col("term"))) - 1)
                      .alias("index"))


def idf_table(tf: DataFrame, vocab: DataFrame, n_docs) -> DataFrame:
    """Smoothed idf per vocabulary term: ln((1 + n) / (1 + df)) + 1."""
    df_counts = tf.join(F.broadcast(vocab), "term").groupBy("term", "index").agg(F.count(F.lit(1)).alias("df"))
    return df_counts.select("term", "index", (F.log((F.lit(n_docs) + 1) / (F.col("df") + 1)) + 1).alias("idf"))


def tfidf(tf: DataFrame, idf: DataFrame) -> DataFrame:
    """L2-normalised tf x idf rows (doc, term, index, weight) over the vocabulary."""
    raw = tf.join(F.broadcast(idf), "term").select("doc", "term", "index", (F.col("tf") * F.col("idf")).alias("w"))
    norms = raw.groupBy("doc").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("_norm"))
    return raw.join(norms, "doc").select("doc", "term", "index", (F.col("w") / F.col("_norm")).alias("weight"))


def split_holdout(df: DataFrame, key: str, fraction: float, seed: int = 42) -> Column:
    """True for held-out rows: a seeded hash of the key, so copies of a key share a side."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(10000))
    return bucket < int(round(fraction * 10000))


# --- multinomial naive Bayes ------------------------------------------------------


def nb_fit(weights: DataFrame, labels: DataFrame, vocab: DataFrame, alpha: float = 0.1):
    """Class log priors and per-class term log probabilities from TF-IDF rows.

    ``labels`` is (doc, label).  Returns (priors: label, log_prior;
    term_probs: label, term, log_prob) covering every class and every
    vocabulary term, smoothed by ``alpha``.
    """
    counts = labels.groupBy("label").agg(F.count(F.lit(1)).alias("_docs"))
    n = labels.count()
    priors = counts.select("label", F.log(F.col("_docs") / F.lit(n)).alias("log_prior"))
    class_terms = (weights.join(labels, "doc").groupBy("label", "term").agg(F.sum("weight").alias("_s")))
    grid = _label_term_grid(priors.select("label"), vocab)
    full = grid.join(class_terms, ["label", "term"], "left").fillna(0.0, subset=["_s"])
    v = vocab.count()
    totals = full.groupBy("label").agg(F.sum("_s").alias("_t"))
    probs = full.join(totals, "label").select(
        "label", "term", F.log((F.col("_s") + alpha) / (F.col("_t") + alpha * v)).alias("log_prob"))
    return priors, probs


def _label_term_grid(labels: DataFrame, vocab: DataFrame) -> DataFrame:
    """Every (label, term) pair: the vocabulary has a fixed size, so it is collected as a literal array."""
    terms = [r["term"] for r in vocab.select("term").collect()]
    return labels.select("label", F.explode(F.array(*[F.lit(t) for t in terms])).alias("term")) if terms \
        else labels.select("label", F.lit(None).cast("string").alias("term")).where("false")


def nb_log_posteriors(weights: DataFrame, docs: DataFrame, priors: DataFrame, probs: DataFrame) -> DataFrame:
    """Joint log likelihood per (doc, label); a doc without vocabulary terms gets the priors."""
    labels = [r["label"] for r in priors.select("label").orderBy("label").collect()]
    scored = (weights.join(F.broadcast(probs), "term").groupBy("doc", "label")
              .agg(F.sum(F.col("weight") * F.col("log_prob")).alias("_ll")))
    every = docs.select("doc", F.explode(F.array(*[F.lit(lab) for lab in labels])).alias("label"))
    return (every.join(scored, ["doc", "label"], "left").join(F.broadcast(priors), "label")
            .select("doc", "label", (F.col("log_prior") + F.coalesce(F.col("_ll"), F.lit(0.0))).alias("jll")))


def nb_predict(jll: DataFrame) -> DataFrame:
    """Predicted class (highest posterior, ties to the alphabetically first) and class probabilities."""
    per_doc = Window.partitionBy("doc")
    top = F.max("jll").over(per_doc)
    shifted = jll.withColumn("_e", F.exp(F.col("jll") - top))
    probs = shifted.withColumn("p", F.col("_e") / F.sum("_e").over(per_doc))
    return probs.groupBy("doc").agg(
        F.min_by("label", F.struct(-F.col("jll"), F.col("label"))).alias("predicted"),
        F.map_from_entries(F.collect_list(F.struct("label", F.round("p", 4)))).alias("probabilities"),
    )


def top_terms(probs: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most probable terms per class, ties by term."""
    w = Window.partitionBy("label").orderBy(F.col("log_prob").desc(), F.col("term"))
    return probs.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).select(
        "label", F.concat(F.lit("top_term_"), F.col("_r").cast("string")).alias("metric"),
        F.lit(None).cast("double").alias("value"), "term")


def classification_report(pred: DataFrame, labels: list[str]) -> DataFrame:
    """Per label precision, recall, f1 and support; ``all`` rows: accuracy, macro f1, weighted f1.

    ``pred`` has (label, predicted).  A zero denominator gives 0.
    """
    n = F.count(F.lit(1))
    counts = pred.agg(
        n.alias("_n"), F.count_if(F.col("label") == F.col("predicted")).alias("_ok"),
        *[F.count_if(F.col("label") == lab).alias(f"s{i}") for i, lab in enumerate(labels)],
        *[F.count_if(F.col("predicted") == lab).alias(f"p{i}") for i, lab in enumerate(labels)],
        *[F.count_if((F.col("predicted") == lab) & (F.col("label") == lab)).alias(f"t{i}")
          for i, lab in enumerate(labels)],
    )
    rows = []

    def safe(a, b):
        return F.when(b > 0, a / b).otherwise(F.lit(0.0))

    f1s = []
    for i, lab in enumerate(labels):
        tp, sup, prd = F.col(f"t{i}"), F.col(f"s{i}"), F.col(f"p{i}")
        prec, rec = safe(tp, prd), safe(tp, sup)
        f1 = safe(2 * prec * rec, prec + rec)
        f1s.append((f1, sup))
        for metric, value in (("precision", prec), ("recall", rec), ("f1", f1), ("support", sup.cast("double"))):
            rows.append(F.struct(F.lit(lab).alias("label"), F.lit(metric).alias("metric"),
                                 value.cast("double").alias("value")))
    total = F.col("_n")
    macro = sum(f for f, _ in f1s) / F.lit(float(len(labels))) if labels else F.lit(0.0)
    weighted = safe(sum(f * s for f, s in f1s), total) if labels else F.lit(0.0)
    for metric, value in (("accuracy", safe(F.col("_ok"), total)), ("macro_f1", macro), ("weighted_f1", weighted)):
        rows.append(F.struct(F.lit("all").alias("label"), F.lit(metric).alias("metric"), value.cast("double").alias("value")))
    return counts.select(F.inline(F.array(*rows)))


# --- logistic regression on dense TF-IDF vectors -----------------------------------


def dense_features(weights: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """One dense feature vector per doc from its (index, weight) rows; missing terms are 0."""
    per_doc = weights.groupBy("doc").agg(F.map_from_entries(F.collect_list(F.struct("index", "weight"))).alias("_m"))
    full = docs.join(per_doc, "doc", "left")
    arr = F.transform(F.sequence(F.lit(0), F.lit(size - 1)),
                      lambda i: F.coalesce(F.element_at(F.col("_m"), i), F.lit(0.0)).cast("double"))
    return full.select("*", array_to_vector(F.when(F.col("_m").isNotNull(), arr)
                                            .otherwise(F.array_repeat(F.lit(0.0), size))).alias("features")).drop("_m")


def logistic_fit(train: DataFrame, c: float = 1.0, max_iter: int = 200):
    """L2 logistic regression with inverse strength ``c`` on unstandardised features.

    The penalty ``||w||^2 / (2 C)`` on a summed loss equals Spark's
    ``regParam / 2 ||w||^2`` on the mean loss with ``regParam = 1 / (C n)``.
    """
    n = train.count()
    lr = LogisticRegression(featuresCol="features", labelCol="y", regParam=1.0 / (c * max(n, 1)),
                            elasticNetParam=0.0, standardization=False, maxIter=max_iter, tol=1e-8)
    return lr.fit(train)


# --- n-grams and abbreviations ------------------------------------------------------


def ngram_top_terms(docs: DataFrame, doc: str, text: str, k: int = 3) -> DataFrame:
    """Unigram and bigram TF-IDF (smoothed idf, L2 norm, no stop words); the top ``k`` terms per document."""
    cleaned = docs.select(F.col(doc), tokens(clean_text(F.col(text))).alias("_t"))
    terms = F.concat(F.col("_t"), bigrams(F.col("_t")))
    tf = term_counts(cleaned, doc, terms)
    n = docs.count()
    dfs = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    idf = dfs.select("term", (F.log(F.lit(float(n + 1)) / (F.col("df") + 1)) + 1).alias("idf"))
    raw = tf.join(idf, "term").select("doc", "term", (F.col("tf") * F.col("idf")).alias("w"))
    norm = raw.groupBy("doc").agg(F.sqrt(F.sum(F.col("w") ** 2)).alias("_n"))
    weighted = raw.join(norm, "doc").select("doc", "term", (F.col("w") / F.col("_n")).alias("weight"))
    w = Window.partitionBy("doc").orderBy(F.col("weight").desc(), F.col("term"))
    return weighted.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k).select(
        F.col("doc").alias(doc), "rank", "term", "weight")


# Characters that bound a word for abbreviation matching: white space or
# punctuation, except the symbols that belong to a token (/ $ % -).
_BOUNDARY = r"\s!\"#&'()*+,.:;<=>?@\[\\\]^_`{|}~"


def _quote(text: str) -> str:
    out = []
    for ch in text:
        out.append("\\" + ch if not ch.isalnum() and ch != " " else ch)
    return "".join(out)


def expand_abbreviations(c: Column, mapping: dict[str, str]) -> Column:
    """Replace whole-word, case-insensitive abbreviations by their lower-case expansion, in one pass.

    Each abbreviation is first replaced by a marker without letters, then
    markers become expansions, so an expansion is never matched again.
    """
    out = c
    items = sorted(mapping.items(), key=lambda kv: -len(kv[0]))
    for i, (abbr, _) in enumerate(items):
        pattern = f"(?i)(?<![^{_BOUNDARY}]){_quote(abbr)}(?![^{_BOUNDARY}])"
        out = F.regexp_replace(out, pattern, f"\u0001{i}\u0002")
    for i, (_, full) in enumerate(items):
        out = F.replace(out, F.lit(f"\u0001{i}\u0002"), F.lit(full.lower()))
    return out
