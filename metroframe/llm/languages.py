"""Language identification by error-correcting output codes.

Each language has a codeword.  A linear classifier over hashed three-byte sequences predicts each bit, and a
text gets the language whose codeword costs the least logistic loss.  A close runner-up marks it as ambiguous.
A text whose byte sequences are rarer than those of labelled texts is in none of the languages.  Rarity is an average
over the text, so a text in several languages is no rarer than its parts, while its loss can be as high as noise's.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroframe.llm.tables import map_batches, read_documents, slices, unique_name, utf8_buffer

BINS = 4096
#: Texts to learn from, over all languages; each language gives an equal share, or all it has.
SAMPLE_TEXTS = 4000
UNDETERMINED = "und"
#: A text is ambiguous if its language is less likely than this.
SURE = 0.6
#: Rarity, in bits, that a text of one byte sequence may have above the bound; it shrinks with the root of their number.
SHORT_TEXT_BITS = 8.0
#: Bits that a text may be rarer than nearly all labelled ones.
SPARE_BITS = 1.0

_FOLD = np.full(256, 32, np.uint8)  # marks, digits and white space count as blanks
_FOLD[97:123] = _FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


@dataclass
class Model:
    languages: list[str]
    codes: np.ndarray  # languages x bits, 1 or -1
    weights: np.ndarray  # bins x bits
    bias: np.ndarray
    trust: np.ndarray  # of each bit, by its hits on the sample
    rarity: np.ndarray  # of each bin, in bits
    most_rarity: float  # of a text in a known language


def features(column: pa.Array) -> np.ndarray:
    """One row for each text: its hashed three-byte sequences, as square roots of their shares."""
    data, offsets = utf8_buffer(column)
    data = np.concatenate([_FOLD[data], [32, 32]]).astype(np.uint32)
    key = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
    bins = ((key * np.uint32(2654435761)) >> np.uint32(20)).astype(np.int64)
    bins[key == 0x202020] = BINS
    out = np.zeros((len(column), BINS), np.float32)
    for i, (start, end) in enumerate(zip(offsets[:-1], offsets[1:])):
        out[i] = np.bincount(bins[start : max(start, end - 2)], minlength=BINS + 1)[:BINS]
    return np.sqrt(out / np.maximum(out.sum(axis=1, keepdims=True), 1))


def codewords(n: int, seed: int = 0) -> np.ndarray:
    """Codewords of ``n`` languages as rows of 1 and -1: all splits for a few, else the best of random codes."""
    if n <= 5:
        columns = [c for c in product([1, -1], repeat=n) if c[0] == 1 and -1 in c]
        return np.array(columns, np.float32).reshape(-1, n).T
    rng, bits = np.random.default_rng(seed), int(np.ceil(10 * np.log2(n)))
    tries = [rng.choice([-1.0, 1.0], (n, bits)).astype(np.float32) for _ in range(50)]
    return max(tries, key=lambda c: -(c @ c.T - 2 * bits * np.eye(n)).max())


def bin_rarity(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Bits of each bin over texts with features ``x``; every language in ``y`` counts the same."""
    shares = [np.square(x[y == k]).mean(axis=0) for k in np.unique(y)]
    return -np.log2(np.maximum(np.mean(shares, axis=0) if shares else np.zeros(x.shape[1]), 1e-6)).astype(np.float32)


def text_rarity(x: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Average bits of each text, less what chance may add where it has few different sequences."""
    shares = np.square(x)
    return shares @ rarity - SHORT_TEXT_BITS * np.sqrt(np.square(shares).sum(axis=1))


def rarity_bound(x: np.ndarray, y: np.ndarray) -> float:
    """A rarity that labelled texts of every language stay below, each half judged by the other."""
    half = np.zeros(len(y), int)
    for k in np.unique(y):
        half[y == k] = np.arange((y == k).sum()) % 2
    found = np.zeros(len(y))
    for k in (0, 1):
        found[half == k] = text_rarity(x[half == k], bin_rarity(x[half != k], y[half != k]))
    return SPARE_BITS + max(float(np.quantile(found[y == k], 0.999)) for k in np.unique(y))


def train(x: np.ndarray, languages: list[str], y: np.ndarray, steps: int = 120) -> Model:
    """Logistic regression for each bit, all bits at once, by gradient steps with momentum."""
    codes = codewords(len(languages))
    goal, weights, bias = codes[y], np.zeros((x.shape[1], codes.shape[1]), np.float32), np.zeros(codes.shape[1], np.float32)
    share = np.bincount(y, minlength=len(languages))[y]
    share = (1 / share / len(languages))[:, None].astype(np.float32)  # rare languages count as much as common ones
    speed, rate = np.zeros_like(weights), 8.0
    for _ in range(steps):
        pull = goal * share / (1 + np.exp(np.clip(goal * (x @ weights + bias), -30, 30)))
        speed = 0.9 * speed + x.T @ pull - 1e-5 * weights
        weights += rate * speed
        bias += pull.sum(axis=0)
    hits = ((x @ weights + bias) * goal > 0).mean(axis=0)
    return Model(languages, codes, weights, bias, np.maximum(2 * hits - 1, 0.01), bin_rarity(x, y), rarity_bound(x, y))


def decode(model: Model, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The index of the language whose codeword loses least, and its likelihood among all."""
    loss = (np.logaddexp(0, -margins[:, None, :] * model.codes[None]) * model.trust).sum(axis=2)
    likely = np.exp(loss.min(axis=1, keepdims=True) - loss)
    return loss.argmin(axis=1), 1 / likely.sum(axis=1)


def fit(labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> Model:
    """Learn from rows with ``doc_id``, ``text`` and ``lang``; rows without text or language are left out.

    At most about ``sample_texts`` whole texts are used, chosen by a hash of their ids.
    """
    known = labelled.select("doc_id", F.col("text").cast("string"), F.col("lang").cast("string")).where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = sorted(known.groupBy("lang").count().collect())
    if not counts:
        return Model([], np.zeros((0, 0)), np.zeros((BINS, 0)), np.zeros(0), np.zeros(0), np.zeros(BINS), 0.0)
    each = sample_texts / len(counts)
    share = F.create_map(*[F.lit(v) for lang, n in counts for v in (lang, min(1.0, each / n))])
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000).limit(2 * sample_texts)

    def sparse(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [features(batch.column(0)[i : i + 1])[0] for i in range(batch.num_rows)]
        bins = [np.flatnonzero(r).astype("<u2") for r in rows]
        values = [r[b].astype("<f4").tobytes() for r, b in zip(rows, bins)]
        return pa.RecordBatch.from_arrays([batch.column(1), pa.array([b.tobytes() for b in bins]), pa.array(values)], ["lang", "bins", "shares"])

    rows = map_batches(chosen.select("text", "lang"), sparse, "lang string, bins binary, shares binary").collect()
    languages = sorted({r["lang"] for r in rows})
    x = np.zeros((len(rows), BINS), np.float32)
    for i, r in enumerate(rows):
        x[i, np.frombuffer(r["bins"], "<u2")] = np.frombuffer(r["shares"], "<f4")
    return train(x, languages, np.array([languages.index(r["lang"]) for r in rows]))


def classify(model: Model, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The nearest language of each text, its likelihood, and whether the text is like those of any known language."""
    names, scores, fits = [], [], []
    for start, end in slices(texts, 4_000_000):
        for j in range(start, end, 512):
            x = features(texts[j : min(end, j + 512)])
            best, score = decode(model, x @ model.weights + model.bias)
            names += [model.languages[b] for b in best]
            scores.append(score)
            fits.append(text_rarity(x, model.rarity) <= model.most_rarity)
    return names, np.concatenate(scores), np.concatenate(fits)


def with_letters(docs: DataFrame) -> DataFrame:
    """``docs`` and, as the last column, whether ``text`` has a letter."""
    return docs.select("*", F.coalesce(F.col("text").cast("string").rlike(r"\p{L}"), F.lit(False)).alias(unique_name("letters")))


def predict(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``; only the whole ``text`` is looked at.

    Every text with a letter gets the nearest known language.  Texts that are null or hold no letter get ``und``
    with score 0, and so do all if the model knows no language.  Columns of these names in ``docs`` are replaced.
    """
    docs = docs.drop("lang_pred", "score", "ambiguous")
    i = docs.columns.index("text")

    def label(batch: pa.RecordBatch) -> pa.RecordBatch:
        letters = np.array(batch.column(batch.num_columns - 1).to_pylist(), bool) & bool(model.languages)
        names, scores = [UNDETERMINED] * len(letters), np.zeros(len(letters))
        if letters.any():
            found, likely, _ = classify(model, batch.column(i))
            names, scores = [n if ok else UNDETERMINED for n, ok in zip(found, letters)], np.where(letters, likely, 0.0)
        columns = [*batch.columns[:-1], pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(scores < SURE)]
        return pa.RecordBatch.from_arrays(columns, [f"c{k}" for k in range(len(columns))])

    # Positions stand for names here, so that repeated or odd names do no harm.
    types = [f.dataType.simpleString() for f in docs.schema] + ["string", "double", "boolean"]
    found = map_batches(with_letters(docs), label, ", ".join(f"c{k} {t}" for k, t in enumerate(types)))
    return found.toDF(*docs.columns, "lang_pred", "score", "ambiguous")


def in_known_languages(docs: DataFrame, model: Model) -> DataFrame:
    """The rows of ``docs`` whose text has letters and is like the texts of a known language, or of several.

    ``lang`` becomes the nearest language of the text, whatever it was before.
    """
    docs = docs.withColumn("lang", F.col("lang").cast("string"))
    i, k = docs.columns.index("text"), docs.columns.index("lang")

    def choose(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        letters = np.array(batch.column(batch.num_columns - 1).to_pylist(), bool) & bool(model.languages)
        if not letters.any():
            return None
        names, _, fits = classify(model, batch.column(i))
        batch = batch.set_column(k, batch.schema.field(k).name, pa.array(names, pa.string()))
        return batch.select(range(batch.num_columns - 1)).filter(pa.array(letters & fits))

    return map_batches(with_letters(docs), choose, docs.schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document; a quarter of them, fixed by their ids, takes no part in learning."""
    docs = read_documents(spark, folder)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = fit(docs.where(~held_out))
    return predict(docs.select("doc_id", "text", held_out.alias("held_out")), model).select("doc_id", "held_out", "lang_pred", "score", "ambiguous")
