"""Each operator against a brute-force version, a round trip or held-out labels, over small made-up rows."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from metroframe.llm import decontamination, embedding_duplicates, languages, licenses, near_duplicates, packing, pii, quality, repeated_passages, token_files
from metroframe.llm.tables import written
from metroframe.llm.tokens import default_tokenizer

WORDS = ["river", "stone", "market", "garden", "window", "silver", "winter", "engine", "paper", "valley", "orange", "candle", "bridge", "pocket", "mirror", "forest"]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: odd, long, copied and edited ones, with a column whose name could clash."""
    base = prose(1, 120)
    texts = [None, "", " \n\t ", "one", base, base, base.replace("river", "lake", 1), base + " end", prose(2, 9000), "été  où\n\nça  va", "a" * 5000, *[prose(i, 60) for i in range(3, 20)]]
    return spark.createDataFrame([(i, t, "en", "s", 7) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, score int")


def test_written_tables_leave_no_shuffled_rows_on_disk(spark):
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    names = lambda: set(re.findall(r"shuffle_\d+_\d+", files.getAllFiles().mkString(" ")))
    before = names()
    rows = written(spark.range(1000).repartition(4, "id"), "test-rows")
    assert names() <= before
    assert rows.count() == 1000


def test_token_files_give_back_all_ids(spark, docs, tmp_folder):
    from tokenizers import Tokenizer

    path = default_tokenizer("byte_bpe_50k.json")
    token_files.write_token_files(docs, path, f"{tmp_folder}/ids")
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_files.token_positions(token_files.read_token_files(spark, f"{tmp_folder}/ids")).collect()}
    start, tool = 0, Tokenizer.from_file(path)
    for r in docs.orderBy("doc_id").collect():
        ids = tool.encode(r.text or "", add_special_tokens=False).ids + [2]
        assert got[r.doc_id] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_code_lengths_are_optimal_within_the_limit():
    counts = np.array([1, 1, 2, 4, 8, 16, 32, 0])
    free, short = token_files.code_lengths(counts, 18), token_files.code_lengths(counts, 3)
    assert (free * counts).sum() == 2 + 4 + 8 + 16 + 32 + 64 and free[7] == 0
    assert short.max() == 3 and sum(2.0 ** -int(b) for b in short if b) <= 1


def test_packing_uses_every_id_once(spark, docs):
    pieces = written(packing.token_pieces(docs, default_tokenizer("word_bpe_49k.json")), "test-pieces")
    rows = packing.assign_sequences(pieces).toPandas()
    for _, r in rows.groupby("doc_id"):
        r = r.sort_values("start")
        assert list(r.start) == list(r.length.cumsum() - r.length) and r.length.sum() == r.doc_tokens.iloc[0]
    for _, r in rows.groupby("sequence_id"):
        r = r.sort_values("offset")
        assert list(r.offset) == list(r.length.cumsum() - r.length) and r.length.sum() <= 2048
    whole = packing.sequences(packing.assign_sequences(pieces)).toPandas()
    assert whole.n_tokens.sum() == rows.length.sum()
    assert all(len(i) == 4 * (n if n & (n - 1) == 0 else 2048) for n, i in zip(whole.n_tokens, whole.ids))


def test_training_sequences_hold_the_ids_of_all_texts(spark, docs):
    from tokenizers import Tokenizer

    tool, want = Tokenizer.from_file(default_tokenizer("word_bpe_49k.json")), Counter()
    for r in docs.collect():
        want.update([*tool.encode(r.text or "", add_special_tokens=False).ids, 1])
    got = Counter()
    for r in corpus_pipeline.training_sequences(spark, docs, "").collect():
        got.update(np.frombuffer(r.ids, "<u4")[: r.n_tokens].tolist())
    assert got == want


def test_cutting_stock_finds_the_perfect_plan():
    plan = packing.whole_plan(np.array([40, 40, 20]), np.array([3, 7, 10]), 10)
    assert sum(plan.values()) == 60


def test_near_duplicates_match_brute_force(docs):
    rows = docs.collect()

    def bag(text):
        w = (text or "").split()
        return Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else Counter()

    bags, group = {r.doc_id: bag(r.text) for r in rows}, {r.doc_id: r.doc_id for r in rows}
    for a in sorted(bags):
        for b in sorted(bags):
            if a < b and bags[a] and (bags[a] & bags[b]).total() >= 0.8 * (bags[a] | bags[b]).total():
                group = {k: min(group[a], group[b]) if v in (group[a], group[b]) else v for k, v in group.items()}
    assert {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()} == group


def test_rows_with_repeated_or_null_ids_are_filtered(spark, tmp_folder):
    item = " ".join(f"w{i}" for i in range(50))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_folder}/benchmark.parquet")
    a, b = prose(1, 80), prose(2, 80)
    rows = [(None, a), (5, a), (5, a), (4, a + " end"), (None, b), (None, b), (7, item), (7, prose(3, 80)), (None, f"{item} after it")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.one_of_each(spark, docs, tmp_folder).collect()]
    assert Counter(kept) == Counter([(4, a + " end"), (None, b), *rows[6:8]])
    clean = corpus_pipeline.without_benchmarks(spark, docs, tmp_folder).collect()
    assert Counter(map(tuple, clean)) == Counter([*rows[:6], rows[7]])


def test_signatures_estimate_weighted_jaccard():
    rng = np.random.default_rng(0)
    a, b = rng.integers(1, 30, 300), rng.integers(1, 30, 300)
    same = []
    for seed in range(60):
        h = np.random.default_rng(seed + 1).integers(0, 2**63, 300).astype(np.uint64)
        x, y = near_duplicates.signatures(np.concatenate([h, h]), np.concatenate([a, b]), np.repeat([0, 1], 300), 2)
        same.append((x == y).mean())
    assert abs(np.mean(same) - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.03


def test_repeated_passages_match_brute_force(docs):
    seen: set = set()
    want = {}
    for r in docs.orderBy("doc_id").collect():
        data = (r.text or "").encode()
        places = [i for i in range(len(data) - 49) if data[i : i + 50] in seen]
        gone = {j for i in places for j in range(i, i + 50)}
        want[r.doc_id] = bytes(b for i, b in enumerate(data) if i not in gone)
        seen |= {data[i : i + 50] for i in range(len(data) - 49)}
    assert {r.doc_id: bytes(r.kept) for r in repeated_passages.without_repeated_passages(docs).collect()} == want


def test_common_line_in_different_texts_is_spread(spark, monkeypatch):
    """The same spans as in one suffix array, without a group that holds all texts around the line."""
    line = "Subscribe to our weekly letter, it is free."
    texts = [f"{prose(i, 12)} {i % 40:03d} {line} {i % 30:03d} {prose(i + 500, 12)}" for i in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    left = lambda: {r.doc_id: bytes(r.kept) for r in repeated_passages.without_repeated_passages(docs).collect()}
    want, compare = left(), repeated_passages.compare_shard

    def limited(table):
        sizes = Counter()
        for key, text in zip(table["key"].to_pylist(), table["bytes"].to_pylist()):
            sizes[key] += len(text)
        assert max(sizes.values()) <= 2000
        return compare(table)

    monkeypatch.setattr(repeated_passages, "SHARD_BYTES", 2000)
    monkeypatch.setattr(repeated_passages, "compare_shard", limited)
    assert left() == want and any(len(want[i]) < len(t) for i, t in enumerate(texts))


def test_benchmark_items_are_found_with_small_changes(spark):
    item = " ".join(f"w{i}" for i in range(50))
    texts = [f"before {item} after", item.replace("w0 w1", "x y").upper(), item.replace("w25", "x").replace("w12", "y"), prose(5, 200), None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (2, "too short"), (3, None)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.benchmark_matches(docs, items).collect()} == {(0, 1), (1, 1)}


def test_short_benchmark_item_with_its_first_word_changed(spark):
    words = [f"w{i}" for i in range(13)]
    docs = spark.createDataFrame([(0, " ".join(["other", *words[1:]]))], "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    assert [r.similarity for r in decontamination.benchmark_matches(docs, items).collect()] == [0.8]


def test_license_labels(spark):
    texts = ["MIT license, MIT License.", "Licensed under CC BY-NC 4.0.", "the gnu general public license", "mit licenses", None]
    rows = licenses.license_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.label, r.first_word) for r in rows if r.label) == [(0, "mit", 0), (0, "mit", 2), (1, "cc-by-nc", 0), (2, "gpl", 2)]
    assert {r.doc_id: r.n_words for r in rows} == {0: 4, 1: 7, 2: 5, 3: 2, 4: 0}


def test_license_notices_with_changed_words(spark):
    mit, *_ = [t for t, label in licenses.NOTICES.items() if label == "mit"]
    bsd, *_ = [t for t, label in licenses.NOTICES.items() if label == "bsd"]
    mpl, *_ = [t for t, label in licenses.NOTICES.items() if label == "mpl"]
    right = [mit.replace("obtaining a", "obtaining"), "so " + bsd.replace("binary", "compiled binary"), mit.replace("is hereby", "hereby"), bsd]
    wrong = [bsd.replace("are", "are not"), bsd.replace("with or ", ""), mpl.replace("mozilla", "eclipse"), "licensed under cc by nc sa 4 0"]
    rows = licenses.license_spans(spark.createDataFrame(list(enumerate(right + wrong)), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.label, r.first_word) for r in rows if r.label) == [(0, "mit", 0), (1, "bsd", 1), (2, "mit", 0), (3, "bsd", 0)]


def test_personal_data_spans_and_redaction():
    # Made-up addresses and numbers; the card and the account pass their checksums.
    text = "mail a.b@example.com from 10.0.0.1 card 4111 1111 1111 1111 or +1 (555) 010-9999, GB82 WEST 1234 5698 7654 32, not 999.1.1.1 or 4111 1111 1111 1112"
    assert [k for k, *_ in pii.find_spans(text)] == ["email", "ip", "card", "phone", "iban"]
    assert pii.redact(text).startswith("mail <EMAIL> from <IP> card <CARD> or <PHONE>, <IBAN>, not 999")
    assert pii.redact(None) is None and pii.redact("") == ""


def test_long_secrets_are_redacted_to_their_end():
    secret = "a1b2c" * 60  # made up for the test
    assert pii.redact(f'token = "{secret}" and more') == 'token = "<SECRET>" and more'


def test_languages_on_unseen_texts(spark):
    kinds = {"aa": "bcd", "bb": "efg", "cc": "hij"}
    make = lambda lang, seed: " ".join("".join(random.Random(seed * 99 + i).choices(kinds[lang] + "aeo", k=5)) for i in range(30))
    rows = [(i, make(lang, i), lang) for i in range(60) for lang in kinds]
    model = languages.fit(spark.createDataFrame(rows[:120], "doc_id long, text string, lang string"))
    found = languages.predict(spark.createDataFrame([*rows[120:], (999, "12 !", None), (998, None, "aa")], "doc_id long, text string, lang string"), model).collect()
    assert all(r.lang_pred == (r.lang if r.doc_id < 900 else "und") for r in found)


def test_texts_in_no_known_language_are_dropped(spark):
    """The texts are made up: three languages of their own letters, a mix of two, and letters of none."""
    make = lambda letters, seed: " ".join("".join(random.Random(seed * 99 + i).choices(letters, k=5)) for i in range(40))
    kinds = {"aa": "bcdaeo", "bb": "efgaeo", "cc": "hijaeo"}
    rows = [(i * 3 + k, make(kinds[lang], i), lang) for i in range(60) for k, lang in enumerate(kinds)]
    odd = [(900, make(kinds["aa"], 70) + " " + make(kinds["bb"], 71), None), (901, make("klmnpqrstuvwxyz", 72), None), (902, make("бвгдежзик", 73), None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.known_languages(spark, docs, "").collect()} == {*range(180), 900}


def test_sparse_sites_shrink_towards_the_global_rate(spark):
    rows = [(i, f"s{i % 4}" if i < 400 else "rare", "x", int(i % 4 > 0) if i < 400 else 0) for i in range(401)]
    rates, rate = quality.site_rates(spark.createDataFrame(rows, "doc_id long, source string, lang string, good long"), "source", "lang")
    got = {r.site: r.section_rate for r in rates.collect()}
    assert got["s0"] < 0.1 and got["s1"] > 0.9 and 0.1 < got["rare"] < rate


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(40, 16))
    x = np.concatenate([base, base[:15] + 0.12 * rng.normal(size=(15, 16)), base[:3]])
    rows = [(i, v.tolist(), int(i % 5 == 4)) for i, v in enumerate(x)]
    odd = [(100, None, 0), (101, [0.0] * 16, 0), (102, [float("nan")] * 16, 0), (103, x[0].tolist(), None), (104, [1.0], 0)]
    got = embedding_duplicates.vector_links(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    assert {r.vec_id: r.n_links for r in got} == {i: int(n) - 1 for i, n in enumerate(near.sum(axis=1))} | {r[0]: 0 for r in odd}


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert near_duplicates.near_duplicate_classes(none).count() == 0
    assert repeated_passages.without_repeated_passages(none).count() == 0
    assert packing.pack_documents(none).count() == 0
    assert languages.predict(none, languages.fit(none)).count() == 0
    assert quality.document_quality(none, spark.createDataFrame([], "doc_id long, quality int")).count() == 0
    assert licenses.license_spans(none).count() == 0 and pii.personal_data(none).count() == 0


def test_addresses_with_very_many_zeros():
    assert pii.find_spans("0" * 5000 + "1.2.3.4")[0][:3] == ("ip", 0, 5007)
    assert [k for k, *_ in pii.find_spans("0" * 5000 + ".0.0.256")] == []


def test_secrets_in_capitals():
    # Made up for the test.
    assert pii.redact("API_KEY=abcdef123456 DB_PASSWORD: hunter2hunter2") == "API_KEY=<SECRET> DB_PASSWORD: <SECRET>"


def test_texts_in_other_languages_get_the_nearest_one(spark):
    rows = [(i, f"{'the and of' if i % 2 else 'der die und'} {i}", "en" if i % 2 else "de", 5.0) for i in range(80)]
    schema = "doc_id long, text string, lang string, score double"
    model = languages.fit(spark.createDataFrame(rows, schema))
    odd = spark.createDataFrame([(1, "Mississippi", None, 7.0), (2, "Это предложение.", None, 7.0), (3, "これは文です。", None, 7.0), (4, "1 2", None, 7.0), (5, None, None, 7.0)], schema)
    assert [r.lang_pred in ("en", "de") for r in languages.predict(odd, model).orderBy("doc_id").collect()] == [True, True, True, False, False]
    kept = languages.in_known_languages(spark.createDataFrame(rows, schema), model).collect()
    assert kept and {r.score for r in kept} == {5.0}


def test_different_texts_of_one_id_lose_only_their_own_passages(spark):
    shared, own = prose(40, 15), prose(41, 40)
    rows = [(1, shared), (5, own), (5, f"{shared} and more"), (5, f"{shared} and more"), (None, shared)]
    got = [(r.doc_id, bytes(r.kept).decode()) for r in repeated_passages.without_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert Counter(got) == Counter([(1, shared), (5, own), (5, " and more"), (5, " and more"), (None, shared)])


def test_sequences_hold_one_identified_language(spark):
    texts = {"en": "the and of", "de": "der die und"}
    rows = [(i, f"{texts[lang]} {i}", lang) for i, lang in enumerate(["en", "de"] * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    unnamed = docs.withColumn("lang", F.lit(None).cast("string"))
    found = languages.in_known_languages(unnamed, languages.fit(docs))
    assert {r.doc_id: r.lang for r in found.collect()} == {i: lang for i, _, lang in rows}
    packed = packing.pack_documents(found, kind="lang").join(docs.select("doc_id", "lang"), "doc_id")
    assert [r.n for r in packed.groupBy("sequence_id").agg(F.count_distinct("lang").alias("n")).collect()] == [1, 1]
