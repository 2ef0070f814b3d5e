"""The manifest against trees that are built and proved one node at a time."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from metroframe.llm.manifest import document_proofs, folded, verified_documents

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received_text string, digest string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    return sha(*["-" if x is None else f"{len(str(x).encode())}:{x}" for x in (*row[:4], text)])


def levels(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([sha(*out[-1][i : i + 3]) for i in range(0, len(out[-1]), 3)])
    return out


def siblings(tree, at):
    for nodes in tree[:-1]:
        first = at // 3 * 3
        yield nodes[first:at], nodes[at + 1 : first + 3]
        at //= 3


def by_hand(rows):
    sources = sorted({r[1] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = {s: sorted((r[0], leaf(r, r[4]), leaf(r, r[5])) for r in rows if r[1] == s) for s in sources}
    built = {s: levels([x[1] for x in trees[s]]) for s in sources}
    top = levels([built[s][-1][0] for s in sources])
    for k, s in enumerate(sources):
        for i, (key, original, received) in enumerate(trees[s]):
            path, root = [*siblings(built[s], i), *siblings(top, k)], received
            for left, right in path:
                root = sha(*left, root, *right)
            yield key, original, built[s][-1][0], top[-1][0], sha(*[x for pair in path for side in pair for x in side]), root, root == top[-1][0]


def test_all_columns_equal_a_tree_built_by_hand(spark):
    # One source is longer than a segment of the tree, and one has a single document.
    sources = ["big"] * 1500 + [None] * 3 + ["", "é", "z"] + ["mid"] * 28
    rows = [(i * 11 % 9973, s, None if i % 5 else "en", i, None if i % 97 == 0 else f"line\n{i}", None if i % 97 == 0 else f"line{' ' if i % 3 else chr(10)}{i}", "own") for i, s in enumerate(sources)]
    got = verified_documents(spark.createDataFrame(rows, SCHEMA).repartition(4))
    assert sorted(map(tuple, got.collect())) == sorted(by_hand(rows))


def test_single_document_needs_no_siblings(spark):
    row = (5, "a", "en", 4, "text", "text", "")
    got = verified_documents(spark.createDataFrame([row], SCHEMA)).first()
    assert got["leaf"] == got["subroot"] == got["root"] == leaf(row, "text") and got["proof_sha256"] == sha() and got["verified"]


def test_repeated_ids_and_no_rows(spark):
    rows = [(1, "a", "en", 1, f"text {i % 2}", "", "") for i in range(10)]
    proofs = document_proofs(spark.createDataFrame(rows, SCHEMA))
    assert proofs.where(folded(F.col("leaf"), F.col("proof")) == F.col("root")).count() == 10
    assert document_proofs(spark.createDataFrame([], SCHEMA)).count() == 0
