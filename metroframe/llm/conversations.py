"""Repair of conversations at the least cost: blank, repeated and cut-off turns, and roles out of order.

A repaired conversation is empty, or an optional system turn and then user and assistant turns in alternation.
Each turn is reduced to one letter for its role and fault.  Conversations that end alike share the nodes of an
automaton, built from the end: a node tells, for each state of the grammar, the cheapest edit and what the rest
costs.  Endings with the same costs are one node, so there are few of them, whatever the number of conversations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metroframe.llm.tables import written

SPACES = "\t\n\x0b\f\r "
END_MARKS = [".", "!", "?"]
LEGAL_PAIRS = ["su", "ua", "au"]

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
CUT_OFF_COST = 5

#: States of the grammar: nothing yet, after a system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state that a new or renamed turn leads to, and its role.
ANSWER = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: The state that a kept turn leads to, by the first letter of its role.
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}


def with_inserts(best: list[tuple[float, str]]) -> list[tuple[float, str]]:
    """The cheapest first edit in each state, where turns may also be inserted; the first letter decides ties."""
    best = list(best)
    user, assistant = best[USER], best[ASSISTANT]
    best[USER] = min(user, (COSTS[INSERT] + assistant[0], INSERT))
    best[ASSISTANT] = min(assistant, (COSTS[INSERT] + user[0], INSERT))
    for state in (START, SYSTEM):
        best[state] = min(best[state], (COSTS[INSERT] + best[USER][0], INSERT))
    return best


def as_node(best: list[tuple[float, str]]) -> tuple[str, tuple[float, ...], float]:
    """Edits and costs by state; costs are given above the least one, so that endings that differ in it alone are equal."""
    least = min(cost for cost, _ in best)
    return "".join(edit for _, edit in best), tuple(cost - least for cost, _ in best), least


#: After the last turn: done (a blank) or something to insert.
LAST = as_node(with_inserts([(0, " "), (float("inf"), " "), (float("inf"), " "), (0, " ")]))


@lru_cache(maxsize=None)
def node(turn: str, rest: tuple[float, ...]) -> tuple[str, tuple[float, ...], float]:
    """The node of an ending that starts with ``turn``, from the costs of what follows.

    Letters are s, u, a and o (any other role), in capitals for a turn that is cut off; x must be deleted.
    """
    best = []
    for state in (START, SYSTEM, USER, ASSISTANT):
        options = [(COSTS[DELETE] + rest[state], DELETE)]
        if turn != "x":
            extra = CUT_OFF_COST * turn.isupper()
            options.append((COSTS[REROLE] + extra + rest[ANSWER[state]], REROLE))
            if (kept := KEPT.get((state, turn.lower()))) is not None:
                options.append((COSTS[KEEP] + extra + rest[kept], KEEP))
        best.append(min(options))
    return as_node(with_inserts(best))


def edits(turns: str, nodes: list[tuple]) -> str:
    """Follow the cheapest edits from the first turn on; ``nodes[i]`` belongs to the last i turns."""
    out, state, left = [], START, len(turns)
    while (edit := nodes[left][0][state]) != " ":
        out.append(edit)
        turn = turns[len(turns) - left].lower() if edit != INSERT else ""
        state = state if edit == DELETE else KEPT[state, turn] if edit == KEEP else ANSWER[state]
        left -= edit != INSERT
    return "".join(out)


def audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``conv_id``, ``cost`` and ``audit`` for rows of ``conv_id`` and reversed turn letters, which come sorted."""
    before, audit = None, ""
    nodes, totals = [LAST], [LAST[2]]
    for batch in batches:
        found = []
        for ending in batch.column(1).to_pylist():
            if ending != before:
                shared = len(commonprefix([before or "", ending]))
                del nodes[shared + 1 :], totals[shared + 1 :]
                for turn in ending[shared:]:
                    nodes.append(node(turn, nodes[-1][1]))
                    totals.append(totals[-1] + nodes[-1][2])
                before, audit = ending, edits(ending[::-1], nodes)
            found.append((int(totals[-1] + nodes[-1][1][START]), audit))
        costs, texts = zip(*found) if found else ((), ())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(costs, pa.int64()), pa.array(texts, pa.string())], ["conv_id", "cost", "audit"])


def checked_turns(turns: DataFrame) -> DataFrame:
    """Number the turns of each conversation from 1 (``place``) and mark their first ``fault`` and their ``letter``.

    Turns come in the order of ``turn``, nulls first, then of role and text.  Null roles and texts count as one
    space.  Also marks a ``new_turn`` number and an ``illegal`` pair with the turn before.
    """
    role, text = (F.coalesce(F.col(x).cast("string"), F.lit(" ")).alias(x) for x in ("role", "text"))
    rows = turns.select("conv_id", "turn", role, text)
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    talk = Window.partitionBy("conv_id").orderBy(*order)
    end = F.rtrim("text", F.lit(SPACES))
    repeated = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    fault = F.when(end == "", "blank").when(F.col("repeated"), "duplicate").when(~F.right(end, F.lit(1)).isin(END_MARKS), "truncated")
    initial = F.left("role", F.lit(1))
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    letter = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter)
    pair = F.concat(F.lag(initial).over(talk), initial)
    new = F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(talk))
    return (
        rows.repartition("conv_id").withColumn("repeated", repeated).withColumn("fault", fault).withColumn("letter", letter)
        .withColumn("place", F.row_number().over(talk)).withColumn("illegal", ~pair.isin(LEGAL_PAIRS)).withColumn("new_turn", new)
        .drop("repeated")
    )


def fault_report(turns: DataFrame, expected: DataFrame) -> DataFrame:
    """Counts of faults and the turn letters of each conversation in ``turns`` (checked) or ``expected`` (``conv_id``)."""
    count = lambda condition: F.coalesce(F.sum(condition.cast("long")), F.lit(0))
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.sum(F.col("new_turn").cast("long")), F.lit(0))
    letters = F.array_sort(F.collect_list(F.when(F.col("place") > 0, F.struct("place", "letter"))))
    extra = expected.select("conv_id").distinct()
    return turns.drop("role", "text").unionByName(extra, allowMissingColumns=True).groupBy("conv_id").agg(
        gaps.alias("gaps"), *[count(F.col("fault") == x).alias(x) for x in ("blank", "duplicate", "truncated")], count(F.col("illegal")).alias("illegal"),
        F.array_join(F.transform(letters, lambda x: x["letter"]), "").alias("letters"),
    )


def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Replay the audits on ``conv_id``, ``role``, ``text``, ``place`` rows: ``conv_id``, step, edit, role, text.

    The rows come in order, and each conversation starts with place 0, whose text is its audit.  That row gives
    step 0 without an edit.
    """
    audit, at, state = "", 0, START
    for batch in batches:
        for conv_id, role, text, place in zip(*(x.to_pylist() for x in batch.columns)):
            if place == 0:
                audit, at, state = text, 0, START
                yield conv_id, 0, None, None, None
            else:
                edit, at = audit[at], at + 1
                if edit != DELETE:
                    state = KEPT[state, role[0]] if edit == KEEP else ANSWER[state]
                yield conv_id, at, edit, ROLES[state] if edit == REROLE else role, text
            while audit[at : at + 1] == INSERT:
                at, state = at + 1, ANSWER[state]
                yield conv_id, at, INSERT, ROLES[state], ""


def in_batches(rows: Iterator[tuple], schema: pa.Schema, most_rows: int = 10_000, most_letters: int = 16_000_000) -> Iterator[pa.RecordBatch]:
    batch, letters = [], 0
    for row in rows:
        batch.append(row)
        letters += len(row[-1] or "")
        if len(batch) == most_rows or letters > most_letters:
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*batch), schema)], schema=schema)
            batch, letters = [], 0
    if batch:
        yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*batch), schema)], schema=schema)


def digests(turns: Iterator[tuple]) -> Iterator[tuple]:
    """``conv_id`` and SHA-256 of ``role:text`` lines of each repaired conversation, of whatever length."""
    key, total, first = None, None, True
    for conv_id, step, edit, role, text in turns:
        if step == 0:
            if total:
                yield key, total.hexdigest()
            key, total, first = conv_id, hashlib.sha256(), True
        elif edit != DELETE:
            total.update(f"{'' if first else chr(10)}{role}:{text}".encode())
            first = False
    if total:
        yield key, total.hexdigest()


class Repair:
    """The cheapest repair of all conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``expected`` may name further ``conv_id`` values, whose turns are all lost.  A null ``conv_id`` is a
    conversation like any other, ``turn`` numbers may repeat, and other columns are ignored.
    """

    def __init__(self, turns: DataFrame, expected: DataFrame | None = None):
        self.turns = written(checked_turns(turns), "checked-turns")
        faults = written(fault_report(self.turns, expected if expected is not None else turns.limit(0)), "conversation-faults")
        # Equal endings lie side by side; a very common one is spread by conv_id.
        endings = faults.select("conv_id", F.reverse("letters").alias("ending"))
        parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        endings = endings.repartitionByRange(parts, "ending", "conv_id").sortWithinPartitions("ending", "conv_id")
        kind = dict(turns.dtypes)["conv_id"]
        self.audits = written(endings.mapInArrow(audits, f"conv_id {kind}, cost long, audit string"), "conversation-audits")
        self.faults = faults.drop("letters")

    def replay(self, result: Callable[[Iterator[tuple]], Iterator[tuple]], schema: pa.Schema, ddl: str) -> DataFrame:
        """Stream each conversation, its audit first, through the edits and then ``result``; one task sees it in order."""
        key = F.col("conv_id").cast("string").alias("conv_id")
        heads = self.audits.select(key, F.lit("").alias("role"), F.col("audit").alias("text"), F.lit(0).alias("place"))
        rows = heads.union(self.turns.select(key, "role", "text", "place")).repartition("conv_id").sortWithinPartitions("conv_id", "place")
        found = rows.mapInArrow(lambda batches: in_batches(result(edited(batches)), schema), f"conv_id string, {ddl}")
        return found.withColumn("conv_id", F.col("conv_id").cast(self.audits.schema["conv_id"].dataType))

    def repaired(self) -> DataFrame:
        """``conv_id``, ``step``, ``edit`` (K, R, D or I), ``role`` and ``text`` of all turns, deleted ones too."""
        fields = pa.schema([("conv_id", pa.string()), ("step", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])
        return self.replay(lambda turns: (x for x in turns if x[1]), fields, "step long, edit string, role string, text string")

    def report(self) -> DataFrame:
        """One row for each conversation: its faults, the ``cost`` and ``audit`` of its repair, and a digest of the result."""
        fields = pa.schema([("conv_id", pa.string()), ("repaired_sha256", pa.string())])
        hashes = self.replay(digests, fields, "repaired_sha256 string")
        same = lambda other: F.expr(f"faults.conv_id <=> {other}.conv_id")
        rows = self.faults.alias("faults").join(self.audits.alias("audits"), same("audits")).join(hashes.alias("hashes"), same("hashes"))
        return rows.select("faults.*", "cost", "audit", "repaired_sha256")
