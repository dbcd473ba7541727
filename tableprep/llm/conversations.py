"""Repair of conversations: find faulty turns, and the cheapest edits that mend the order of roles.

A conversation is sound if it opens with one system turn at most, and then user
and assistant turns alternate, from a user's to an assistant's.  Its turns are
taken by ``turn`` (nulls first), then role, then text digest.  A turn is

* blank if its text has no character but spaces,
* a duplicate if an earlier turn has the same role and text,
* truncated if its text does not end with ``.``, ``!`` or ``?``;

the first of these counts.  Edits keep a turn (free), give it the role of user
or assistant (``REROLE``), delete it (``DELETE``), or insert an empty one
(``INSERT``).  Blank and duplicate turns must go; a truncated one may stay for
``TRUNCATED`` more.  Of the cheapest rows of edits, that whose initials come
first in ASCII order is taken.

It is found by dynamic programming from the last turn to the first: for each
place, what the rest costs from each state of the roles so far.  Only the costs
at every square root of n turns are stored; walking forward, each block's other
costs are worked out again from the next stored ones, so the memory for costs
grows with the square root of a conversation's length.

Turns are ordered by a distributed sort, and a turn takes two letters in a
conversation's codes.  The edited texts stream through one task for each
conversation, sorted on disk; they are never held together.  Null roles and
texts count as one space, an empty role as one that no sound conversation has.
A null ``conv_id`` is a conversation like any other.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableprep.llm.expressions import SPACES
from tableprep.llm.storage import stored

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

#: What has been kept so far: nothing, a system turn, a user's turn last, an assistant's turn last.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
#: The state after a turn of the role that may follow, for roles known by their initials.
_AFTER = {(_START, "s"): _SYSTEM, (_START, "u"): _USER, (_SYSTEM, "u"): _USER, (_USER, "a"): _ASSISTANT, (_ASSISTANT, "u"): _USER}
#: The state after a turn that is inserted or given a role: the user's or assistant's turn that is due.
_DUE = (_USER, _USER, _ASSISTANT, _USER)
_LEGAL = ("su", "ua", "au")

Costs = tuple[int, int, int, int]


def _with_inserts(costs: list[float]) -> list[float]:
    for _ in costs:
        costs = [min(cost, INSERT + costs[_DUE[state]]) for state, cost in enumerate(costs)]
    return costs


#: What the end of a conversation costs in each state.
_END: Costs = tuple(int(cost) for cost in _with_inserts([0, math.inf, math.inf, 0]))


def _edits(rest: Costs, state: int, role: str, fault: str) -> list[tuple[str, float, int]]:
    """Initial, cost with what follows, and next state of each edit that takes up a turn."""
    edits = [("D", DELETE + rest[state], state)]
    if fault not in "bd":
        extra = TRUNCATED if fault == "t" else 0
        if (state, role) in _AFTER:
            edits.append(("K", extra + rest[_AFTER[state, role]], _AFTER[state, role]))
        edits.append(("R", REROLE + extra + rest[_DUE[state]], _DUE[state]))
    return edits


@cache
def _before(rest: Costs, role: str, fault: str) -> tuple[Costs, int]:
    """What the rest costs from a turn on, if it costs ``rest`` after it; the least cost is taken off and returned apart."""
    costs = _with_inserts([min(cost for _, cost, _ in _edits(rest, state, role, fault)) for state in range(len(rest))])
    least = min(costs)
    return tuple(int(cost - least) for cost in costs), int(least)


@cache
def _step(rest: Costs, state: int, role: str, fault: str) -> tuple[str, int]:
    """The first of the cheapest edits up to and with this turn, and the state after them."""
    costs, least = _before(rest, role, fault)
    initials = ""
    while True:
        tight = [(initial, after) for initial, cost, after in _edits(rest, state, role, fault) if cost == costs[state] + least]
        if INSERT + costs[_DUE[state]] == costs[state]:
            tight.append(("I", _DUE[state]))
        initial, state = min(tight)
        initials += initial
        if initial != "I":
            return initials, state


def cheapest_edits(roles: str, faults: str) -> tuple[int, str]:
    """The cost and the initials of the cheapest edits: Delete, Insert, Keep, Rerole.

    roles: the initial of each turn's role.  faults: for each turn ``b``, ``d``,
    ``t`` or ``.`` (blank, duplicate, truncated, none).
    """
    spacing = math.isqrt(len(roles)) + 1
    total, costs, checkpoints = 0, _END, {}
    for at in range(len(roles) - 1, -1, -1):
        if (at + 1) % spacing == 0:
            checkpoints[at + 1] = costs
        costs, least = _before(costs, roles[at], faults[at])
        total += least
    total += costs[_START]

    state, edits = _START, []
    for start in range(0, len(roles), spacing):
        end = min(start + spacing, len(roles))
        rest = [checkpoints.get(end, _END)]
        for at in range(end - 1, start, -1):
            rest.append(_before(rest[-1], roles[at], faults[at])[0])
        for at in range(start, end):
            initials, state = _step(rest.pop(), state, roles[at], faults[at])
            edits.append(initials)
    while _END[state]:
        edits.append("I")
        state = _DUE[state]
    return total, "".join(edits)


_REPAIR = T.StructType([T.StructField("illegal", T.LongType()), T.StructField("cost", T.LongType()), T.StructField("audit", T.StringType())])


@F.arrow_udf(_REPAIR)
def _repairs(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for roles, faults in batches:
        found = []
        for r, f in zip(roles.to_pylist(), faults.to_pylist()):
            cost, audit = cheapest_edits(r, f)
            found.append({"illegal": len(r) - 1 - sum(a + b in _LEGAL for a, b in zip(r, r[1:])), "cost": cost, "audit": audit})
        yield pa.array(found, pa.struct([("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string())]))


def _cleaned(turns: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(" "))
    return turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"), F.md5(text.cast("binary")).alias("digest"))


_ORDER = ("conv_id", "turn", "role", "digest")


def repair_plans(turns: DataFrame) -> DataFrame:
    """The faults and the cheapest edits of each conversation in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    gaps: turn numbers missing between the first and the last.  blank,
    duplicate, truncated: turns with that fault.  illegal: neighbours whose
    roles cannot follow each other.  cost, audit: of the edits.
    """
    text = F.rtrim("text", F.lit(SPACES))
    initial = F.substring("role", 1, 1)
    codes = _cleaned(turns).select(
        *_ORDER,
        F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("initial"),
        F.when(text == "", "b").when(~F.substring(text, -1, 1).isin(".", "!", "?"), "t").otherwise(".").alias("fault"),
    )
    codes = codes.repartitionByRange(*_ORDER).sortWithinPartitions(*_ORDER).withColumn("at", F.monotonically_increasing_id())
    codes = stored(codes, "turn-codes")
    firsts = codes.groupBy("conv_id", "role", "digest").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    fault = F.when((F.col("fault") != "b") & F.col("first").isNull(), "d").otherwise(F.col("fault"))
    # Each task's part of a conversation is put together first; a turn is two letters from there on.
    parts = codes.join(firsts, "at", "left").groupBy("conv_id", F.shiftright("at", 33).alias("part"))
    parts = parts.agg(F.sort_array(F.collect_list(F.struct("at", "initial", fault.alias("fault")))).alias("t"))
    parts = parts.select("conv_id", F.struct("part", F.array_join("t.initial", "").alias("roles"), F.array_join("t.fault", "").alias("faults")).alias("p"))
    whole = parts.groupBy("conv_id").agg(F.sort_array(F.collect_list("p")).alias("p"))
    whole = whole.select("conv_id", F.array_join("p.roles", "").alias("roles"), F.array_join("p.faults", "").alias("faults"))

    numbers = codes.groupBy("conv_id", "turn").count().groupBy(F.col("conv_id").alias("of"))
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("bigint")
    counted = lambda letter: (F.length("faults") - F.length(F.replace("faults", F.lit(letter)))).cast("bigint")
    plans = whole.select(
        "conv_id", counted("b").alias("blank"), counted("d").alias("duplicate"), counted("t").alias("truncated"), _repairs("roles", "faults").alias("repair")
    )
    plans = plans.join(numbers.agg(gaps.alias("gaps")), F.expr("conv_id <=> of"))
    return plans.select("conv_id", "gaps", "blank", "duplicate", "truncated", "repair.*")


_ROWS = {"conv_id": pa.int64(), "place": pa.int64(), "role": pa.string(), "text": pa.string()}


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edit sorted turns; before those of a conversation comes a row with its edits as ``text``."""
    conversation, edits, done, tail, place, last = None, "", 0, 0, 0, ""
    for batch in batches:
        out: list[tuple] = []

        def insert() -> None:
            nonlocal done, place, last
            role = "assistant" if last == "u" else "user"
            done, place, last = done + 1, place + 1, role[0]
            out.append((conversation, place, role, ""))

        for conv_id, planned, role, text in zip(*(batch[name].to_pylist() for name in ("conv_id", "planned", "role", "text"))):
            if planned:
                conversation, edits, done, tail, place, last = conv_id, text, 0, len(text.rstrip("I")), 0, ""
                continue
            while edits[done] == "I":
                insert()
            edit, done = edits[done], done + 1
            if edit != "D":
                if edit == "R":
                    role = "assistant" if last == "u" else "user"
                place, last = place + 1, role[0]
                out.append((conversation, place, role, text))
            while tail <= done < len(edits):  # after the last turn
                insert()
        yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in out], kind) for i, kind in enumerate(_ROWS.values())], list(_ROWS))


def repaired(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The conversations with the edits of ``plans`` made: ``conv_id``, ``place`` from 1, ``role`` and ``text``.

    The rows of a conversation lie together, in order.
    """
    rows = _cleaned(turns).withColumn("planned", F.lit(False))
    none = F.lit(None)
    heads = plans.select("conv_id", none.alias("turn"), none.alias("role"), F.col("audit").alias("text"), none.alias("digest"), F.lit(True).alias("planned"))
    rows = rows.unionByName(heads).repartition("conv_id").sortWithinPartitions("conv_id", F.desc("planned"), *_ORDER[1:])
    return rows.select("conv_id", "planned", "role", "text").mapInArrow(_edited, "conv_id long, place long, role string, text string")


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    digest, conversation = None, None
    result = lambda rows: pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.string())], ["conv_id", "sha256"])
    for batch in batches:
        out = []
        for conv_id, place, role, text in zip(*(batch[name].to_pylist() for name in _ROWS)):
            if place == 1:
                if digest:
                    out.append((conversation, digest.hexdigest()))
                digest, conversation = hashlib.sha256(), conv_id
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        yield result(out)
    if digest:
        yield result([(conversation, digest.hexdigest())])


def digests(conversations: DataFrame) -> DataFrame:
    """``sha256`` of the ``role:text`` lines of each conversation, straight from :func:`repaired`; it needs their order."""
    return conversations.mapInArrow(_digested, "conv_id long, sha256 string")
