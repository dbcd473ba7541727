"""Finding and redacting personal data: exact patterns, and boosted trees for what these miss.

Plain forms of e-mail addresses, IP addresses, card numbers and phone numbers
are found by fixed patterns.  Loose generators then propose overlapping spans
that may be the same in another form, such as a card number with dots or a
phone number without its country code.  Boosted trees judge each proposal by
its format and context, and it counts if its score reaches the cut of its kind.

The trees are trained on the documents themselves: plain finds are positive,
also when rewritten in other forms; proposals that are no plain find, and
finds with a digit changed so that their check fails, are negative.  Every text
with a digit or an @ gives examples; equal ones are counted, copies of a text
once, so that the trees read different examples with their numbers.  The cuts rest
on all texts too: trees fitted to one half of them score the other, and a cut is the
lowest at which ``PRECISION`` of what passes is right.  A kind with fewer than ``LEAST_EXAMPLES`` passing examples at any such cut
adds nothing.

A null or empty text has no spans.  Positions are in code points, the end is
exclusive, and spans of one kind do not overlap.
"""

from __future__ import annotations

import logging
import math
import random
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableprep.llm.expressions import unit_hash
from tableprep.llm.storage import stored, table
from tableprep.llm.trees import Node, tree_of, value_at

log = logging.getLogger(__name__)

KINDS = ("email", "ip", "card", "phone")
PRECISION = 0.98
LEAST_EXAMPLES = 20
ROUNDS = 10
DEPTH = 4

Span = tuple[str, int, int]

# Only texts with one of these can hold a plain find, or a number like one.
_HINT = "[0-9@]"

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_DIGIT = re.compile(r"[0-9]")
# A match cannot start within a row of digits, so looking back changes nothing but the time that long rows take.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

_AT = re.compile(r"\s?[\[({]\s?at\s?[\])}]\s?", re.IGNORECASE)
_SPOKEN_DOMAIN = re.compile(r"[A-Za-z0-9-]+((\.|\s?[\[({]\s?dot\s?[\])}]\s?)[A-Za-z0-9-]+)+", re.IGNORECASE)
_NUMBER = re.compile(r"(?<![\w.])[+(]{0,2}[0-9](?:[ ().\-/]{0,3}[0-9]){7,18}(?!\w)")


def digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def passes_luhn(number: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in number[-2::-2])
    return (sum(map(int, number[::-2])) + sum(doubled)) % 10 == 0


def _addresses(text: str, at: Iterator[tuple[int, int]], domain: re.Pattern) -> Iterator[Span]:
    """Local parts as long as possible before each mark in ``at``, with a domain after it."""
    free = 0
    for start, end in at:
        if start < free:
            continue
        name = free + len(text[free:start].rstrip(_LOCAL))
        found = domain.match(text, end) if name < start else None
        if found:
            yield "email", name, found.end()
        free = found.end() if found else end


def _marks(text: str, mark: str) -> Iterator[tuple[int, int]]:
    at = text.find(mark)
    while at >= 0:
        yield at, at + len(mark)
        at = text.find(mark, at + 1)


def plain_spans(text: str) -> list[Span]:
    """Spans by the fixed patterns, by kind and start."""
    found = list(_addresses(text, _marks(text, "@"), _DOMAIN)) if "@" in text else []
    if _DIGIT.search(text):
        found += [("ip", *m.span()) for m in _IP.finditer(text) if all(int(p[-4:]) <= 255 and len(p.lstrip("0")) <= 3 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            if 13 <= m.end() - m.start() <= 37 and 13 <= len(number := digits(m[0])) <= 19 and passes_luhn(number):
                found.append(("card", *m.span()))
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(digits(m[0])) <= 15]
    return found


def proposals(text: str) -> Iterator[Span]:
    """Spans that may be personal data in any form; one span can be proposed for several kinds."""
    if "@" in text:
        yield from _addresses(text, _marks(text, "@"), _DOMAIN)
    yield from _addresses(text, (m.span() for m in _AT.finditer(text)), _SPOKEN_DOMAIN)
    if _DIGIT.search(text):
        for m in _NUMBER.finditer(text):
            count = len(digits(m[0]))
            if 9 <= count <= 15:
                yield "phone", *m.span()
            if 13 <= count <= 19:
                yield "card", *m.span()
            if len(re.findall("[0-9]+", m[0])) == 4:
                yield "ip", *m.span()


def features(text: str, span: Span) -> list[float]:
    """Format and context of a proposal."""
    kind, start, end = span
    value, before, after = text[start:end], text[max(0, start - 24) : start], text[end : end + 24]
    number, groups = digits(value), re.findall("[0-9]+", value)
    separators = re.findall(r"[^0-9A-Za-z+]+", value)
    in_range = max((int(g[-4:]) for g in groups), default=0) <= 255
    return [
        float(KINDS.index(kind)),
        float(len(number)),
        float(in_range if kind == "ip" else kind != "card" or passes_luhn(number)),
        float(len(groups)),
        float(max(map(len, groups), default=0)),
        float(in_range),
        float(len(separators)),
        float(len(set(separators))),
        float(value.startswith("+")),
        float("(" in value),
        float(value.count(".")),
        float(end - start),
        float(not before or before[-1].isspace()),
        float(not after or not after[0].isalnum()),
        float(len(digits(before + after))),
    ]


def _other_forms(kind: str, value: str, rng: random.Random) -> Iterator[tuple[str, float]]:
    """A plain find in other forms (1), and numbers like it that are none (0)."""
    number = digits(value)
    if kind == "email":
        at = value.index("@")
        yield value[:at] + rng.choice([" [at] ", "(at)", " (at) "]) + value[at + 1 :].replace(".", rng.choice([".", " [dot] ", "(dot)"])), 1.0
    elif kind == "ip":
        yield value.replace(".", rng.choice([". ", " . ", "-"])), 1.0
        yield value.replace(".", rng.choice([". ", "-"])).replace(value.split(".")[0], str(rng.randint(256, 999)), 1), 0.0
    elif kind == "card":
        sign = rng.choice([".", "/", "  ", " - "])
        cut = sign.join(number[i : i + 4] for i in range(0, len(number), 4))
        yield cut, 1.0
        yield cut[:-1] + str((int(cut[-1]) + rng.randint(1, 9)) % 10), 0.0
    else:
        yield value.lstrip("+"), 1.0
        yield re.sub(r"^\+[0-9]+[ .-]*", "", value), 1.0
        yield number, 0.0


def examples(text: str) -> Iterator[tuple[float, bool, list[float]]]:
    """Training examples from a text: label, whether it is in a new form, features."""
    plain = plain_spans(text)
    overlaps = lambda x, y: x[0] == y[0] and x[1] < y[2] and y[1] < x[2]
    for span in proposals(text):
        known = any(overlaps(span, p) for p in plain)
        # Numbers side by side hide each other from the patterns: what passes the check of cards is not called wrong.
        if known or span[0] != "card" or not passes_luhn(digits(text[span[1] : span[2]])):
            yield float(known), not known, features(text, span)
    rng = random.Random(len(text))
    for kind, start, end in plain:
        for value, label in _other_forms(kind, text[start:end], rng):
            before = text[max(0, start - 40) : start]
            changed = before + value + text[end : end + 40]
            there = (kind, len(before), len(before) + len(value))
            for span in proposals(changed):
                if overlaps(span, there):
                    yield label, True, features(changed, span)


@dataclass(frozen=True)
class Judge:
    """Boosted trees with their weights, and the cut of each kind."""

    trees: tuple[tuple[float, Node], ...] = ()
    cuts: tuple[float, ...] = (math.inf,) * len(KINDS)

    def score(self, values: list[float]) -> float:
        total = sum(weight * value_at(tree, values) for weight, tree in self.trees)
        return 1 / (1 + math.exp(-2 * total))

    def spans(self, text: str) -> list[tuple[str, int, int, bool]]:
        """Plain spans, and proposals that pass and overlap none of these or better ones; by kind, then start."""
        found = [(*span, True) for span in plain_spans(text)]
        if self.trees:
            scored = [(self.score(features(text, span)), span) for span in proposals(text)]
            for score, (kind, start, end) in sorted(scored, key=lambda x: (-x[0], x[1])):
                if score >= self.cuts[KINDS.index(kind)] and all(end <= s or e <= start for _, s, e, _ in found):
                    found.append((kind, start, end, False))
        return sorted(found, key=lambda x: (KINDS.index(x[0]), x[1]))


_EXAMPLE = T.ArrayType(
    T.StructType([T.StructField("label", T.DoubleType()), T.StructField("new", T.BooleanType()), T.StructField("features", T.ArrayType(T.DoubleType()))])
)
SPANS = T.ArrayType(
    T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()), T.StructField("plain", T.BooleanType())])
)
_ARROW_EXAMPLE = pa.list_(pa.struct([("label", pa.float64()), ("new", pa.bool_()), ("features", pa.list_(pa.float64()))]))
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("plain", pa.bool_())]))


@F.arrow_udf(_EXAMPLE)
def _examples(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        found = [[dict(zip(("label", "new", "features"), x)) for x in examples(t.as_py() or "")] for t in texts]
        yield pa.array(found, _ARROW_EXAMPLE)


def training_examples(documents: DataFrame) -> DataFrame:
    """The different examples of all texts, with ``n``, the number of different texts that give each.

    ``held`` tells in which half of the texts; each is held out from the trees that score it for the cuts.
    """
    held_out = unit_hash(F.col("text"), F.lit("held")) < 0.5
    found = documents.filter(F.col("text").rlike(_HINT)).select(F.xxhash64("text").alias("text_no"), held_out.alias("held"), F.inline(_examples("text")))
    return found.distinct().groupBy("held", "label", "new", "features").agg(F.count("*").alias("n"))


def _fit(examples: DataFrame, counts: dict[tuple[float, float], int]) -> GBTClassificationModel:
    """Trees for which each kind weighs the same, and so do right and wrong examples of it: they would pass over rare ones."""
    even = F.create_map(*[F.lit(x) for (kind, label), n in counts.items() for x in (f"{kind}:{label}", 1000.0 / n)])
    weighted = examples.withColumn("even", F.col("n") * even[F.concat_ws(":", "kind", "label")])
    return GBTClassifier(maxIter=ROUNDS, maxDepth=DEPTH, stepSize=0.3, seed=3, weightCol="even").fit(weighted)


def train(documents: DataFrame) -> Judge:
    """Fit the trees to the examples of all texts, see :func:`training_examples`, and set the cuts on them all."""
    found = stored(training_examples(documents), "examples")
    found = found.select("held", "label", "new", "n", F.col("features")[0].alias("kind"), array_to_vector("features").alias("features"))
    halves: dict[bool, dict] = {False: {}, True: {}}
    for r in found.groupBy("held", "kind", "label").agg(F.sum("n").alias("n")).collect():
        halves[r["held"]][r["kind"], r["label"]] = r["n"]
    if any(len({label for _, label in counts}) < 2 for counts in halves.values()):
        return Judge()
    model = _fit(found, Counter(halves[False]) + Counter(halves[True]))
    scored = [_fit(found.filter(F.col("held") != half), halves[not half]).transform(found.filter(F.col("new") & (F.col("held") == half))) for half in halves]
    # Scores of the examples in hundredths, by kind: at most 101 rows a kind.
    step = F.floor(vector_to_array("probability")[1] * 100).cast("int")
    good = F.sum(F.col("label") * F.col("n"))
    scores = scored[0].union(scored[1]).groupBy("kind", step.alias("step")).agg(good.alias("good"), F.sum("n").alias("all")).collect()
    cuts = [lowest_cut(kind, {r["step"]: (r["good"], r["all"], r["all"]) for r in scores if r["kind"] == i}) for i, kind in enumerate(KINDS)]
    return Judge(tuple(zip(model.treeWeights, map(tree_of, model.trees))), tuple(cuts))


def lowest_cut(kind: str, steps: dict[int, tuple[float, float, int]]) -> float:
    """The lowest score from 0.5 on at which enough examples pass and enough of them are right, or infinity.

    ``steps`` holds, for each score in hundredths, the weight of right examples and of all, and their number.
    """
    right = total = examples = 0
    cut, precision, passed = math.inf, 0.0, 0.0
    for at in range(100, 49, -1):
        right, total, examples = (x + more for x, more in zip((right, total, examples), steps.get(at, (0, 0, 0))))
        if examples >= LEAST_EXAMPLES and right >= PRECISION * total:
            cut, precision, passed = at / 100, right / total, right
    recall = passed / max(1.0, sum(x[0] for x in steps.values()))
    log.info("%s: cut %s, precision %.3f and recall %.3f in other forms, %d examples", kind, cut, precision, recall, sum(x[2] for x in steps.values()))
    return cut


def spans(text: Column, judge: Judge) -> Column:
    """The spans of a text: kind, start, end, and whether a fixed pattern found it."""

    @F.arrow_udf(SPANS)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([[dict(zip(("kind", "start", "end", "plain"), x)) for x in judge.spans(t.as_py() or "")] for t in texts], _ARROW_SPANS)

    return find(text)


def redact(text: str, found: list[tuple[int, int, str]]) -> str:
    """Put ``<KIND>`` in place of each span; of overlapping spans the first names the place of both."""
    parts, free = [], 0
    for start, end, kind in sorted(found):
        if start >= free:
            parts += [text[free:start], f"<{kind.upper()}>"]
        free = max(free, end)
    return "".join([*parts, text[free:]])


def redacted(text: Column, judge: Judge) -> Column:
    """The text with its personal data replaced; null stays null."""

    @F.arrow_udf(T.StringType())
    def replace(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([t and redact(t, [(s, e, kind) for kind, s, e, _ in judge.spans(t)]) for t in texts.to_pylist()], pa.string())

    return replace(text)


def document_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Counts of plain finds, a digest of them, and all spans of each document."""
    documents = table(spark, tables, "documents").select("doc_id", "text")
    found = documents.select("doc_id", spans(F.col("text"), train(documents)).alias("s"))
    plain = F.filter("s", lambda x: x["plain"])
    listed = lambda x: F.array_join(F.transform(x, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(plain, lambda x: x["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("s")).alias("spans"))
