"""Near duplicates by Order MinHash, verified by banded alignment.

Texts are cut into runs of ``WIDTH`` words, and repeated runs are numbered by
occurrence.  Each of ``SKETCHES`` random orders picks the text's ``PICKS``
smallest runs, puts them back in text order and hashes them together: texts
that differ by few edits agree in some sketch, texts with the same words in
another order do not.  Texts that agree in a sketch are aligned word by word:
the words in common and in order, over the words of the longer text, must reach
``SIMILARITY``.  Texts linked in this way, also through others, form a class.

With every tenth word changed, two texts agree in some sketch in 99 of 100
cases; nearer the limit, with every fifth word changed, in 6 of 10.

Equal texts are one text for all of this, however many copies there are.  The
texts that agree in a sketch form a bucket.  In a small bucket all pairs are
aligned.  In larger ones each text is first aligned with the most central one of
all its buckets: that in most company over all sketches, from which the others
usually stem.
Then all pairs that are not in one class yet are compared, in blocks of texts
of similar length: the number of words in common, in any order, rules most out,
and the others are aligned.  Blocks within one class are left out, so a large
group of near copies of one text costs one alignment for each; texts apart from
it cost a comparison with each text of similar length in their buckets.

A null text counts as empty; texts without words form a class only if equal.
A text shorter than ``WIDTH`` words is one run.  Repeated rows are copies.
A class is named by its smallest document id, or null if it has none.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableprep.llm.expressions import words
from tableprep.llm.storage import stored, table

WIDTH = 5
SIMILARITY = 0.8
SKETCHES = 24
PICKS = 2
#: Texts in a bucket that are all compared with each other.
SMALL = 6
#: About how many texts, and bytes of text, a block of a large bucket holds.
BLOCK_TEXTS = 512
BLOCK_BYTES = 1 << 22

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_ODD = np.random.default_rng(5).integers(0, 1 << 63, SKETCHES + WIDTH + 2, np.uint64) * np.uint64(2) + np.uint64(1)
#: Numbers handled at once when sketches are made.
_BLOCK = 1 << 20
#: Words of a text that are aligned at once.
_PIECE = 1 << 13
#: Words that are counted at once for the texts of two blocks.
_COUNTED = 1 << 12


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return h ^ (h >> np.uint64(29))


def word_hashes(text: str | None) -> np.ndarray:
    """A hash for each word."""
    text = text or ""
    data = np.frombuffer(text.encode(), np.uint8)
    space = _SPACE[data]
    edges = np.flatnonzero(np.diff(np.concatenate([[True], space, [True]])))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.array([], np.uint64)
    within = np.arange(len(data)) - np.repeat(np.concatenate([[0], starts[1:]]), np.diff(np.concatenate([[0], starts[1:], [len(data)]])))
    powers = np.cumprod(np.full(within.max() + 1, _ODD[-1], np.uint64), dtype=np.uint64)
    values = np.where(space, np.uint64(0), (data + np.uint64(1)) * powers[within])
    first = starts[0]
    if first:  # the first word's powers count from the text's start; spaces add nothing
        values[first : ends[0]] = (data[first : ends[0]] + np.uint64(1)) * powers[: ends[0] - first]
    return _mixed(np.add.reduceat(values, starts))


def runs(text: str | None) -> np.ndarray:
    """A hash for each run of words."""
    words = word_hashes(text)
    width = min(WIDTH, len(words))
    if not width:
        return words
    return _mixed(sum(words[i : len(words) - width + 1 + i] * _ODD[SKETCHES + i] for i in range(width)))


def numbered(hashes: np.ndarray) -> np.ndarray:
    """The hashes of runs or words, with hashes of their own for later occurrences of one."""
    if not len(hashes):
        return hashes
    hashes = hashes.copy()
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    new = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    if not new.all():
        at = np.arange(len(ranked))
        nth = at - np.maximum.accumulate(np.where(new, at, 0))
        hashes[order] = np.where(nth, _mixed(ranked + nth.astype(np.uint64) * _ODD[0]), ranked)
    return hashes


def sketch(text: str | None) -> np.ndarray:
    """For each order, a hash of the text's smallest runs in text order."""
    hashes = numbered(runs(text))
    if not len(hashes):
        return np.array([], np.int64)
    picks = min(PICKS, len(hashes))
    found = []
    step = max(1, _BLOCK // len(hashes))
    for i in range(0, SKETCHES, step):
        ordered = hashes * _ODD[i : min(i + step, SKETCHES), None]
        chosen = np.sort(np.argpartition(ordered, picks - 1, axis=1)[:, :picks], axis=1)
        found.append((hashes[chosen] * _ODD[:picks]).cumsum(axis=1)[:, -1])
    return _mixed(np.concatenate(found) + np.arange(SKETCHES, dtype=np.uint64)).view(np.int64)


def _in_order(a: list[int], b: list[int], band: int) -> int:
    """The length of the longest common subsequence whose places differ by ``band`` at most.

    A bit for each place of ``a`` tells where the length does not grow, so that one
    addition handles a place of ``b`` (Hyyrö's method).  ``a`` is taken in pieces;
    what an addition carries over goes to the next piece.
    """
    length, before, carried = 0, 0, bytearray()
    for start in range(0, len(a), _PIECE):
        piece = a[start : start + _PIECE]
        places: dict[int, int] = {}
        for i, x in enumerate(piece):
            places[x] = places.get(x, 0) | 1 << i
        first = min(len(b), max(0, start - band))
        carry = carried[first - before :]
        carry.extend(bytes(max(0, min(len(b), start + len(piece) + band) - first - len(carry))))
        flat = every = (1 << len(piece)) - 1
        for j, over in enumerate(carry):
            met = flat & places.get(b[first + j], 0)
            if met or over:
                added = flat + met + over
                carry[j] = added >> len(piece)
                flat = added & every | flat - met
        length += len(piece) - flat.bit_count()
        before, carried = first, carry
    return length


def _similarity(a: np.ndarray, b: np.ndarray) -> float:
    """``alignment`` of texts with these words."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    short, long = sorted((len(a), len(b)))
    if short < SIMILARITY * long:
        return 0.0
    _, at_a, at_b = np.intersect1d(numbered(a), numbered(b), assume_unique=True, return_indices=True)
    common = len(at_a)  # in any order, so at least as many as in order
    if common >= SIMILARITY * long and (np.diff(at_b[np.argsort(at_a)]) < 0).any():
        band = int(long * (1 - SIMILARITY)) + 1
        start = int(np.argmin(np.append(a[:short] == b[:short], False)))
        end = int(np.argmin(np.append(a[::-1][: short - start] == b[::-1][: short - start], False)))
        common = start + end + _in_order(a[start : len(a) - end].tolist(), b[start : len(b) - end].tolist(), band)
    return common / long


def alignment(one: str | None, other: str | None) -> float:
    """Words in common and in order, over the words of the longer text.

    Exact from ``SIMILARITY`` on.  Below, the result is below too: it is 0 if the
    lengths differ too much, and can count words out of order or leave out matches
    that are further apart than in texts of the wanted similarity.
    """
    return _similarity(word_hashes(one), word_hashes(other))


def _in_common(texts: list[np.ndarray], first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """How many words each of the first texts has in common with each of the second, in any order.

    texts: the numbered words of each; first, second: places in that list.
    """
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    _, word, copies = np.unique(np.concatenate(texts), return_inverse=True, return_counts=True)
    shared = copies > 1
    kept = shared[word]
    owner, word = owner[kept], (np.cumsum(shared) - 1)[word[kept]]
    order = np.argsort(word, kind="stable")
    owner, word = owner[order], word[order]
    common = np.zeros((len(first), len(second)), np.float32)
    for start in range(0, int(shared.sum()), _COUNTED):
        part = slice(*np.searchsorted(word, [start, start + _COUNTED]))
        has = np.zeros((len(texts), _COUNTED), np.float32)
        has[owner[part], word[part] - start] = 1
        common += has[first] @ has[second].T
    return common


def _links_of_blocks(rows: pa.Table) -> pa.Table:
    """Links that join the classes of two blocks, or of one with itself, wherever texts are similar enough."""
    node, label = (rows[name].to_numpy().copy() for name in ("node", "class"))
    first, second = (np.flatnonzero(rows[name].to_numpy()) for name in ("in_one", "in_other"))
    texts = [word_hashes(t.as_py()) for t in rows["text"]]
    length = np.array([len(t) for t in texts])
    common = _in_common([numbered(t) for t in texts], first, second)
    possible = common >= SIMILARITY * np.maximum(length[first][:, None], length[second]) - 1e-3
    possible &= label[first][:, None] != label[second]
    links = []
    for i, j in zip(*(x.tolist() for x in np.nonzero(possible))):
        a, b = first[i], second[j]
        if label[a] != label[b] and _similarity(texts[a], texts[b]) >= SIMILARITY:
            links.append(sorted((int(node[a]), int(node[b]))))
            label[label == label[b]] = label[a]
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


@F.arrow_udf(T.ArrayType(T.LongType()))
def _sketches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        yield pa.array([sketch(t.as_py()) for t in texts], pa.list_(pa.int64()))


@F.arrow_udf(T.DoubleType())
def _alignments(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for ones, others in batches:
        yield pa.array([alignment(a.as_py(), b.as_py()) for a, b in zip(ones, others)], pa.float64())


def _digest(text: str) -> Column:
    return F.unhex(F.md5(F.coalesce(F.col(text), F.lit("")).cast("binary")))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``label``, the smallest node that links (``a``, ``b``) lead to, for all nodes in links."""
    both = stored(links.select("a", "b").union(links.select("b", "a")), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("label")), "labels")
    while True:
        around = both.join(labels.select(F.col("node").alias("b"), "label"), "b").groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near"))
        nearer = labels.join(around, "node").select("node", F.col("label").alias("before"), F.least("label", "near").alias("via"))
        jump = labels.select(F.col("node").alias("via"), F.col("label").alias("further"))
        following = nearer.join(jump, "via").select("node", "before", F.least("via", "further").alias("label"))
        following = stored(following, "labels")
        labels = following.select("node", "label")
        if following.filter("label < before").isEmpty():
            return labels


def _pairs_of_small(members: DataFrame) -> DataFrame:
    buckets = members.filter(F.col("size") <= SMALL).groupBy("bucket").agg(F.sort_array(F.collect_list("node")).alias("nodes"))
    pairs = F.flatten(
        F.transform(
            "nodes", lambda a, i: F.transform(F.slice("nodes", i + 2, SMALL), lambda b: F.struct(a.alias("a"), b.alias("b")))
        )
    )
    return buckets.select(F.inline(pairs))


def _pairs_with_central(members: DataFrame) -> DataFrame:
    """Each text of large buckets with one other: of the most central texts of its buckets, that in most company."""
    large = members.filter(F.col("size") > SMALL)
    central = large.groupBy("bucket").agg(F.max(F.struct("company", (-F.col("node")).alias("other"))).alias("central"))
    met = large.join(central, "bucket").filter("node != -central.other").groupBy("node").agg((-F.max("central").other).alias("other"))
    return met.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b"))


def _linked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs whose texts are similar enough."""
    ones, others = texts.toDF("a", "text_a"), texts.toDF("b", "text_b")
    aligned = pairs.join(ones, "a").join(others, "b").select("a", "b", _alignments("text_a", "text_b").alias("similarity"))
    return aligned.filter(F.col("similarity") >= SIMILARITY).select("a", "b")


def _links_between_classes(members: DataFrame, labels: DataFrame, texts: DataFrame) -> DataFrame:
    """Links that join all classes with similar texts in a common large bucket."""
    large = members.filter(F.col("size") > SMALL).select("bucket", "node").join(labels, "node", "left")
    large = large.withColumn("class", F.coalesce("label", "node")).join(texts.select("node", "bytes", "level"), "node")
    mixed = large.groupBy("bucket").agg(F.min("class").alias("least"), F.max("class").alias("most")).filter("least != most")
    large = stored(large.join(mixed, "bucket").select("bucket", "node", "class", "bytes", "level"), "mixed-buckets")

    # Texts of similar enough length are of one level, or of neighbouring ones.  At each level a class
    # that fills blocks has its own; the others of a bucket share blocks, as class -1.
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("bytes") / BLOCK_BYTES))
    own = large.groupBy("bucket", "level", "class").agg(blocks.alias("blocks"))
    own = own.select("bucket", "level", "class", F.when(F.col("blocks") > 1, F.col("class")).otherwise(-1).alias("of"))
    placed = large.join(own, ["bucket", "level", "class"])
    placed = placed.join(placed.groupBy("bucket", "level", "of").agg(blocks.alias("blocks")), ["bucket", "level", "of"])
    placed = placed.withColumn("block", F.struct("level", "of", F.pmod(F.xxhash64("node"), "blocks").alias("part")))
    placed = stored(placed.select("bucket", "block", "node", "class"), "blocks")

    one = placed.select("bucket", F.col("block").alias("one")).distinct()
    other = one.withColumnRenamed("one", "other")
    meetings = one.join(other, "bucket").filter("one <= other and other.level - one.level <= 1 and (one.of != other.of or one.of = -1)")
    meetings = meetings.withColumn("block", F.explode(F.array_distinct(F.array("one", "other"))))
    rows = meetings.join(placed, ["bucket", "block"]).join(texts.select("node", "text"), "node")
    rows = rows.select("bucket", "one", "other", "node", "class", "text", F.expr("block = one").alias("in_one"), F.expr("block = other").alias("in_other"))
    # Comparing takes far longer than its few bytes suggest, so tasks are not merged by size.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartition(tasks, "bucket", "one", "other")
    return rows.groupBy("bucket", "one", "other").applyInArrow(_links_of_blocks, "a long, b long").distinct()


def classified(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``digest`` (of the text) and ``class_id`` of each row of ``documents``; ``class`` tells classes apart."""
    rows = stored(documents.select("doc_id", _digest("text").alias("digest"), _sketches("text").alias("sketches")), "sketches")
    distinct = rows.groupBy("digest").agg(F.first("sketches").alias("sketches"), F.min("doc_id").alias("first_id"))
    distinct = stored(distinct.withColumn("node", F.monotonically_increasing_id()), "texts")

    members = distinct.select("node", F.explode("sketches").alias("bucket"))
    members = members.join(members.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1"), "bucket")
    company = members.groupBy("node").agg(F.sum("size").alias("company"))
    members = stored(members.join(company, "node"), "buckets")

    compared = members.select("node").distinct().join(distinct, "node").select("node", "digest")
    texts = documents.select(_digest("text").alias("digest"), "text").join(compared, "digest")
    texts = texts.groupBy("node").agg(F.first("text").alias("text"))
    level = F.floor(F.log(F.greatest(F.size(words(F.col("text"))), F.lit(1)).cast("double")) / -math.log(SIMILARITY))
    texts = stored(texts.select("*", F.coalesce(F.octet_length("text"), F.lit(0)).alias("bytes"), level.alias("level")), "compared-texts")

    pairs = _pairs_of_small(members).union(_pairs_with_central(members)).distinct()
    links = stored(_linked(pairs, texts.select("node", "text")), "similar")
    further = stored(_links_between_classes(members, components(links), texts), "similar")
    labels = components(links.union(further))

    named = distinct.select("node", "digest", "first_id").join(labels, "node", "left").withColumn("class", F.coalesce("label", "node"))
    names = named.groupBy("class").agg(F.min("first_id").alias("class_id"))
    return rows.select("doc_id", "digest").join(named.join(names, "class").select("digest", "class", "class_id"), "digest")


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each class, that with the smallest id, with all its columns."""
    row = lambda key, digest: F.md5(F.concat_ws(" ", F.coalesce(key.cast("string"), F.lit("")), F.hex(digest)).cast("binary"))
    kept = classified(documents).groupBy("class").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "digest")).alias("first"))
    kept = kept.select(row(F.col("first.doc_id"), F.col("first.digest")).alias("row"))
    rows = documents.select(row(F.col("doc_id"), _digest("text")).alias("row"), F.struct("*").alias("document"))
    return rows.join(kept, "row").dropDuplicates(["row"]).select("document.*")


def document_classes(spark: SparkSession, tables: str) -> DataFrame:
    """The class of near duplicates of each document."""
    return classified(table(spark, tables, "documents").select("doc_id", "text")).select("doc_id", "class_id")
