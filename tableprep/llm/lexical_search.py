"""Ranked lexical search by pipelined term partitioning.

The index is dealt out by terms: each of the ``OWNERS`` holds the postings of
the terms in one range of document frequencies, the rarest first.  A bundle of
items visits the owners one after the other.  It carries the score that each
item has given each document so far, an owner adds what its terms contribute,
and the best documents are chosen when the last owner is done.

Documents are dealt into slices of about ``SLICE`` documents, and a bundle has
accumulators for one slice at a time, so no task meets all postings of a common
term.  An accumulator is dropped as soon as all terms still to come could not
lift it to the ``TOP``-th score that its item has in the slice already; as the
rarest terms weigh most, few are left when the common ones are added.  This
changes no result.

Terms are runs of ASCII letters and digits and of all characters beyond ASCII,
with A to Z in lower case.  Scores are integers, see :func:`contribution`.  A
null or empty text has no terms: as an item it finds nothing, and as a document
it is never found.  Repeated items are answered each; repeated documents are
documents of their own, also where they share an id.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableprep.llm.storage import stored, table

TOP = 10
#: The greatest share of the documents that hold a term, for each owner of terms.
OWNERS = (1 / 256, 1 / 32, 1 / 8, 1.0)
SLICE = 8192
#: Items that travel together.
BUNDLE = 256
#: The size in bits of the filter that tells which terms any item has: 1 MB.
FILTER_BITS = 1 << 23

_TERM_BYTES = bytes(range(ord("0"), ord("9") + 1)) + bytes(range(ord("A"), ord("Z") + 1)) + bytes(range(ord("a"), ord("z") + 1)) + bytes(range(128, 256))
#: Every byte in lower case, or a space if it is not part of a term.
_FOLDED = bytes(b if b in _TERM_BYTES else 32 for b in range(256)).lower()

_COUNTED = T.StructType(
    [
        T.StructField("length", T.LongType()),
        T.StructField("terms", T.ArrayType(T.StringType())),
        T.StructField("counts", T.ArrayType(T.LongType())),
    ]
)
_BUNDLES = "slice int, bundle int, item long, terms array<string>, repeats array<long>, bounds array<double>, owners array<int>, docs array<long>, scores array<long>"


def term_counts(text: str | None) -> Counter[bytes]:
    """How often each term, in UTF-8, occurs in the text."""
    return Counter((text or "").encode().translate(_FOLDED).split())


def _counted(wanted: bytes | None):
    """The number of terms in a text, with repeats, and the counts of those that the filter lets through."""

    @F.arrow_udf(_COUNTED)
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bits = None if wanted is None else np.unpackbits(np.frombuffer(wanted, np.uint8), bitorder="little").tobytes()
        for texts in batches:
            lengths, terms, counts, ends = [], [], [], [0]
            for text in texts:
                found = term_counts(text.as_py())
                lengths.append(found.total())
                for term, n in found.items():
                    if bits is None or bits[zlib.crc32(term) % FILTER_BITS]:
                        terms.append(term)
                        counts.append(n)
                ends.append(len(terms))
            ends = pa.array(ends, pa.int32())
            yield pa.StructArray.from_arrays(
                [
                    pa.array(lengths, pa.int64()),
                    pa.ListArray.from_arrays(ends, pa.array(terms, pa.binary()).cast(pa.string())),
                    pa.ListArray.from_arrays(ends, pa.array(counts, pa.int64())),
                ],
                [field.name for field in _COUNTED],
            )

    return count


def term_filter(terms: DataFrame) -> bytes:
    """A bit for each term's place in a filter of ``FILTER_BITS`` bits, however many terms there are."""
    place = F.crc32(F.col("term").cast("binary")) % FILTER_BITS
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), (place % 64).cast("int"))
    words = np.zeros(FILTER_BITS // 64, np.int64)
    for row in terms.groupBy(F.floor(place / 64).alias("word")).agg(F.bit_or(bit).alias("bits")).collect():
        words[row.word] = row.bits
    return words.astype("<i8").tobytes()


def weight(documents: int, frequency: Column) -> Column:
    """What a term counts that ``frequency`` of the documents hold."""
    return F.floor(1000 * F.log((2.0 * documents + 2.0) / (2.0 * frequency + 1.0))).cast("bigint")


def contribution(weight: Column, count: Column, length: Column, documents: int, terms: int) -> Column:
    """What a term adds to a document's score.

    count: its occurrences in the document; length: the document's terms with
    repeats; documents, terms: how many there are with a term, and their terms.
    """
    longer = F.lit(25) + F.call_function("div", length * F.lit(75) * F.lit(documents).cast("bigint"), F.lit(max(terms, 1)).cast("bigint"))
    return weight * F.call_function("div", count * F.lit(1_000_000_000).cast("bigint"), count * 1000 + longer * 8)


def _add_terms(owner: int, top: int):
    """One owner's turn: add what its terms contribute, and drop documents that cannot be among the best any more."""

    def add(bundles: pa.Table, postings: pa.Table) -> pa.Table:
        places = np.unique(np.concatenate([_values(bundles["docs"]), _values(postings["docs"])]))
        of_term = {
            term: (np.searchsorted(places, _item(docs)), _item(added))
            for term, docs, added in zip(postings["term"].to_pylist(), postings["docs"], postings["added"])
        }
        docs, scores = [], []
        for row in range(bundles.num_rows):
            total = np.zeros(len(places), np.int64)
            total[np.searchsorted(places, _item(bundles["docs"][row]))] = _item(bundles["scores"][row])
            to_come = 0.0
            for term, repeats, bound, by in zip(*(bundles[name][row].as_py() for name in ("terms", "repeats", "bounds", "owners"))):
                if by > owner:
                    to_come += repeats * bound
                elif by == owner and term in of_term:
                    at, added = of_term[term]
                    total[at] += repeats * added
            least = np.partition(total, -top)[-top] - to_come if len(total) > top else 0
            kept = np.flatnonzero((total > 0) & (total >= least))
            docs.append(places[kept])
            scores.append(total[kept])
        return bundles.set_column(bundles.schema.get_field_index("docs"), "docs", pa.array(docs, pa.list_(pa.int64()))).set_column(
            bundles.schema.get_field_index("scores"), "scores", pa.array(scores, pa.list_(pa.int64()))
        )

    return add


def _item(numbers: pa.ListScalar) -> np.ndarray:
    return numbers.values.to_numpy(zero_copy_only=False) if numbers.values is not None else np.array([], np.int64)


def _values(numbers: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([np.array([], np.int64), *(chunk.flatten().to_numpy() for chunk in numbers.chunks)])


def search(documents: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` best documents (``doc_id``, ``text``) for each item (``item_id``, ``text``).

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``; equal scores
    rank by ``doc_id``, nulls first.  An item with fewer matches has fewer rows.
    """
    counted = _counted(None)(F.col("text"))
    asked = stored(items.select("item_id", F.monotonically_increasing_id().alias("item"), counted.alias("found")), "items")
    asked_terms = asked.select("item", F.inline(F.arrays_zip("found.terms", "found.counts")).alias("term", "repeats"))
    wanted = term_filter(asked_terms)

    counted = _counted(wanted)(F.col("text"))
    docs = stored(documents.select("doc_id", F.monotonically_increasing_id().alias("doc"), counted.alias("found")), "document-terms")
    totals = docs.filter("found.length > 0").agg(F.count("*").alias("documents"), F.coalesce(F.sum("found.length"), F.lit(0)).alias("terms")).first()
    postings = docs.select("doc", F.col("found.length").alias("length"), F.inline(F.arrays_zip("found.terms", "found.counts")).alias("term", "count"))

    known = postings.groupBy("term").agg(F.count("*").alias("frequency")).join(asked_terms.select("term").distinct(), "term")
    owner = sum((F.col("frequency") > share * totals.documents).cast("int") for share in OWNERS[:-1])
    known = stored(known.select("term", weight(totals.documents, F.col("frequency")).alias("weight"), owner.alias("owner")), "terms")

    slices = totals.documents // SLICE + 1
    asked_terms = asked_terms.join(known, "term").withColumn("bundle", F.pmod(F.xxhash64("item"), F.lit(asked.count() // BUNDLE + 1)).cast("int"))
    added = contribution(F.col("weight"), F.col("count"), F.col("length"), totals.documents, totals.terms)
    entry = F.struct("doc", added.alias("added"))
    index = postings.join(known, "term").groupBy("owner", F.pmod(F.xxhash64("doc"), F.lit(slices)).cast("int").alias("slice"), "term")
    index = index.agg(F.collect_list(entry).alias("entries")).select("owner", "slice", "term", "entries.doc", "entries.added")
    index = stored(index.toDF("owner", "slice", "term", "docs", "added"), "postings")

    # No term adds more than a million times its weight, however often a document holds it.
    term = F.struct("term", "repeats", (F.col("weight") * 1e6).alias("bound"), "owner")
    bundles = asked_terms.groupBy("item", "bundle").agg(F.collect_list(term).alias("t"))
    none = F.array().cast("array<long>")
    bundles = bundles.select(
        F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"), "bundle", "item", "t.term", "t.repeats", "t.bound", "t.owner", none, none
    ).toDF(*[field.split()[0] for field in _BUNDLES.split(", ")])
    visited = asked_terms.select("bundle", "term").distinct()
    for owner in range(len(OWNERS)):
        held = index.filter(F.col("owner") == owner).join(visited, "term").select("slice", "bundle", "term", "docs", "added")
        bundles = bundles.groupBy("slice", "bundle").cogroup(held.groupBy("slice", "bundle")).applyInArrow(_add_terms(owner, top), _BUNDLES)

    found = bundles.select("item", F.inline(F.arrays_zip("docs", "scores")).alias("doc", "score")).join(docs.select("doc", "doc_id"), "doc")
    best = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_first("doc_id"), "doc")
    ranked = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
    return ranked.join(asked.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, tables: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return search(table(spark, tables, "documents"), table(spark, tables, "benchmark"))
