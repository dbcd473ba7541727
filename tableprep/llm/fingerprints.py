"""Order MinHash fingerprints: short signatures that follow the edit distance of texts.

A text is cut into runs of ``WIDTH`` words.  Repeated runs are numbered by
occurrence, so that repetition counts.  Each run is hashed once, and the hash
deals it to one of ``BINS`` bins; a bin keeps its ``PICKS`` smallest runs, puts
them back in text order and hashes them together.  Two texts agree in a bin
only if they share these runs in the same order, so moved passages lower the
likeness as edits do.

Equal texts have equal fingerprints.  A text shorter than ``WIDTH`` words is
one run.  A null text counts as empty; empty texts have an empty fingerprint
and are fully alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tableprep.llm.expressions import by_hash_and_position, hashed, let, low_bits, windows, words

WIDTH = 3
PICKS = 2
BIN_BITS = 6


def _numbered(keys: Column, mask: Column) -> Column:
    """Sorted keys with a hash of their own for each later occurrence of a run; see ``by_hash_and_position``."""
    same = lambda a, b: F.coalesce(a.bitwiseXOR(b).between(F.lit(0), mask), F.lit(False))
    first = F.filter(keys, lambda k, i: ~same(k, F.get(keys, i - 1)))
    again = F.filter(keys, lambda k, i: same(k, F.get(keys, i - 1)))

    def relabel(again: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.size(again) - 1), lambda i: ~same(again[i], F.get(again, i - 1)))
        label = lambda k, nth: F.xxhash64(F.shiftright(k, 32), nth).bitwiseAND(F.bitwise_not(mask)).bitwiseOR(k.bitwiseAND(mask))
        return let(
            starts,
            lambda s: F.flatten(
                F.transform(
                    s,
                    lambda start, n: F.transform(
                        F.slice(again, start + 1, F.coalesce(F.get(s, n + 1), F.size(again)) - start), lambda k, nth: label(k, nth)
                    ),
                )
            ),
        )

    return let(again, lambda a: F.when(F.size(a) == 0, first).otherwise(F.sort_array(F.concat(first, relabel(a)))))


def _entries(keys: Column, mask: Column) -> Column:
    """For each bin with runs, six hex digits: the bin and a hash of its smallest runs in text order."""
    bin_of = lambda k: F.shiftright(k, 64 - BIN_BITS)
    chosen = F.filter(keys, lambda k, i: F.coalesce(bin_of(F.get(keys, i - PICKS)) != bin_of(k), F.lit(True)))

    def entry(picked: Column, k: Column, i: Column) -> Column:
        runs = F.filter(F.slice(picked, i + 1, PICKS), lambda x: bin_of(x) == bin_of(k))
        # Position first, then what identifies the run whatever the text's length.
        placed = F.sort_array(F.transform(runs, lambda x: F.struct(x.bitwiseAND(mask), F.shiftright(x, 32).alias("run"))))
        value = F.shiftrightunsigned(F.xxhash64(placed["run"]), 46).bitwiseOR(F.shiftleft(bin_of(k).bitwiseAND(2**BIN_BITS - 1), 18))
        return F.lower(F.lpad(F.hex(value), 6, "0"))

    def all_entries(picked: Column) -> Column:
        starts = F.filter(F.transform(picked, lambda k, i: F.when(F.coalesce(bin_of(F.get(picked, i - 1)) != bin_of(k), F.lit(True)), i)), lambda i: i.isNotNull())
        return F.transform(starts, lambda i: entry(picked, picked[i], i))

    return let(chosen, all_entries)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text as one string."""
    runs = let(
        hashed(words(text)),
        lambda h: F.when(F.size(h).between(1, WIDTH - 1), F.array(F.xxhash64(h))).otherwise(windows(h, WIDTH)),
    )
    return let(
        runs,
        lambda r: let(
            low_bits(F.size(r)),
            lambda mask: let(by_hash_and_position(r, mask), lambda k: let(_numbered(k, mask), lambda n: F.array_join(_entries(n, mask), " "))),
        ),
    )


def likeness(one: Column, other: Column) -> Column:
    """The share of runs that two texts have in common and in order, from 0 to 1, by their fingerprints."""
    bins = lambda entries: F.transform(entries, lambda e: F.shiftright(F.conv(e, 16, 10).cast("int"), 18))
    a, b = F.split(one, " "), F.split(other, " ")
    agreeing = F.size(F.array_intersect(a, b)) / F.size(F.array_union(bins(a), bins(b)))
    return F.when(one == other, 1.0).when((one == "") | (other == ""), 0.0).otherwise(F.pow(agreeing, F.lit(1 / PICKS)))
