"""Column helpers shared by the operators of this package."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\f\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, also where ``body`` uses it inside a lambda."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text, in order; an empty array for a null text or one without words."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def hashed(items: Column) -> Column:
    """A 64-bit hash for each string of an array."""
    return F.transform(items, lambda w: F.xxhash64(w))


def windows(hashes: Column, width: int) -> Column:
    """A 64-bit hash for each run of ``width`` neighbours in an array of hashes; empty if it is shorter."""
    return let(
        hashes,
        lambda h: F.when(F.size(h) < width, F.array().cast("array<bigint>")).otherwise(
            F.transform(F.sequence(F.lit(0), F.size(h) - width), lambda i: F.xxhash64(*[h[i + j] for j in range(width)]))
        ),
    )


def low_bits(count: Column) -> Column:
    """A mask wide enough to hold any position below ``count``."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), F.length(F.bin(count))) - 1


def by_hash_and_position(hashes: Column, mask: Column) -> Column:
    """Hashes sorted, with the position of each in the bits of ``mask``, so that equal ones are neighbours."""
    keep = F.bitwise_not(mask)
    return F.sort_array(F.transform(hashes, lambda h, i: h.bitwiseAND(keep).bitwiseOR(i.cast("bigint"))))


def unit_hash(*cols: Column) -> Column:
    """A number in (0, 1) that depends only on the values: the same in each run."""
    return (F.shiftrightunsigned(F.xxhash64(*cols), 11).cast("double") + 0.5) / float(1 << 53)
