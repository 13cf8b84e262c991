"""Document fingerprints by winnowing, in built-in SQL functions only.

Every run of ``GRAM`` words has a hash.  From every window of ``WINDOW``
neighbouring hashes the smallest is kept, the rightmost one if several are
equal, together with its position.  Two texts that share a run of at least
``GRAM + WINDOW - 1`` words therefore share an entry of their fingerprints.

An entry is one long: the hash in the upper bits and the position, counted
backwards, in the lower 31.  The smallest entry of a window is then the
smallest hash and, among equal hashes, the rightmost.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words hashed together; the hash of four words is put together from its two halves.
GRAM = 4
#: Neighbouring hashes of which one is kept.
WINDOW = 8
POSITION_BITS = 31


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def with_neighbour(values: Column, distance: int, combine: Callable[[Column, Column], Column]) -> Column:
    """Combine every element with the one ``distance`` further on; elements without one fall away."""
    left = F.greatest(F.size(values) - distance, F.lit(0))
    return F.zip_with(F.slice(values, F.lit(1), left), F.slice(values, F.lit(distance + 1), left), combine)


def winnowed(text: Column | str) -> Column:
    """Fingerprint of a text: its kept entries in order of their first window.

    Words are separated by ASCII white space.  A text of fewer than ``GRAM``
    words counts as one run, a text without words (NULL and empty texts
    included) has an empty fingerprint, and one with fewer hashes than a window
    keeps them all.
    """
    text = F.col(text) if isinstance(text, str) else text
    words = F.filter(F.split(F.coalesce(text, F.lit("")), "[ \\t\\n\\x0B\\f\\r]+"), lambda w: w != "")
    joined = lambda a, b: F.xxhash64(a, b)
    grams = lambda h: let(with_neighbour(h, 1, joined), lambda pairs: with_neighbour(pairs, 2, joined))
    whole = lambda h: F.when(F.size(h) >= GRAM, grams(h)).when(F.size(h) > 0, F.array(F.xxhash64(h))).otherwise(h)
    entry = lambda h, i: F.shiftleft(F.shiftrightunsigned(h, 64 - POSITION_BITS), POSITION_BITS).bitwiseOR(
        F.lit(2 ** POSITION_BITS - 1) - i)

    def smallest(entries: Column) -> Column:
        best = lambda values, distance: with_neighbour(values, distance, lambda a, b: F.least(a, b))
        wide = let(best(entries, 1), lambda two: let(best(two, 2), lambda four: best(four, 4)))
        return F.when(F.size(entries) >= WINDOW, F.array_distinct(wide)).otherwise(entries)

    return let(F.transform(words, lambda w: F.xxhash64(w)),
               lambda h: let(whole(h), lambda g: let(F.transform(g, entry), smallest)))


def positions(fingerprint: Column | str) -> Column:
    """The word positions at which the kept runs begin."""
    return F.transform(fingerprint, lambda e: (F.lit(2 ** POSITION_BITS - 1)
                                               - e.bitwiseAND(F.lit(2 ** POSITION_BITS - 1))).cast("int"))


def hashes(fingerprint: Column | str) -> Column:
    """The distinct hashes of a fingerprint, without positions."""
    return F.array_distinct(F.transform(fingerprint, lambda e: F.shiftright(e, POSITION_BITS)))


def likeness(a: Column, b: Column) -> Column:
    """Share of the hashes of two fingerprints that both have; 1 if both are empty."""
    both = let(F.struct(hashes(a).alias("a"), hashes(b).alias("b")),
               lambda s: F.struct(F.size(F.array_intersect(s["a"], s["b"])).alias("common"),
                                  (F.size(s["a"]) + F.size(s["b"])).alias("sizes")))
    return let(both, lambda s: F.when(s["sizes"] == 0, 1.0).otherwise(s["common"] / (s["sizes"] - s["common"])))


def fingerprint_text(fingerprint: Column | str) -> Column:
    """A fingerprint as text: its entries in hexadecimal, separated by spaces."""
    return F.array_join(F.transform(fingerprint, lambda e: F.hex(e)), " ")
