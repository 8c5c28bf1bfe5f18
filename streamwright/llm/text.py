"""Column expressions over texts.

A word is a run of characters other than the ASCII white space (space, tab,
line feed, vertical tab, form feed, carriage return).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BREAKS = "\t\n\x0b\f\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words(text: Column) -> Column:
    return F.array_remove(F.split(F.translate(text, BREAKS, " " * len(BREAKS)), " ", -1), "")


def count_of(text: Column, characters: str) -> Column:
    """How many characters of ``text`` are among ``characters``."""
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def repeated_words(of_words: Column, span: int = 5) -> Column:
    """Words covered by windows of ``span`` words that occur twice or more, each occurrence counted.

    Windows are compared by 64-bit hashes.  Only a text with an equal pair of
    windows sorts them; the covered words then follow from the distances
    between repeated windows.
    """

    def covered(at: Column) -> Column:
        return F.aggregate(F.transform(at, lambda x, j: F.least(F.lit(span), F.coalesce(F.get(at, j + 1) - x, F.lit(span)))),
                           F.lit(0), lambda acc, x: acc + x)

    def places(ordered: Column) -> Column:
        same = lambda x, j: F.coalesce(F.get(ordered, j)["h"] == x["h"], F.lit(False))
        return F.sort_array(F.transform(F.filter(ordered, lambda x, j: same(x, j - 1) | same(x, j + 1)), lambda x: x["i"]))

    def repeats(windows: Column) -> Column:
        pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(let(let(pairs, places), covered))

    def windows_of(hashes: Column) -> Column:
        return F.transform(F.slice(hashes, 1, F.size(hashes) - (span - 1)),
                           lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, span)]))

    counted = let(let(F.transform(of_words, lambda w: F.xxhash64(w)), windows_of), repeats)
    return F.when(F.size(of_words) < span + 1, 0).otherwise(counted).cast("long")
