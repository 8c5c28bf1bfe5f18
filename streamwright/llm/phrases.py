"""Phrases: neighbouring words that occur together far more often than chance.

Frequent words get small numbers, the most frequent ones the smallest.  A pair
of neighbouring words is then a cell of a large square, cut into tiles.  Most
pairs of a corpus lie in a few tiles, which are counted directly, with one
counter per cell; the pairs of all other tiles are sorted and counted.  The
frequent pairs are numbered in the same way, and two of them that overlap in
one word make three words, and so on, so that every length is one more pass
over pairs.

A phrase can only be frequent if both its parts are, so each pass counts pairs
of frequent parts only.  Numbers are held for a fixed count of the most
frequent words or phrases; all others are known by a hash, and a bitmap of
fixed size tells most of the frequent ones from the rest before they are
counted exactly.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamwright.llm.groups import store
from streamwright.session import new_work_dir

NUMBERED = 1 << 18  # most frequent words, and phrases of each length, that get numbers
TILE_BITS = 10
DENSE_PAIRS = 1 << 16  # pairs from which a tile is counted directly
BITMAP_BITS = 26
GATHERED_PAIRS = 500_000
HELD_WORDS = 100_000
HELD_TEXTS = 200  # texts read at a time
NONE = -1  # a word that is not frequent, or the end of a piece

# A-Z in lower case, line ends as marks that part pieces, tabs as spaces.
PARTING = b".,;:!?\n\x0b\x0c\r"
LETTERS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t" + PARTING, b"abcdefghijklmnopqrstuvwxyz " + b"." * len(PARTING))


def words_of(text: bytes) -> list[bytes]:
    """Words in order, with ``.`` between pieces."""
    return text.translate(LETTERS).replace(b".", b" . ").split()


def word_key(lang: bytes, word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(lang + b"\0" + word) >> 2


def pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One key per pair: its cell if both parts are numbered, otherwise a hash beyond all cells."""
    keys = (left << 31) | right
    hashed = np.flatnonzero((left < 0) | (right < 0))
    if len(hashed):
        a, b = left[hashed].view(np.uint64), right[hashed].view(np.uint64)
        mixed = (a ^ (a >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + b
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
        keys[hashed] = ((mixed ^ (mixed >> np.uint64(31))) >> np.uint64(2)).view(np.int64) | (1 << 62)
    return keys


class Numbers:
    """Numbers of the most frequent units of one length, and which other keys may be frequent too."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, bitmap: np.ndarray | None):
        ranked = keys[np.lexsort((keys, -counts))]
        order = np.argsort(ranked)
        self.keys, self.ranks, self.bitmap = ranked[order], order.astype(np.int64), bitmap

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; below -1 for a frequent key without one, -1 for all others."""
        found = np.full(len(keys), NONE, np.int64)
        if len(self.keys):
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            found = np.where(self.keys[at] == keys, self.ranks[at], found)
        if self.bitmap is not None:
            other = np.flatnonzero(found < 0)
            bit = keys[other] & (64 * len(self.bitmap) - 1)
            other = other[(self.bitmap[bit >> 6] >> (bit & 63).astype(np.uint64)) & np.uint64(1) == 1]
            found[other] = -2 - (keys[other] & ((1 << 62) - 1))
        return found


def number(units: DataFrame) -> Numbers:
    """Number the most frequent rows of ``units`` (``key``, ``count``), at most :data:`NUMBERED`."""
    level = F.floor(F.log2("count") * 16).cast("int")
    above, lowest = 0, None
    for r in sorted(units.groupBy(level.alias("level")).count().collect(), reverse=True):  # a few hundred at most
        above += r["count"]
        if above > NUMBERED:
            lowest = r.level
            break
    numbered = F.lit(True) if lowest is None else level > lowest
    top = units.where(numbered).select("key", "count").toArrow()
    bitmap = None
    if lowest is not None:
        bit = F.col("key").bitwiseAND(F.lit((1 << BITMAP_BITS) - 1))
        set_bits = (units.where(~numbered).groupBy(F.shiftright(bit, 6).alias("at"))
                    .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(F.lit(63)).cast("int"))).alias("bits")).toArrow())
        bitmap = np.zeros(1 << (BITMAP_BITS - 6), np.uint64)
        bitmap[set_bits.column("at").to_numpy()] = set_bits.column("bits").to_numpy().view(np.uint64)
    return Numbers(top.column("key").to_numpy(), top.column("count").to_numpy(), bitmap)


def count_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs and how often each occurs: full tiles by direct address, the rest sorted."""
    side = 1 << TILE_BITS
    out = []
    numbered = (left >= 0) & (right >= 0)
    across = -(-NUMBERED >> TILE_BITS) + 1
    tile = np.where(numbered, (left >> TILE_BITS) * across + (right >> TILE_BITS), across * across)
    for t in np.flatnonzero(np.bincount(tile, minlength=across * across + 1)[:-1] >= DENSE_PAIRS):
        here = tile == t
        cells = np.bincount((left[here] & (side - 1)) << TILE_BITS | (right[here] & (side - 1)), minlength=side * side)
        hit = np.flatnonzero(cells)
        out.append(((t // across << TILE_BITS) + (hit >> TILE_BITS), (t % across << TILE_BITS) + (hit & (side - 1)), cells[hit]))
        tile[here] = -1
    rest = np.flatnonzero(tile >= 0)
    rest = rest[np.lexsort((right[rest], left[rest]))]
    a, b = left[rest], right[rest]
    first = np.flatnonzero(np.r_[len(a) > 0, (a[1:] != a[:-1]) | (b[1:] != b[:-1])])
    out.append((a[first], b[first], np.diff(np.r_[first, len(a)])))
    return tuple(np.concatenate(x) for x in zip(*out))


def neighbours(ids: np.ndarray, known: list[Numbers]) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping frequent phrases side by side; ``known`` numbers the phrases of 2, 3, ... words."""
    at = np.flatnonzero(ids != NONE)
    ids = ids[at]
    for numbers in [*known, None]:
        beside = np.flatnonzero(at[1:] == at[:-1] + 1)
        left, right, at = ids[beside], ids[beside + 1], at[beside]
        if numbers is None:
            return left, right
        ids = numbers.find(pair_keys(left, right))
        at, ids = at[ids != NONE], ids[ids != NONE]


def frequent_phrases(texts: DataFrame, min_count: int, longest: int, folder: str) -> tuple[DataFrame, DataFrame]:
    """All phrases of 1 to ``longest`` words with ``min_count`` occurrences or more, and the words of each language.

    ``texts`` has ``lang`` and ``text`` (binary).  The first result has ``lang``,
    ``words`` and ``count``, the second ``lang`` and ``n``.
    """
    spark = texts.sparkSession

    def count_words(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, Counter] = defaultdict(Counter)
        for part in parts:
            for at in range(0, part.num_rows, HELD_TEXTS):
                some = part.slice(at, HELD_TEXTS)
                for lang, text in zip(some.column(0).to_pylist(), some.column(1)):
                    seen[lang].update(words_of(text.as_py()))
                if sum(map(len, seen.values())) > HELD_WORDS:
                    yield counted(seen)
                    seen.clear()
        yield counted(seen)

    def counted(seen: dict[str, Counter]) -> pa.RecordBatch:
        rows = [(lang, word, word_key(lang.encode(), word), n) for lang, words in seen.items() for word, n in words.items() if word != b"."]
        columns = zip(*rows) if rows else [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, [pa.string(), pa.binary(), pa.int64(), pa.int64()])],
                                          ["lang", "word", "key", "count"])

    words = store(texts.mapInArrow(count_words, "lang string, word binary, key long, count long")
                  .groupBy("lang", "word", "key").agg(F.sum("count").alias("count")), f"{folder}/words")
    totals = words.groupBy("lang").agg(F.sum("count").alias("n"))
    units = words.where(F.col("count") >= min_count).select("key", "lang", F.array(F.col("word").cast("string")).alias("words"), "count")
    numbers = number(units)

    def encode(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, dict[bytes, int]] = defaultdict(lambda: {b".": NONE})
        for part in parts:
            for at in range(0, part.num_rows, HELD_TEXTS):
                some = part.slice(at, HELD_TEXTS)
                split = [(lang, words_of(text.as_py())) for lang, text in zip(some.column(0).to_pylist(), some.column(1))]
                for lang in {lang for lang, _ in split}:
                    new = list({w for own, found in split if own == lang for w in found} - known[lang].keys())
                    known[lang].update(zip(new, numbers.find(np.array([word_key(lang.encode(), w) for w in new], np.int64)).tolist()))
                ids = [np.array([*map(known[lang].__getitem__, found), NONE], np.int64) for lang, found in split]
                if sum(map(len, known.values())) > HELD_WORDS:
                    known.clear()
                ids = [x[np.r_[True, (x[1:] != NONE) | (x[:-1] != NONE)]].tobytes() for x in ids]
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.binary())], ["ids"])

    encoded = store(texts.mapInArrow(encode, "ids binary"), f"{folder}/ids")
    found, known = [units], []
    for length in range(2, longest + 1):

        def count(parts: Iterator[pa.RecordBatch], known=tuple(known)) -> Iterator[pa.RecordBatch]:
            held, size = [], 0
            for part in parts:
                for at in range(0, part.num_rows, HELD_TEXTS):
                    ids = b"".join(part.column(0).slice(at, HELD_TEXTS).to_pylist())
                    held.append(neighbours(np.frombuffer(ids, np.int64), known))
                    size += len(held[-1][0])
                    if size >= GATHERED_PAIRS:
                        yield pairs(held)
                        held, size = [], 0
            if held:
                yield pairs(held)

        def pairs(held: list) -> pa.RecordBatch:
            left, right, n = count_pairs(*map(np.concatenate, zip(*held)))
            return pa.RecordBatch.from_arrays([*map(pa.array, (left, right, n))], ["left", "right", "count"])

        def keyed(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in parts:
                keys = pair_keys(part.column(0).to_numpy(), part.column(1).to_numpy())
                yield pa.RecordBatch.from_arrays([pa.array(keys), *part.columns], ["key", "left", "right", "count"])

        def numbered(parts: Iterator[pa.RecordBatch], numbers=numbers) -> Iterator[pa.RecordBatch]:
            for part in parts:
                ids = pa.array(numbers.find(part.column(0).to_numpy()))
                yield pa.RecordBatch.from_arrays([ids, *part.columns[1:]], ["id", "lang", "words"])

        shorter = found[-1].select("key", "lang", "words").mapInArrow(numbered, "id long, lang string, words array<string>")
        often = (encoded.mapInArrow(count, "left long, right long, count long").groupBy("left", "right")
                 .agg(F.sum("count").alias("count")).where(F.col("count") >= min_count)
                 .mapInArrow(keyed, "key long, left long, right long, count long"))
        ends = shorter.select(F.col("id").alias("right"), F.element_at("words", -1).alias("end"))
        longer = (often.join(shorter.withColumnRenamed("id", "left"), "left").join(ends, "right")
                  .select("key", "lang", F.concat("words", F.array("end")).alias("words"), "count"))
        found.append(store(longer, f"{folder}/{length}"))
        if length < longest:
            numbers = number(found[-1])
            known.append(numbers)
    every = found[0]
    for units in found[1:]:
        every = every.union(units)
    return every.select("lang", "words", "count"), totals


def _whole_quotient(dividend: list[Column], divisor: list[Column]) -> Column:
    """Exact quotient of two products without its fraction, both beyond 64 bits."""
    product = lambda parts: parts[0].cast("decimal(19,0)") * parts[1].cast("decimal(19,0)")
    return F.call_function("div", product(dividend), product(divisor))


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = 100, longest: int = 5,
                 within_percent: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than chance.

    Words are runs of characters other than space and tab, with A-Z in lower
    case; punctuation and line ends part pieces, and no phrase runs over them.
    A phrase has 2 to ``longest`` words and ``min_count`` occurrences or more,
    overlapping ones included.  It is scored at each cut into two parts with
    ``1000 * a * n / (l * r)``, rounded down: ``a`` its occurrences, ``l`` and
    ``r`` those of its parts, ``n`` all words of the language; the lowest
    score counts, of equal ones the first.  A phrase is left out if a longer
    one that holds it has at least ``within_percent`` of its occurrences.

    Returns ``lang`` (null: ``und``), ``rank`` from 1, ``phrase``, ``a``,
    ``l``, ``r``, ``n`` and ``score``.  Null and empty texts have no words, and
    repeated rows count each time; other columns are not read.
    """
    folder = new_work_dir(docs.sparkSession, "phrases")
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                        F.col(text_col).cast("binary").alias("text")).where("text is not null")
    phrases, totals = frequent_phrases(texts, min_count, longest, folder)
    size = F.size("words")
    longer = phrases.where(size > 2)
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda k: F.transform(
        F.sequence(F.lit(1), size - k + 1), lambda i: F.slice("words", i, k))))
    held = longer.select("lang", F.explode(inner).alias("words"), F.col("count").alias("around")).groupBy("lang", "words").agg(F.max("around").alias("around"))

    cut = phrases.where(size > 1).select("lang", "words", F.col("count").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cut = cut.withColumns({"first": F.slice("words", F.lit(1), F.col("k")), "rest": F.slice("words", F.col("k") + 1, size - F.col("k"))})
    part = lambda name, count: phrases.select("lang", F.col("words").alias(name), F.col("count").alias(count))
    scored = (cut.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"]).join(totals, "lang")
              .withColumn("score", _whole_quotient([F.col("a") * 1000, F.col("n")], [F.col("l"), F.col("r")])))
    lowest = scored.groupBy("lang", "words", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    kept = (lowest.join(held, ["lang", "words"], "left").where(F.coalesce(F.col("around") * 100 < F.col("a") * within_percent, F.lit(True)))
            .select("lang", F.array_join("words", " ").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return (kept.withColumn("rank", rank).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
