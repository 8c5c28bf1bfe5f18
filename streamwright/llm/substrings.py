"""Remove passages that occur more than once in a corpus.

Every window of consecutive words has an anchor: its short word sequence with
the smallest hash.  Equal windows have equal anchors, so only passages whose
anchor occurs twice are looked at, and dealing them by anchor brings all
equal windows to one shard.  Each shard is indexed by an FM-index; its
passages are streamed through backward search, which gives the longest
repeated sequence up to a word, and windows within one are repeated.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamwright.llm.fm_index import FMIndex
from streamwright.llm.groups import cells, store
from streamwright.llm.simhash import runs
from streamwright.session import new_work_dir

ANCHOR_WORDS = 8
INDEX_WORDS = 400_000
BLOCK_ROWS = 4096


def anchors(words: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that share an anchor: first window, number of windows and anchor value."""
    count = len(words) - window + 1
    if count < 1:
        return (np.zeros(0, np.int64),) * 3
    size = min(ANCHOR_WORDS, window)
    marks = np.fromiter(map(crc32, words), np.uint64, len(words))
    value = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        value = value * np.uint64(0x9E3779B97F4A7C15) + marks[i:i + len(value)]
    value ^= value >> np.uint64(32)
    value *= np.uint64(0xD6E8FEB86659FD93)
    value ^= value >> np.uint64(32)
    place = np.uint64((1 << 28) - 1)  # low bits: the place, so that the first of equal values wins
    lowest, width, wanted = (value & ~place) | np.arange(len(value), dtype=np.uint64), 1, window - size + 1
    while width < wanted:
        step = min(width, wanted - width)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        width += step
    at = (lowest & place).astype(np.int64)
    first = np.flatnonzero(np.r_[True, np.diff(at) != 0])
    return first, np.diff(np.r_[first, count]), value[at[first]].view(np.int64)


def repeated_windows(passages: list[list[bytes]], copies: np.ndarray, window: int) -> list[int]:
    """For each passage, the windows that occur twice or more in all passages, as bits."""
    numbers: dict[bytes, int] = {}
    sequences = [np.array([numbers.setdefault(w, len(numbers) + 1) for w in p], np.int64) for p in passages]
    index = FMIndex(sequences, copies)
    lengths = np.array([len(s) for s in sequences])
    text, ends = np.concatenate(sequences), np.cumsum(lengths)
    tail = index.repeated_lengths(text, ends, lengths)
    masks = [0] * len(passages)
    rest = []
    for i, (n, m) in enumerate(zip(lengths.tolist(), tail.tolist())):
        windows = n - window + 1
        known = max(0, m - window + 1)  # windows within the repeated tail
        masks[i] = ((1 << known) - 1) << (windows - known)
        rest += [(i, k, ends[i] - n + k + window) for k in range(windows - known)]
    if rest:
        owner, k, end = np.array(rest, np.int64).T
        whole = index.repeated_lengths(text, end, np.full(len(end), window)) == window
        for i, bit in zip(owner[whole].tolist(), k[whole].tolist()):
            masks[i] |= 1 << bit
    return masks


def remove_repeated(docs: DataFrame, window: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove each word covered by a window of ``window`` words that also starts elsewhere.

    Windows lie within one document and are judged on the input.  Returns one
    row per input row: ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``
    (the other words, unchanged, joined by one space).  A null text has no
    words.  Ids may be null or repeat, and repeated rows are copies like any
    other; other columns are not read.
    """
    if not ANCHOR_WORDS <= window <= 62 + ANCHOR_WORDS:
        raise ValueError(f"window must be {ANCHOR_WORDS} to {62 + ANCHOR_WORDS} words")
    folder = new_work_dir(docs.sparkSession, "substrings")
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(0)).alias("id"), F.hash(text, F.col(id_col).isNull()).alias("mark"),
                        F.col(id_col).cast("long").alias("doc_id"), text.alias("text"))

    def find(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found = [_hashed_anchors(t.as_py().split(), window) for t in part.column(2)]
            row = pa.array(np.repeat(np.arange(part.num_rows), [len(f[0]) for f in found]))
            columns = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.int64)] * 4
            yield pa.RecordBatch.from_arrays([part.column(0).take(row), part.column(1).take(row), *map(pa.array, columns)],
                                             ["id", "mark", "start", "windows", "anchor", "passage"])

    # A passage is known by its anchor and its own hash: 128 bits.
    runs_of = store(texts.select("id", "mark", "text").mapInArrow(
        find, "id long, mark int, start long, windows long, anchor long, passage long"), f"{folder}/anchors")
    twice = runs_of.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    shared = store(runs_of.join(twice, "anchor"), f"{folder}/shared")
    distinct = shared.groupBy("anchor", "passage").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("id", "mark", "start", "windows")).alias("at"))
    dealt = cells(distinct, "anchor", "passage", BLOCK_ROWS, alone=True)
    wanted = (dealt.groupBy("at.id", "at.mark")
              .agg(F.collect_list(F.struct("cell", "anchor", "passage", "copies", "at.start", "at.windows")).alias("cuts")))

    def cut(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            rows = []
            for body, chosen in zip(*(c.to_pylist() for c in part.columns)):
                words = body.split()
                rows += [(r["cell"], r["anchor"], r["passage"], r["copies"],
                          b" ".join(words[r["start"]:r["start"] + r["windows"] + window - 1])) for r in chosen]
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(zip(*rows) if rows else [[]] * 5, kinds)],
                                             ["cell", "anchor", "passage", "copies", "words"])

    def search(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell, anchor, passage, copies, words in runs(parts):
            begin, held, size = 0, set(), 0
            cuts = np.flatnonzero(np.r_[True, np.diff(cell) != 0, True]).tolist()
            for a, b in [*zip(cuts[:-1], cuts[1:]), (len(cell), len(cell))]:
                if a == len(cell) or anchor[a] in held or size > INDEX_WORDS:  # blocks of one anchor must not meet twice
                    masks = repeated_windows([w.split() for w in words[begin:a]], copies[begin:a], window)
                    yield pa.RecordBatch.from_arrays([pa.array(anchor[begin:a]), pa.array(passage[begin:a]), pa.array(masks, pa.int64())],
                                                     ["anchor", "passage", "mask"])
                    begin, held, size = a, set(), 0
                if a < b:
                    held.add(anchor[a])
                    size += sum(w.count(b" ") + 2 for w in words[a:b])

    # A row that is repeated as a whole gives its passages once per copy; one is enough to search.
    once = texts.select("id", "mark", "text").join(wanted, ["id", "mark"]).select("text", "cuts")
    masks = (once.mapInArrow(cut, "cell long, anchor long, passage long, copies long, words binary")
             .repartition("cell").sortWithinPartitions("cell", "passage")
             .mapInArrow(search, "anchor long, passage long, mask long")
             .groupBy("anchor", "passage").agg(F.bit_or("mask").alias("mask")).where("mask != 0"))
    masks = store(masks, f"{folder}/repeated")
    covered = store(shared.join(masks, ["anchor", "passage"]).groupBy("id", "mark")
                    .agg(F.collect_set(F.struct("start", "mask")).alias("covered")), f"{folder}/covered")

    def keep(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            out = []
            for body, found in zip(part.column(1), part.column(2)):
                words = body.as_py().split()
                total = len(words)
                if found.is_valid:
                    edge = np.zeros(total + 1, np.int64)
                    for r in found.as_py():
                        at = r["start"] + np.flatnonzero([r["mask"] >> k & 1 for k in range(63)])
                        np.add.at(edge, at, 1)
                        np.add.at(edge, at + window, -1)
                    words = [w for w, c in zip(words, np.cumsum(edge).tolist()) if not c]
                out.append((total, total - len(words), b" ".join(words)))
            columns = [pa.array(list(c), k) for c, k in zip(zip(*out) if out else [[]] * 3, [pa.int64(), pa.int64(), pa.binary()])]
            yield pa.RecordBatch.from_arrays([part.column(0), columns[0], columns[1], columns[2].cast(pa.string())],
                                             ["doc_id", "n_words", "n_removed", "kept_text"])

    return (texts.join(covered, ["id", "mark"], "left").select("doc_id", "text", "covered")
            .mapInArrow(keep, "doc_id long, n_words long, n_removed long, kept_text string"))


def _hashed_anchors(words: list[bytes], window: int) -> tuple[np.ndarray, ...]:
    """The runs of :func:`anchors`, each with the hash of all words that its windows cover."""
    first, count, value = anchors(words, window)
    line = b" ".join(words)
    starts = np.r_[0, np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)]
    spans = zip(starts[first].tolist(), (starts[first + count + window - 1] - 1).tolist())
    digest = xxhash.xxh3_64_intdigest
    return first, count, value, np.array([digest(line[a:b]) for a, b in spans], np.uint64).view(np.int64)
