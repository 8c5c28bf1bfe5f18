"""SimHash near-duplicates, compared bit-sliced.

A text's fingerprint has 64 bits: each bit is the majority of that bit over
the hashes of the text's word shingles.  Two fingerprints within ``radius``
bits of each other agree on at least two of five bit ranges, so equal pairs of
ranges bring all such fingerprints together.  Inside a group the comparison
is bit-sliced: bit planes are stored vertically (one machine word holds one
bit of 64 fingerprints), carry-save counters update 64 distances per
operation, and words whose 64 distances all exceed the radius are abandoned.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamwright.llm.groups import cells, components, store
from streamwright.session import new_work_dir

SEED = 42
BANDS = (13, 13, 13, 13, 12)  # bit ranges of a fingerprint, lowest bits first
BLOCK_ROWS = 8192
SMALL_GROUP = 24
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingle_hashes(text: bytes, words_per_shingle: int) -> list[int]:
    """XXH64 of each shingle of the lower-cased text; a shorter text is one shingle."""
    words = text.lower().split()  # on bytes: A-Z only, and ASCII white space only
    if not words:
        return []
    line = b" ".join(words)
    if len(words) <= words_per_shingle:
        return [xxhash.xxh64_intdigest(line, SEED)]
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = [0, *ends[:-words_per_shingle].tolist()]
    digest = xxhash.xxh64_intdigest
    return [digest(line[s:e], SEED) for s, e in zip(starts, (ends[words_per_shingle - 1:] - 1).tolist())]


def majority_bits(hashes: np.ndarray) -> int:
    """The 64 bits that are set in over half of ``hashes`` (zero for none)."""
    ones = np.zeros(64, np.int64)
    lanes = np.uint64(0x0001000100010001)
    for at in range(0, len(hashes), 65535):  # a lane of 16 bits counts that far
        part = hashes[at:at + 65535]
        for k in range(16):
            total = int(np.add.reduce((part >> np.uint64(k)) & lanes))
            for lane in range(4):
                ones[16 * lane + k] += (total >> (16 * lane)) & 0xFFFF
    return sum(1 << i for i in np.flatnonzero(2 * ones > len(hashes)).tolist())


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 words_per_shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long, the 64 bits as signed) of every row."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            marks = np.zeros(part.num_rows, np.uint64)
            for i, text in enumerate(part.column(1)):
                found = shingle_hashes(text.as_py() or b"", words_per_shingle)
                if found:
                    marks[i] = majority_bits(np.array(found, np.uint64))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(marks.view(np.int64))], ["doc_id", "fingerprint"])

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
            .mapInArrow(batches, "doc_id long, fingerprint long"))


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Bit ``p`` of value ``i`` as bit ``i % 64`` of word ``[p, i // 64]``."""
    padded = np.zeros(-(-len(values) // 64) * 64, np.uint64)
    padded[:len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)


def within_radius(differences: Iterator[np.ndarray], shape: tuple[int, int], radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Where at most ``radius`` of the 64 difference planes are set.

    ``differences(p, rows, words)`` gives plane ``p`` at the positions still
    compared.  The counters start so high that one more than ``radius`` carries
    out of the top bit.  Returns the positions (row, value) of the rest.
    """
    width = max(1, radius.bit_length())
    start = (1 << width) - 1 - radius
    rows, words = (x.ravel() for x in np.indices(shape))
    counters = [np.full(len(rows), ALL if start >> k & 1 else 0, np.uint64) for k in range(width)]
    over = np.zeros(len(rows), np.uint64)
    for p in range(64):
        carry = differences(p, rows, words)
        for k in range(width):
            counters[k], carry = counters[k] ^ carry, counters[k] & carry
        over |= carry
        if p % 8 == 7:
            alive = np.flatnonzero(over != ALL)
            if len(alive) < len(rows):
                rows, words, over = rows[alive], words[alive], over[alive]
                counters = [c[alive] for c in counters]
            if not len(rows):
                break
    bits = np.unpackbits((~over).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    at, bit = np.nonzero(bits)
    return rows[at], words[at] * 64 + bit


def aligned_links(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    """Positions at which ``left`` and ``right`` differ by at most ``radius`` bits."""
    planes = bit_planes(left ^ right)
    _, at = within_radius(lambda p, rows, words: planes[p][words], (1, planes.shape[1]), radius)
    return at[at < len(left)]


def spanning_links(values: np.ndarray, side: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links within ``radius`` that connect all that is connected in one cell.

    With two sides only pairs across them are compared.  A link is kept only
    if it joins two parts not joined before, so a cell gives fewer links than
    it has rows, however dense it is.
    """
    across = side.any()
    queries, block = (np.flatnonzero(side == 0), np.flatnonzero(side == 1)) if across else (np.arange(len(values)),) * 2
    if not len(queries) or not len(block):
        return []
    planes, part, links = bit_planes(values[block]), np.arange(len(values)), []
    for at in range(0, len(queries), 64):
        some = queries[at:at + 64]
        ask = np.array([[ALL if v >> p & 1 else 0 for v in values[some].tolist()] for p in range(64)], np.uint64)
        row, col = within_radius(lambda p, rows, words: planes[p][words] ^ ask[p][rows], (len(some), planes.shape[1]), radius)
        fits = col < len(block)
        row, col = some[row[fits]], block[col[fits]]
        order = np.argsort(row, kind="stable")
        row, col = row[order], col[order]
        cuts = np.flatnonzero(np.diff(row)) + 1
        for i, near in zip(row[np.r_[0, cuts]] if len(row) else [], np.split(col, cuts)):
            joined, first = np.unique(part[near], return_index=True)
            fresh = joined != part[i]
            if fresh.any():
                links += [(int(i), int(near[j])) for j in first[fresh]]
                part[np.isin(part, joined)] = part[i]
    return links


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_per_shingle: int = 3,
                    radius: int = 3) -> DataFrame:
    """Group documents whose fingerprints differ by at most ``radius`` (0 to 3) bits.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits)
    and ``component_id``, the smallest ``doc_id`` that links lead to, its own
    included.  A null text counts as empty; texts without words have the
    fingerprint zero and are linked like any other.  A row with a null id
    keeps its fingerprint, links nothing and has a null ``component_id``;
    rows that share an id are one document.  Other columns are not read.
    """
    if not 0 <= radius <= 3:
        raise ValueError("radius must be 0 to 3: five bit ranges find no more")
    folder = new_work_dir(docs.sparkSession, "simhash")
    marks = store(fingerprints(docs, id_col, text_col, words_per_shingle), f"{folder}/fingerprints")
    first = store(marks.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")),
                  f"{folder}/distinct")

    starts = [sum(BANDS[:i]) for i in range(len(BANDS))]
    masks = [((1 << n) - 1) << s for n, s in zip(BANDS, starts)]
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    keys = [F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(signed(masks[a] | masks[b]))))
            for i, (a, b) in enumerate(combinations(range(len(BANDS)), 2))]
    keyed = first.withColumn("band", F.explode(F.array(*keys)))
    dealt = cells(keyed, "band", "fingerprint", BLOCK_ROWS).select("cell", "side", "fingerprint", "doc_id")

    def link(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell, side, mark, doc in runs(parts):
            yield _links_of(cell, side, mark.view(np.uint64), doc, radius)

    links = (dealt.repartition("cell").sortWithinPartitions("cell").mapInArrow(link, "a long, b long"))
    label = components(links)
    named = (first.join(label, first.doc_id == label.node, "left")
             .select("fingerprint", F.coalesce("component", "doc_id").alias("component_id")))
    return (marks.join(named, "fingerprint", "left")
            .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                    F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")))


def runs(parts: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Columns of sorted batches, recut so that no run of the first column is split."""
    held: list[np.ndarray] = []
    for part in parts:
        if not part.num_rows:
            continue
        fresh = [c.to_numpy(zero_copy_only=False) for c in part.columns]
        held = [np.concatenate(x) for x in zip(held, fresh)] if held else fresh
        last = np.searchsorted(held[0], held[0][-1])
        if last:
            yield [x[:last] for x in held]
            held = [x[last:] for x in held]
    if held:
        yield held


def _links_of(cell: np.ndarray, side: np.ndarray, mark: np.ndarray, doc: np.ndarray, radius: int) -> pa.RecordBatch:
    """Links in whole cells: small ones all at once, large ones one by one."""
    cuts = np.flatnonzero(np.r_[True, np.diff(cell) != 0, True])
    size = np.repeat(np.diff(cuts), np.diff(cuts))
    end = np.repeat(cuts[1:], np.diff(cuts))
    left, right = [], []
    for shift in range(1, SMALL_GROUP):
        i = np.flatnonzero((size <= SMALL_GROUP) & (np.arange(len(cell)) + shift < end))
        if not len(i):
            break
        i = i[aligned_links(mark[i], mark[i + shift], radius)]
        left.append(doc[i])
        right.append(doc[i + shift])
    for a, b in zip(cuts[:-1], cuts[1:]):
        if b - a > SMALL_GROUP:
            found = np.array(spanning_links(mark[a:b], side[a:b], radius), np.int64).reshape(-1, 2) + a
            left.append(doc[found[:, 0]])
            right.append(doc[found[:, 1]])
    ends = [np.concatenate(x) if x else np.zeros(0, np.int64) for x in (left, right)]
    return pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in ends], ["a", "b"])


def one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_per_shingle: int = 3,
                  radius: int = 3) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest id.

    Rows that share an id are one document, of which one row stays.  Rows with
    a null id all stay.
    """
    groups = store(near_duplicates(docs, id_col, text_col, words_per_shingle, radius).where("doc_id is not null"),
                   f"{new_work_dir(docs.sparkSession, 'simhash')}/groups")
    dropped = groups.where("doc_id != component_id").select(F.col("doc_id").alias(id_col)).distinct()
    repeated = groups.where("doc_id = component_id").groupBy(F.col("doc_id").alias(id_col)).count().where("count > 1").select(id_col)
    kept = docs.join(dropped, id_col, "left_anti").select(docs.columns)
    if repeated.isEmpty():
        return kept
    return kept.join(repeated, id_col, "left_anti").select(docs.columns).union(
        kept.join(repeated, id_col, "left_semi").select(docs.columns).dropDuplicates([id_col]))
