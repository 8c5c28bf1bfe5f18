"""Cost-balanced packing of tokenised documents into fixed-length sequences.

A piece of ``n`` tokens costs about ``linear * n + quadratic * n**2`` to train
on, so sequences of equal length differ in cost: many short pieces are cheaper
than one long one.  Pieces are placed longest first, each into the cheapest
sequence that still has room for it; what fits nowhere whole is cut to fill
the rooms that are left.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How byte-level BPE vocabularies of this family split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXT_END = {"<|endoftext|>": 50256}  # the special token of these vocabularies, one id also where a text spells it out
DOCUMENT_END = 0
GROUP_TOKENS = 1_000_000  # documents packed together: about a thousand sequences
SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


@lru_cache(maxsize=2)
def load_ranks(path: str) -> tiktoken.Encoding:
    """Encoding of a rank file: base64 token and rank per line."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=TEXT_END)


def place(lengths: np.ndarray, capacity: int, linear: float, quadratic: float) -> list[tuple[int, int, int, int, int]]:
    """Place pieces of at most ``capacity`` tokens into as many sequences as they fill.

    Returns (piece, start within it, length, sequence, offset); tokens beyond
    the last full sequence come back with the sequence -1.
    """
    count = int(lengths.sum()) // capacity
    room, cost = np.full(count, capacity, np.int64), np.zeros(count)
    out, rest = [], []
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        at = int(np.where(room >= n, cost, np.inf).argmin()) if count else -1
        if at < 0 or room[at] < n:
            rest.append([i, 0, n])
            continue
        out.append((i, 0, n, at, capacity - int(room[at])))
        room[at] -= n
        cost[at] += linear * n + quadratic * n * n
    for at in np.flatnonzero(room).tolist():
        while room[at]:
            i, start, n = rest[-1]
            part = min(n, int(room[at]))
            out.append((i, start, part, at, capacity - int(room[at])))
            room[at] -= part
            rest[-1] = [i, start + part, n - part]
            if part == n:
                rest.pop()
    return out + [(i, start, n, -1, 0) for i, start, n in rest]


def pack(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = 1024,
         linear: float = 1.0, quadratic: float = 1 / 1024) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    Each document is its token ids followed by :data:`DOCUMENT_END`; a null or
    empty text is that one id.  Returns one row per piece: ``doc_id``,
    ``start`` (ids of the document before it), ``length``, ``ids`` (unsigned
    32-bit little-endian), ``doc_tokens``, ``sequence_id`` and ``offset`` in
    the sequence.  All sequences are full, except the last ones of a
    partition, whose lengths are powers of two.  Ids may be null or repeat;
    each row is packed by itself.  Other columns are not read.

    Packing needs no shuffle: every partition fills its own sequences, in
    groups of about :data:`GROUP_TOKENS` tokens.  A partition that is computed
    again must see its rows in the same order, so read ``docs`` from a table.
    """

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = partial(load_ranks(ranks_path).encode, allowed_special="all")
        sequence = TaskContext.get().partitionId() << 33
        pieces: list[tuple] = []  # (doc_id, start, ids, tokens of the document)
        size = 0
        for part in parts:
            for doc, text in zip(part.column(0).to_pylist(), part.column(1)):
                ids = np.array([*encode(text.as_py() or ""), DOCUMENT_END], np.uint32)
                pieces += [(doc, at, ids[at:at + capacity], len(ids)) for at in range(0, len(ids), capacity)]
                size += len(ids)
                if size >= GROUP_TOKENS:
                    made, pieces, sequence = _pack_group(pieces, capacity, linear, quadratic, sequence)
                    size = sum(len(p[2]) for p in pieces)
                    yield made
        made, pieces, sequence = _pack_group(pieces, capacity, linear, quadratic, sequence)
        yield made
        while pieces:  # less than one sequence is left
            size = sum(len(p[2]) for p in pieces)
            made, pieces, sequence = _pack_group(pieces, 1 << (size.bit_length() - 1), linear, quadratic, sequence)
            yield made

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(batches, SCHEMA)


def _pack_group(pieces: list[tuple], capacity: int, linear: float, quadratic: float,
                sequence: int) -> tuple[pa.RecordBatch, list[tuple], int]:
    """Full sequences of ``pieces`` as rows, the pieces left over and the next sequence id."""
    pieces = [(doc, start + at, ids[at:at + capacity], total)
              for doc, start, ids, total in pieces for at in range(0, len(ids), capacity)]
    placed = place(np.array([len(p[2]) for p in pieces], np.int64), capacity, linear, quadratic)
    rows, left = [], []
    for i, at, n, where, offset in placed:
        doc, start, ids, total = pieces[i]
        if where < 0:
            left.append((doc, start + at, ids[at:at + n], total))
        else:
            rows.append((doc, start + at, n, ids[at:at + n].astype("<u4").tobytes(), total, sequence + where, offset))
    columns = zip(*rows) if rows else [[]] * 7
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    made = pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)],
                                      [c.split()[0] for c in SCHEMA.split(", ")])
    return made, left, sequence + 1 + max((p[3] for p in placed), default=-1)
