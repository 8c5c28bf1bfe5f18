"""Packing is an exact round trip: the pieces of a document are its token ids."""

import os
from collections import defaultdict

import numpy as np
from made_up import ODD_TEXTS, documents, random_texts
from tokenizers import Tokenizer

from streamwright.llm import packing

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_pieces_rebuild_documents_and_fill_sequences(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_TOKENS", 5000)
    texts = ODD_TEXTS + random_texts(300) + ["a <|endoftext|> b", "<|endoftext|><|endoftext"]
    rows = packing.pack(documents(spark, texts).repartition(3).sortWithinPartitions("doc_id"), RANKS).collect()
    reference = Tokenizer.from_file(RANKS.replace(".tiktoken", ".json"))
    docs, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        docs[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
        assert r.length == len(r.ids) // 4 > 0
    for i, text in enumerate(texts):
        pieces = sorted(docs[i], key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist()
        assert ids == reference.encode(text or "", add_special_tokens=False).ids + [0]
        assert [r.start for r in pieces] == np.cumsum([0] + [r.length for r in pieces])[:-1].tolist()
        assert {r.doc_tokens for r in pieces} == {len(ids)}
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == np.cumsum([0] + [r.length for r in pieces])[:-1].tolist()
        total = sum(r.length for r in pieces)
        assert total <= 1024 and total & (total - 1) == 0


def test_costs_are_balanced():
    lengths = np.random.default_rng(3).integers(1, 700, 4000)
    placed = packing.place(lengths, 1024, 1.0, 1 / 1024)
    cost, members = defaultdict(float), defaultdict(int)
    for _, _, n, at, _ in placed:
        if at >= 0:
            cost[at] += n + n * n / 1024
            members[at] += n
    assert set(members.values()) == {1024}
    assert np.std(list(cost.values())) < 0.12 * np.mean(list(cost.values()))


def test_empty_table_and_null_ids(spark):
    docs = documents(spark, ["a b", "a b"])
    assert packing.pack(docs.limit(0), RANKS).count() == 0
    assert packing.pack(docs.selectExpr("cast(null as long) doc_id", "text"), RANKS).count() >= 2
