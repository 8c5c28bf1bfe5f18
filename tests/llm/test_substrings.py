"""Repeated passages against a plain count of all windows."""

import random
from collections import Counter

import numpy as np
import pytest
from made_up import ODD_TEXTS, documents, random_texts

from streamwright.llm import substrings
from streamwright.llm.fm_index import FMIndex


def plain(texts, window):
    words = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        covered = {j for i in range(len(w) - window + 1) if seen[tuple(w[i:i + window])] > 1 for j in range(i, i + window)}
        out.append((len(w), len(covered), b" ".join(x for i, x in enumerate(w) if i not in covered).decode()))
    return out


@pytest.mark.parametrize("window, block_rows, index_words", [(35, 4096, 400_000), (12, 3, 400), (8, 4096, 100)])
def test_kept_texts_equal_plain_count(spark, monkeypatch, window, block_rows, index_words):
    monkeypatch.setattr(substrings, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(substrings, "INDEX_WORDS", index_words)
    pick = random.Random(window)
    texts = random_texts(60, seed=window, length=300)
    passages = [" ".join(pick.choices("abcdefghij", k=n)) for n in (34, 35, 36, 50, 90)]
    for i in range(60):  # passages, whole copies, near copies and repetition within a text
        words = texts[i].split(" ")
        for p in pick.sample(passages, pick.randrange(3)):
            at = pick.randrange(len(words) + 1)
            words[at:at] = p.split(" ")
        texts.append(" ".join(words))
    texts += texts[:9] + [t.replace("w1 ", "changed ") for t in texts[:20]] + ["r s t " * 40, "z " * 36, "z " * 35] + ODD_TEXTS[:-2]
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in substrings.remove_repeated(documents(spark, texts), window).collect()}
    assert [got[i] for i in range(len(texts))] == plain(texts, window)


def test_index_counts_occurrences():
    random_numbers = np.random.default_rng(1)
    sequences = [random_numbers.integers(1, 5, n) for n in (30, 1, 45, 60)]
    index = FMIndex(sequences, np.array([1, 2, 1, 3]))
    low, high = np.zeros(1, np.int64), np.full(1, index.size)
    pattern = sequences[2][10:14]
    for symbol in pattern[::-1]:
        low, high = index.extend(np.array([symbol]), low, high)
    expected = sum(w * sum((s[i:i + 4] == pattern).all() for i in range(len(s) - 3)) for s, w in zip(sequences, (1, 2, 1, 3)))
    assert index.weight[high[0]] - index.weight[low[0]] == expected


def test_repeated_rows_null_ids_and_empty_table(spark):
    text = " ".join(map(str, range(40)))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (None, None), (2, "new " + text[:60])], "doc_id long, text string")
    assert sorted((str(r.doc_id), r.n_removed) for r in substrings.remove_repeated(docs).collect()) == [
        ("1", 40), ("1", 40), ("2", 0), ("None", 0), ("None", 40)]
    assert substrings.remove_repeated(docs.limit(0)).count() == 0
