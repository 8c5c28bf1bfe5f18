"""Phrases equal those of a plain count of every run of words."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from streamwright.llm import phrases


def plain(docs, min_count, longest, percent, top):
    counts, total = Counter(), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for k in range(1, longest + 1):
                for i in range(len(words) - k + 1):
                    counts[lang, tuple(words[i:i + k])] += 1
    often = {k: a for k, a in counts.items() if a >= min_count}
    inside = Counter()
    for (lang, words), a in often.items():
        for k in range(2, len(words)):
            for i in range(len(words) - k + 1):
                inside[lang, words[i:i + k]] = max(a, inside[lang, words[i:i + k]])
    rows = []
    for (lang, words), a in often.items():
        if len(words) > 1 and 100 * inside[lang, words] < percent * a:
            cuts = [(1000 * a * total[lang] // (often[lang, words[:k]] * often[lang, words[k:]]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            rows.append((lang, " ".join(words), a, often[lang, words[:k]], often[lang, words[k:]], total[lang], score))
    rows.sort(key=lambda r: (r[0], -r[6], -r[2], r[1].encode()))
    seen, out = Counter(), []
    for lang, *rest in rows:
        seen[lang] += 1
        if seen[lang] <= top:
            out.append((lang, seen[lang], *rest))
    return out


def made_up(rows, seed):
    draw = random.Random(seed)
    words = ["New", "york", "stock", "exchange", "ça", "日本", "x1"] + [f"w{i}" for i in range(40)]
    joins = [" "] * 12 + ["  ", "\t", ". ", ",", "\n", " \r\n", "; "]
    texts = []
    for _ in range(rows):
        parts = ["new york stock exchange" if draw.random() < 0.1 else words[min(draw.randrange(47), draw.randrange(47))] for _ in range(draw.randrange(80))]
        texts.append("".join(p + draw.choice(joins) for p in parts))
    langs = [draw.choice(["en", "en", "de", None]) for _ in texts]
    return [*zip(langs, texts), ("en", None), ("de", ""), ("fr", "a a a a a a a a a a a a a a a"), ("fr", " \t."), *[("en", "same row again")] * 30]


# The settings give all, few or no words a number.
@pytest.mark.parametrize("numbered, bitmap, percent, top", [(1 << 18, 26, 80, 20), (30, 26, 100, 2000), (0, 7, 100, 2000)])
def test_equals_a_plain_count(spark, monkeypatch, numbered, bitmap, percent, top):
    monkeypatch.setattr(phrases, "NUMBERED", numbered)
    monkeypatch.setattr(phrases, "BITMAP_BITS", bitmap)
    docs = made_up(300, 3)
    table = spark.createDataFrame([(i, lang, text, 1) for i, (lang, text) in enumerate(docs)], "doc_id long, lang string, text string, rank int")
    got = phrases.collocations(table, min_count=8, longest=5, within_percent=percent, top=top)
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:2]) == plain(docs, 8, 5, percent, top)


@pytest.mark.parametrize("dense", [1, 300, 1 << 16])
def test_tiles_count_every_pair(monkeypatch, dense):
    monkeypatch.setattr(phrases, "DENSE_PAIRS", dense)
    draw = np.random.default_rng(2)
    left, right = (draw.permutation(np.r_[draw.integers(0, 40, 2000), draw.integers(0, phrases.NUMBERED, 500), -2 - draw.integers(0, 5, 500)])
                   for _ in range(2))
    a, b, n = phrases.count_pairs(left, right)
    expected = Counter(zip(left.tolist(), right.tolist()))
    assert dict(zip(zip(a.tolist(), b.tolist()), n.tolist())) == expected and len(a) == len(expected)


def test_products_beyond_64_bits(spark):
    row = spark.createDataFrame([(3 * 10**14, 10**15, 10**14 + 1, 3 * 10**14)], "a long, n long, l long, r long")
    score = row.select(phrases._whole_quotient([row.a * 1000, row.n], [row.l, row.r]).alias("s")).first().s
    assert score == 1000 * 3 * 10**14 * 10**15 // ((10**14 + 1) * 3 * 10**14)


def test_no_rows(spark):
    table = spark.createDataFrame([], "lang string, text string")
    assert phrases.collocations(table).collect() == []
