"""Mixtures reach their target shares, and repetition counts are Poisson-distributed."""

import math
from collections import Counter

from made_up import ODD_TEXTS, documents

from streamwright.llm import mixing


def test_shares_and_counts(spark):
    texts = [f"text {i:06d}" for i in range(12000)]
    sources = ["big" if i % 4 else "small" for i in range(12000)]
    docs = documents(spark, texts, sources)
    rows = mixing.mix_sources(docs, {"big": 1, "small": 3, "absent": 9}, copy_col="copy").collect()
    by_source = Counter(r.source for r in rows)
    assert abs(by_source["small"] / len(rows) - 0.75) < 0.02 and abs(len(rows) / 12000 - 1) < 0.05
    counts = Counter(r.doc_id for r in rows if r.source == "small")
    spread = Counter(counts.get(i, 0) for i in range(0, 12000, 4))
    for k in range(7):
        expected = 3000 * math.exp(-3) * 3 ** k / math.factorial(k)
        assert abs(spread[k] - expected) < 5 * math.sqrt(expected)
    assert sorted(r.copy for r in rows if r.doc_id == 4) == list(range(1, counts[4] + 1))
    order = [r.doc_id for r in rows]
    assert order != sorted(order)


def test_rare_source_gets_large_rates(spark):
    docs = documents(spark, ["same"] * 1 + ["abcd"] * 999, ["rare"] + ["common"] * 999)
    rows = mixing.mix_sources(docs, {"rare": 1, "common": 1}).where("source = 'rare'").count()
    assert abs(rows - 500) < 120


def test_odd_rows_keep_their_columns(spark):
    docs = documents(spark, ODD_TEXTS, [None, "a"] * 5)
    mixed = mixing.mix_sources(docs, temperature=1.0)
    assert mixed.columns == docs.columns
    assert mixed.select("doc_id").distinct().count() <= len(ODD_TEXTS)
    assert mixed.join(docs, "doc_id", "left_anti").count() == 0
    assert mixing.mix_sources(docs.limit(0)).count() == 0
    assert mixing.mix_sources(docs, {}).count() == 0
