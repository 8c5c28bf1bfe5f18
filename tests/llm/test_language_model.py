"""Scores against plain counts, gradients against differences, and held-out accuracy."""

import math
import random
from collections import Counter
from zlib import crc32

import numpy as np
from made_up import ODD_TEXTS, documents

from streamwright.llm import language_model as lm


def test_gradients_equal_differences(monkeypatch):
    random_numbers = np.random.default_rng(0)
    counts, tail = np.arange(150, 0, -1.0), np.ones(lm.TAIL_CLASSES)
    model = lm.Model(counts, tail)
    texts = [random_numbers.integers(0, 150 + lm.TAIL_CLASSES, n) for n in (9, 7, 3)]
    wide = model.flat.astype(np.float64)

    def with_weights(w):
        return lm.Model(counts, tail, w)

    (_, ids, starts), = lm.lanes(texts)
    (steps, states, places), = with_weights(wide).windows(ids, starts)
    flat = np.zeros_like(wide)
    change = {k: flat[a:b].reshape(s) for (k, s), a, b in zip(model.shapes.items(), model.sizes, model.sizes[1:])}
    own = with_weights(wide)
    _, back = own.output(np.concatenate(states), ids[np.concatenate(places)], change)
    own._back(steps, np.split(back, np.cumsum([len(s) for s in states])[:-1]), change)
    for i in [*np.argsort(-np.abs(flat))[:30], *random_numbers.choice(np.flatnonzero(flat), 30)]:
        up, down = wide.copy(), wide.copy()
        up[i] += 1e-5
        down[i] -= 1e-5
        slope = (with_weights(down).score(texts).sum() - with_weights(up).score(texts).sum()) / 2e-5
        assert abs(slope - flat[i]) < 1e-3 * max(1.0, abs(slope))


def made_up_corpus():
    """Texts in one of two invented languages, with rare words."""
    pick = random.Random(3)
    languages = [[f"{c}{i}" for i in range(60)] for c in ("Ka", "mo")]
    return [" ".join(pick.choice(own) if pick.random() < 0.9 else f"rare{pick.randrange(4000)}" for _ in range(pick.randrange(20, 120)))
            for own in pick.choices(languages, k=900)]


def test_scores_of_a_corpus(spark, monkeypatch):
    monkeypatch.setattr(lm, "LISTED_WORDS", 300)
    monkeypatch.setattr(lm, "MODEL_WORDS", 100)
    texts = made_up_corpus() + ODD_TEXTS
    rows = {r.doc_id: r for r in lm.score_documents(documents(spark, texts).repartition(2)).collect()}
    tokens = {i: (t or "").encode().lower().split() + [b"\n"] for i, t in enumerate(texts)}
    held_out = {i for i in tokens if crc32(str(i).encode()) % 7 == 2}
    counts = Counter(w for i, t in tokens.items() if i not in held_out for w in t)
    n, v = sum(counts.values()), len(counts)
    for i, t in tokens.items():
        r = rows[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i in held_out, len(t), sum(w in counts for w in t), n)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in t), rel_tol=1e-9)
    unseen = [r for i, r in rows.items() if i in held_out and i < 900]
    assert len(unseen) > 80
    assert sum(r.score for r in unseen) > 0.9 * sum(r.base_score for r in unseen)


def test_nothing_to_learn_from_and_empty_table(spark):
    docs = documents(spark, ["a b", None])
    only = lm.score_documents(docs, held_out=lambda c: c.isNotNull()).collect()
    assert all((r.train_tokens, r.n_known, r.base_score) == (0, 0, 0.0) and r.score < 0 for r in only)
    assert lm.score_documents(docs.limit(0)).count() == 0


def test_most_frequent_words(spark):
    rows = [(f"w{i:03}".encode(), 1 + i * i % 97) for i in range(300)]
    counts = spark.createDataFrame(rows, "word binary, count long")
    for most in (1, 50, 299, 400):
        got = [(bytes(r.word), r["count"]) for r in lm.most_frequent(counts, most).collect()]
        assert got == sorted(rows, key=lambda r: (-r[1], r[0]))[:most]
    assert lm.most_frequent(counts.limit(0), 5).count() == 0


def test_probabilities_of_the_next_word_add_up_to_one():
    model = lm.Model(np.arange(150, 0, -1.0), np.ones(lm.TAIL_CLASSES))
    model = lm.Model(np.arange(150, 0, -1.0), np.ones(lm.TAIL_CLASSES),
                     (model.flat + np.random.default_rng(1).normal(size=model.flat.shape) * 0.1).astype(np.float32))
    before = np.array([3, 170, 20])
    after = model.score([np.r_[before, word] for word in range(150 + lm.TAIL_CLASSES)]) - model.score([before])
    assert math.isclose(np.exp(after).sum(), 1, rel_tol=1e-4)
