"""Counts of every prefix equal those of the tokenizers library, which encodes each prefix anew."""

import os
import random

import pytest
from made_up import ODD_TEXTS, documents
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from streamwright.llm import token_counts

# Composed and decomposed letters, apostrophes, marks, spaces and special tokens, joined at random.
PARTS = ["a", "the", "ing", "re", "'", "'s", "'ll", "ve", " ", "\n", "12", "!", "...", "İ", "Σ", "é", "̣",
         "각", "각", "\x1c", "\x85", " ", "<|endoftext|>", "<|startoftext|>", "<|end", "漢字", "Hello",
         "\U0001f600", "ß", "Å", "ﬁ", ";", "\x00"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def count(path):
    library = Tokenizer.from_file(path)
    return lambda text: len(library.encode(text, add_special_tokens=False).ids)


def test_every_prefix(path, count):
    known, draw = token_counts.load(path), random.Random(5)
    for _ in range(1500):
        text = "".join(draw.choice(PARTS) for _ in range(draw.randint(1, 12)))
        assert known.count(text).tolist() == [count(text[:i]) for i in range(1, len(text) + 1)], repr(text)


@pytest.mark.parametrize("word", ["xylophonist" * 20_000, "漢字" * 50_000, "é" * 3_000, "!" * 100_000])
def test_long_words(path, count, word):
    assert token_counts.load(path).count(word)[-1] == count(word)


def test_small_caches_change_nothing(path, monkeypatch):
    text = " ".join(ODD_TEXTS[i] or "" for i in range(len(ODD_TEXTS)))[:5000]
    expected = token_counts.load(path).count(text)
    for name in ("CACHED_RUNS", "CACHED_PREFIXES"):
        monkeypatch.setattr(token_counts, name, 2)
    assert (token_counts.Runs(token_counts.Vocabulary(path)).count(text) == expected).all()


def test_rows_and_questions(spark, path, count, monkeypatch):
    monkeypatch.setattr(token_counts, "BATCH_CHARACTERS", 50)
    texts = [*ODD_TEXTS, "one two three", "one two three"]
    counts = F.col("counts")
    rows = token_counts.prefix_counts(documents(spark, texts), path).select(
        "doc_id", "n_bytes", counts, token_counts.tokens_of_prefix(counts, 7).alias("of_7"),
        token_counts.tokens_of_prefix(counts, 10**6).alias("all"), token_counts.longest_prefix(counts, 2).alias("within_2")).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for r in rows:
        text = texts[r.doc_id] or ""
        assert (r.n_bytes, len(r.counts)) == (len(text.encode()), len(text))
        assert (r.of_7, r["all"]) == (count(text[:7]), count(text))
        assert r.within_2 == max([i for i, n in enumerate(r.counts, 1) if n <= 2], default=0)


def test_no_rows(spark, path):
    assert token_counts.prefix_counts(documents(spark, ["a"]).limit(0), path).count() == 0
