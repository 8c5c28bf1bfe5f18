"""Quality counts against plain Python, and the cascade against rules applied one by one."""

import re
from collections import Counter

from made_up import ODD_TEXTS, documents, random_texts
from pyspark.sql import functions as F

from streamwright.llm import quality


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    covered = {j for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered), len(words) < 10 or 100 * len(covered) > 20 * len(words))


def test_counts_equal_plain_python(spark):
    texts = ODD_TEXTS + random_texts(40, vocabulary=4) + random_texts(40) + [
        "a b\na b\n \nc | d\n\na b\r", "one two three four five six one two three four five", "1 2 3 4 5 1 2 3 4 5 1 2 3 4 5", "q " * 6]
    rows = {r.doc_id: r for r in quality.quality_report(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == plain(text), i
        assert not (r.base_failed and r.kept)


def test_cascade_keeps_clean_and_rejects_junk(spark):
    clean = random_texts(30, length=200, seed=4)
    clean = [t for t in clean if len(t.split()) >= 10]
    junk = [" ".join(f"{w} |" for w in clean[0].split()), " ".join(f"LOUD{w}" for w in clean[1].split()), " ".join(w + "%%%" for w in clean[2].split()),
            " ".join(f"{w} {w}" for w in clean[3].split()), "too short", None]
    docs = documents(spark, clean + junk)
    kept = quality.accepted(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == list(range(len(clean)))
    report = quality.quality_report(docs)
    assert sorted(r.doc_id for r in report.where("kept").collect()) == list(range(len(clean)))
    rules = quality.BASE_RULES | quality.RULES
    for order in (list(rules), list(rules)[::-1]):
        assert docs.where(quality.cascade(F.coalesce("text", F.lit("")), rules, order)).count() == len(clean)


def test_empty_table(spark):
    docs = documents(spark, ["a"]).limit(0)
    assert quality.quality_report(docs).count() == 0 and quality.accepted(docs).count() == 0
