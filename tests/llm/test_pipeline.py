"""Each stage's decisions take effect.  Addresses are made up for the test."""

from collections import Counter

import corpus_pipeline
from made_up import random_texts


def test_stages_keep_columns_and_clean_documents(spark, tmp_path):
    clean = [f"{t} {t[::-1]} end of text {i}" for i, t in enumerate(random_texts(60, seed=21, length=200)) if len(t.split()) > 40]
    texts = clean + [clean[0], clean[1], "short", None, " | ".join(clean[2].split()), f"{clean[3][::-1]} mail a.b@c.example now"]
    rows = [(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.columns == before.columns
        kept[name] = {r.doc_id: r for r in docs.collect()}
    n = len(clean)
    assert sorted(kept["quality rules"]) == [*range(n + 2), n + 5]
    assert sorted(kept["near duplicates"]) == [*range(n), n + 5]
    masked = kept["personal data"][n + 5]
    assert "[EMAIL]" in masked.text and masked.n_chars == len(masked.text)
    assert all(kept["personal data"][i].text == texts[i] for i in range(n))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    whole = Counter()
    for r in pieces:
        whole[r.doc_id] += r.length
    assert set(whole) <= set(range(n)) | {n + 5} and len(whole) > n / 3


def test_repeated_and_null_ids(spark):
    text = "the same text twice over in a longer line of words"
    docs = spark.createDataFrame([(1, text, "a"), (1, text, "b"), (2, text, "c"), (None, text, "d")], "doc_id long, text string, n_chars string")
    rows = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(str(r.doc_id) for r in rows) == ["1", "None"]
