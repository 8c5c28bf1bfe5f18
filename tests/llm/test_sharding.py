"""Shards hold every record once, in gapless slots, with nearly equal bytes."""

import zlib
from collections import defaultdict

import pytest
from made_up import ODD_TEXTS, documents, random_texts
from pyspark.sql import functions as F

from streamwright.llm import sharding


@pytest.mark.parametrize("range_rows", [250_000, 40])
def test_shards_are_balanced_and_gapless(spark, monkeypatch, range_rows):
    monkeypatch.setattr(sharding, "RANGE_ROWS", range_rows)
    texts = ODD_TEXTS[:-2] + random_texts(900) + ["the same hot text"] * 500 + [""] * 400
    rows = sharding.assign_shards(documents(spark, texts)).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    shards = defaultdict(list)
    for r in rows:
        body = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(body) + 1, zlib.crc32(body))
        shards[r.shard].append(r)
    assert sorted(shards) == list(range(8))
    for members in shards.values():
        assert sorted(r.slot for r in members) == list(range(len(members)))
    sizes = [sum(r["size"] for r in members) for members in shards.values()]
    assert max(sizes) - min(sizes) <= 2 * max(r["size"] for r in rows)


def test_every_range_overfull(spark, monkeypatch):
    monkeypatch.setattr(sharding, "RANGE_ROWS", 10)
    docs = spark.range(8000).selectExpr("id AS doc_id", "repeat('x', int(id % 50)) || id AS text")
    rows = sharding.assign_shards(docs).groupBy("shard").agg(F.sum("size").alias("bytes"), F.count_distinct("slot").alias("slots"),
                                                             F.max("slot").alias("last")).collect()
    assert len(rows) == 8 and sum(r.slots for r in rows) == 8000
    assert all(r["last"] == r.slots - 1 for r in rows) and max(r.bytes for r in rows) - min(r.bytes for r in rows) <= 2 * 60


def test_write_shards_keeps_all_columns(spark, tmp_path):
    docs = documents(spark, random_texts(50))
    sharding.write_shards(docs, str(tmp_path / "shards"), shards=4)
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert back.select("record.*").exceptAll(docs).count() == 0 and back.count() == 50


def test_few_and_no_rows(spark):
    docs = documents(spark, ["a"])
    assert [(r.shard, r.slot) for r in sharding.assign_shards(docs).collect()] == [(0, 0)]
    assert sharding.assign_shards(docs.limit(0)).count() == 0
