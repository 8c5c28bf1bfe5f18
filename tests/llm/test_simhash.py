"""SimHash groups against a plain all-pairs version."""

import random

import numpy as np
import pytest
import xxhash

from streamwright.llm import simhash


def plain_fingerprint(text, k=3):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(marks, radius):
    """Smallest id reachable from each id over links of at most ``radius`` bits."""
    group = {i: i for i in marks}
    changed = True
    while changed:
        changed = False
        for a in marks:
            for b in marks:
                if (marks[a] ^ marks[b]).bit_count() <= radius and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def made_up_texts(seed=5):
    """Random words, some texts with small edits of earlier ones, and odd rows."""
    pick = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = []
    for i in range(60):
        if i % 3 == 2:
            words = texts[-1].split(" ")
            words[pick.randrange(len(words))] = "edited"
            texts.append(" ".join(words))
        else:
            texts.append(" ".join(pick.choices(vocabulary, k=300)))
    return texts + [None, "", " \t\n", "one", "One", "two words", "Ärger ÄRGER", "x " * 70000]


@pytest.mark.parametrize("block_rows", [8192, 4])
def test_groups_equal_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(simhash, "BLOCK_ROWS", block_rows)
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, fingerprint string, component_id int")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    marks = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    groups = plain_groups(marks, 3)
    assert got == {i: (f"{marks[i]:016x}", groups[i]) for i in marks}
    assert len(set(groups.values())) < len(texts) - 10


def test_rows_without_id_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c"), (3, "a b c"), (3, "a b c")], "doc_id long, text string")
    rows = simhash.near_duplicates(docs).collect()
    assert sorted(str(r.component_id) for r in rows) == ["3", "3", "None"]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_bit_sliced_links_of_dense_cells(radius):
    pick = np.random.default_rng(radius)
    centre = pick.integers(0, 2**63, 6).astype(np.uint64)
    flips = (np.uint64(1) << pick.integers(0, 64, (300, 2)).astype(np.uint64))
    values = np.unique(centre[pick.integers(0, 6, 300)] ^ flips[:, 0] ^ flips[:, 1])
    links = simhash.spanning_links(values, np.zeros(len(values), int), radius)
    assert len(links) < len(values)
    assert all((int(values[a]) ^ int(values[b])).bit_count() <= radius for a, b in links)
    marks = {i: int(v) for i, v in enumerate(values)}
    expected, group = plain_groups(marks, radius), {i: i for i in marks}
    for _ in marks:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    assert group == expected
