"""Links of the forest against all pairs."""

import numpy as np
import pytest

from streamwright.llm import vectors

NAN, INF = float("nan"), float("inf")


def made_up_vectors(seed=0):
    """Clusters of near copies, exact and scaled copies, and odd vectors."""
    random = np.random.default_rng(seed)
    base = random.normal(size=(300, 16))
    near = base[random.integers(0, 300, 900)] + random.normal(size=(900, 16)) * random.uniform(0.02, 0.25, (900, 1))
    rows = [(v.tolist(), int(i % 3)) for i, v in enumerate(np.vstack([base, near, base[:40], 3 * base[:20], np.tile(base[:1], (300, 1))]))]
    odd = [(None, 0), ([], 0), ([0.0] * 16, 0), ([1.0, None] * 8, 0), ([NAN] * 16, 0), ([INF] * 16, 0), (base[0].tolist(), None),
           ([1.0, 2.0], 0), ([2.0, 4.0], 0), ([1e200] * 16, 1), ([1e200] * 16, 1)]
    return rows + odd


def all_pairs(rows, threshold):
    sound = lambda v: bool(v) and None not in v and all(map(np.isfinite, v)) and any(v)
    links = {i: set() for i in range(len(rows))}
    groups = {}
    for i, (v, label) in enumerate(rows):
        if sound(v) and label is not None:
            groups.setdefault((label, len(v)), []).append(i)
    for members in groups.values():
        x = np.array([rows[i][0] for i in members], np.float64)
        x /= np.abs(x).max(axis=1, keepdims=True)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        for a, b in zip(*np.nonzero(x @ x.T >= threshold)):
            if a != b:
                links[members[a]].add(members[b])
    return links


@pytest.mark.parametrize("leaf_rows, block_rows", [(2048, 2048), (32, 2048), (2048, 50)])
def test_links_equal_all_pairs(spark, monkeypatch, leaf_rows, block_rows):
    monkeypatch.setattr(vectors, "LEAF_ROWS", leaf_rows)
    monkeypatch.setattr(vectors, "BLOCK_ROWS", block_rows)
    rows = made_up_vectors()
    table = spark.createDataFrame([(i, v, label, "x") for i, (v, label) in enumerate(rows)],
                                  "vec_id long, embedding array<double>, label int, kept string")
    got = {r.vec_id: r for r in vectors.near_duplicates(table).collect()}
    expected = all_pairs(rows, 0.98)
    assert sorted(got) == list(range(len(rows)))
    found, there = sum(r.n_links for r in got.values()), sum(map(len, expected.values()))
    assert all(got[i].n_links <= len(x) for i, x in expected.items())
    assert found >= 0.99 * there and (leaf_rows == 32 or found == there)
    component = {i: i for i in expected}
    for _ in range(20):
        for i, near in expected.items():
            component[i] = min([component[i], *(component[j] for j in near)])
    same = sum(got[i].component_id == component[i] and got[i].kept == (i == component[i]) for i in got)
    assert same >= 0.99 * len(rows) and (leaf_rows == 32 or same == len(rows))


def test_empty_table_and_null_ids(spark):
    table = spark.createDataFrame([(None, [1.0, 0.0], 1), (4, [1.0, 0.0], 1), (4, [1.0, 0.0], 1)], "vec_id long, embedding array<float>, label int")
    assert sorted(str((r.n_links, r.component_id)) for r in vectors.near_duplicates(table).collect()) == ["(0, None)", "(1, 4)", "(1, 4)"]
    assert vectors.near_duplicates(table.limit(0)).count() == 0


def test_leaves_stay_small_when_the_first_sample_runs_out(spark, monkeypatch):
    monkeypatch.setattr(vectors, "LEAF_ROWS", 32)
    monkeypatch.setattr(vectors, "SAMPLE_ROWS", 64)  # enough for two levels
    made = np.random.default_rng(3).normal(size=(4000, 16))
    made[2000:] = made[:2000] + np.random.default_rng(4).normal(size=(2000, 16)) * 0.08
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(made)], "key long, v array<double>")
    unit = made / np.linalg.norm(made, axis=1, keepdims=True)
    forest = vectors.Forest(unit[:64], len(made), 0.98)
    assert (forest.depth, forest.wanted) == (2, 7)
    vectors.split_further(forest, table, 16, len(made))
    assert forest.depth == 7
    for leaf, _ in zip((np.bincount(n) for n, _ in _placed(forest, unit)), range(vectors.TREES)):
        assert leaf.max() <= 4 * 32

    rows = table.selectExpr("key vec_id", "v embedding", "1 label")
    found = sum(r.n_links for r in vectors.near_duplicates(rows).collect())
    there = int((unit @ unit.T >= 0.98).sum()) - len(unit)
    assert there > 2000 and 0.95 * there <= found <= there


def _placed(forest, unit):
    """Leaves of all levels but the last, which :meth:`next_level` needs a direction for."""
    forest.depth -= 1
    return forest.next_level(unit)
