"""Near-duplicate embeddings by a forest of random-projection trees.

Each tree splits the unit vectors again and again at the median of a random
projection; vectors near a split go to both sides, so close vectors seldom
part, and several trees make up for those that do.  Vectors are compared only
within the leaves.  A pair that shares several leaves is counted in the first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamwright.llm.groups import cells, components, store
from streamwright.llm.simhash import runs
from streamwright.session import new_work_dir

TREES = 4
LEAF_ROWS = 2048
SAMPLE_ROWS = 20_000  # vectors that place the first splits; all vectors are indexed
SAMPLE_PER_NODE = 16
SAMPLE_PER_LATER_NODE = 256
SPILL = 1.0  # half-width of the overlap, in spreads of the projected distance of a linked pair
BLOCK_ROWS = 2048


class Forest:
    """Directions and split points; one direction per tree and level.

    ``sample`` places the splits of as many levels as it has vectors for, up
    to ``wanted``; :func:`split_further` adds the others.
    """

    def __init__(self, sample: np.ndarray, rows: int, threshold: float, seed: int = 7):
        width = sample.shape[1]
        most = math.log2(max(1, len(sample) / SAMPLE_PER_NODE))
        self.wanted = max(0, math.ceil(math.log2(max(1, rows / LEAF_ROWS))))
        self.depth = 0
        random = np.random.default_rng(seed)
        self.directions = random.normal(size=(TREES, self.wanted, width))
        self.directions /= np.linalg.norm(self.directions, axis=2, keepdims=True)
        self.spill = SPILL * math.sqrt(max(0.0, 2 - 2 * threshold) / width)
        self.splits = np.zeros((TREES, 1))
        while self.depth < min(self.wanted, int(most)):
            splits = np.zeros((TREES, 1 << self.depth))
            for tree, (node, at) in enumerate(self.next_level(sample)):
                for n in np.unique(node):
                    splits[tree, n] = np.median(at[node == n])
            self.add_level(splits)

    def next_level(self, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Per tree: the leaf of each vector, without overlap, and its place along the next direction."""
        for tree in range(TREES):
            node = np.ones(len(vectors), np.int64)
            for level in range(self.depth):
                node = 2 * node + (vectors @ self.directions[tree, level] >= self.splits[tree, node])
            yield node - (1 << self.depth), vectors @ self.directions[tree, self.depth]

    def add_level(self, splits: np.ndarray) -> None:
        """Split each leaf of each tree at its value in ``splits``."""
        self.splits = np.concatenate([self.splits, splits], axis=1)
        self.depth += 1

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All (row, leaf) pairs of ``vectors``, ordered by row; leaves are numbered over all trees."""
        rows, leaves = [], []
        for tree in range(TREES):
            row, node = np.arange(len(vectors)), np.ones(len(vectors), np.int64)
            for level in range(self.depth):
                beyond = (vectors @ self.directions[tree, level])[row] - self.splits[tree, node]
                left, right = beyond < self.spill, beyond >= -self.spill
                row, node = np.r_[row[left], row[right]], np.r_[2 * node[left], 2 * node[right] + 1]
            rows.append(row)
            leaves.append((tree << self.depth) + node - (1 << self.depth))
        row, leaf = np.concatenate(rows), np.concatenate(leaves)
        order = np.lexsort((leaf, row))
        return row[order], leaf[order]


def split_further(forest: Forest, nodes: DataFrame, width: int, rows: int) -> None:
    """Split the leaves of ``forest`` until they are small, each time with a new sample of ``nodes``.

    Spark finds the medians; only these, one per leaf, come to the driver.
    """
    while forest.depth < forest.wanted:
        share = SAMPLE_PER_LATER_NODE * (1 << forest.depth) / rows
        sample = nodes.where((F.size("v") == width) & (F.pmod(F.xxhash64("key", F.lit(forest.depth)), F.lit(1 << 30)) < share * (1 << 30)))

        def project(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in parts:
                for tree, (leaf, at) in enumerate(forest.next_level(unit_rows(part.column(0), width))):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(leaf), tree)), pa.array(leaf), pa.array(at)], ["tree", "leaf", "at"])

        medians = (sample.select("v").mapInArrow(project, "tree long, leaf long, at double")
                   .groupBy("tree", "leaf").agg(F.percentile_approx("at", 0.5).alias("median")).toArrow())
        splits = np.zeros((TREES, 1 << forest.depth))
        tree, leaf, median = (c.to_numpy() for c in medians.columns)
        splits[tree, leaf] = median
        forest.add_level(splits)


def unit_rows(column: pa.ListArray, width: int) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
    values = values / np.abs(values).max(axis=1, keepdims=True)  # squares stay in range
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def owned_links(vectors: np.ndarray, leaves: list[np.ndarray], leaf: int, side: np.ndarray,
                threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks (rows, links of each to all rows) of pairs whose first common leaf is ``leaf``."""
    earlier = [x[x < leaf] for x in leaves]
    names, column = np.unique(np.concatenate(earlier), return_inverse=True)
    member = np.zeros((len(vectors), len(names)), np.float32)
    member[np.repeat(np.arange(len(vectors)), [len(x) for x in earlier]), column] = 1
    across = side.any()
    for at in range(0, len(vectors), 512):
        rows = np.arange(at, min(at + 512, len(vectors)))
        links = vectors[rows] @ vectors.T >= threshold
        links[rows - at, rows] = False
        if across:
            links &= side[rows, None] != side[None, :]
        if links.any() and len(names):
            links &= member[rows] @ member.T == 0
        yield rows, links


def near_duplicates(vectors: DataFrame, threshold: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str = "label") -> DataFrame:
    """Link vectors of one label whose cosine is at least ``threshold``.

    Returns one row per input row: ``vec_id``, ``n_links`` (other rows linked
    to it directly), ``component_id`` (smallest id that links lead to, its own
    included) and ``kept`` (the two ids are equal).  A row whose id, label or
    vector is null, or whose vector is empty, zero or holds a null or
    non-finite component, links with nothing.  Vectors of different lengths
    never link.  Equal vectors are compared once and counted by number; rows
    that share an id are one node of a component.  Nearly all linked pairs
    are found, none below the threshold; other columns are not read.
    """
    folder = new_work_dir(vectors.sparkSession, "vectors")
    value = F.col(vector_col).cast("array<double>")
    sound = (F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
             & F.exists(value, lambda x: x != 0))
    rows = store(vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).alias("label"),
                                F.when(sound, F.col(vector_col)).alias("v")), f"{folder}/rows")
    nodes = store(rows.where("v is not null").groupBy("label", "v").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"))
                  .withColumn("key", F.monotonically_increasing_id()), f"{folder}/distinct")

    count = nodes.count()
    common = nodes.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    width = common.n if common else 1
    sample = nodes.where(F.size("v") == width).orderBy(F.xxhash64("key")).limit(SAMPLE_ROWS).select("v").toArrow()
    forest = Forest(unit_rows(sample.column("v").combine_chunks(), width), count, threshold)
    split_further(forest, nodes, width, count)

    def place(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            column = part.column(1)
            usual = np.flatnonzero(column.value_lengths().to_numpy() == width)
            row, leaf = forest.leaves(unit_rows(column.take(pa.array(usual)), width))
            held = np.split(leaf, np.searchsorted(row, np.arange(1, len(usual))))
            leaves: list = [[0]] * part.num_rows  # vectors of another length are all compared with each other
            for i, own in zip(usual.tolist(), held):
                leaves[i] = own
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(leaves, pa.list_(pa.int64()))], ["key", "leaves"])

    placed = nodes.select("key", "v").mapInArrow(place, "key long, leaves array<long>")
    spread = (nodes.join(placed, "key").withColumn("leaf", F.explode("leaves"))
              .withColumn("group", F.xxhash64("label", F.size("v"), "leaf")))
    dealt = cells(spread, "group", "key", BLOCK_ROWS).select("cell", "side", "key", "node", "copies", "leaf", "leaves", "v")

    def compare(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell, side, key, node, copies, leaf, leaves, v in runs(parts):
            cuts = np.flatnonzero(np.r_[True, np.diff(cell) != 0, True])
            out: list[list[np.ndarray]] = [[], [], [], []]
            for a, b in zip(cuts[:-1], cuts[1:]):
                block = unit_rows(pa.array(v[a:b].tolist(), pa.list_(pa.float64())), len(v[a]))
                part = np.arange(b - a)
                for some, links in owned_links(block, leaves[a:b].tolist(), leaf[a], side[a:b], threshold):
                    hit = np.flatnonzero(links.any(axis=1))
                    out[0].append(key[a:b][some[hit]])
                    out[1].append(links[hit] @ copies[a:b])
                    lead = node[a:b][some[hit]]
                    ends = []
                    for i in hit:  # links that join parts not joined before
                        near = np.flatnonzero(links[i])
                        joined, first = np.unique(part[near], return_index=True)
                        fresh = joined != part[some[i]]
                        ends.append(node[a:b][near[first[fresh]]])
                        if fresh.any():
                            part[np.isin(part, joined)] = part[some[i]]
                    out[2].append(lead)
                    out[3] += ends
            if out[0]:
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())]
                values = [np.concatenate(x) for x in out[:3]] + [out[3]]
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(values, kinds)], ["key", "links", "node", "ends"])

    found = store(dealt.repartition("cell").sortWithinPartitions("cell")
                  .mapInArrow(compare, "key long, links long, node long, ends array<long>"), f"{folder}/links")
    label = components(found.select(F.col("node").alias("a"), F.explode("ends").alias("b")))
    links = found.groupBy("key").agg(F.sum("links").alias("links"))
    known = (nodes.join(links, "key", "left").join(label, "node", "left")
             .select("label", "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component_id")))
    return (rows.join(known, ["label", "v"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
