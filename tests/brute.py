"""Plain-Python statements of framing and word splitting, for comparison."""

import re

import pyarrow.parquet as pq

NUM = re.compile(r"^[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\Z")
def trim(t):
    i, j = 0, len(t)
    while i < j and ord(t[i]) <= 32: i += 1
    while j > i and ord(t[j-1]) <= 32: j -= 1
    return t[i:j]
def parse(tok):
    t = trim(tok)
    if not NUM.match(t): return None
    if t.endswith("NaN"): return float("nan")
    if t.endswith("Infinity"): return float("-inf") if t.startswith("-") else float("inf")
    return float(t)
def records(path):
    tab = pq.read_table(path, columns=["key", "value", "topic", "partition", "offset", "timestamp"]).to_pylist()
    seen = {}
    for r in tab:
        seen[(r["topic"], r["partition"], r["offset"])] = r
    out = [r for r in seen.values() if r["value"] is not None]
    out.sort(key=lambda r: (r["topic"], r["partition"], r["offset"]))
    return out
def frames(path, width=14):
    by = {}
    for r in records(path):
        k = None if r["key"] is None else r["key"].decode("utf-8", "replace")
        vals = [parse(f) for f in r["value"].decode("utf-8","replace").split(";") if f != ""]
        by.setdefault(k, []).extend((v, r["partition"], r["offset"]) for v in vals)
    res = {}
    pend = {}
    for k, vs in by.items():
        nf = len(vs) // width
        for f in range(nf):
            g = vs[f*width:(f+1)*width]
            res[(k, f)] = ([x[0] for x in g], g[-1][1], g[-1][2])
        if len(vs) % width:
            pend[k] = (nf, [x[0] for x in vs[nf*width:]])
    return res, pend


def deliveries(path):
    return pq.read_table(path).to_pylist()


def java_words(text):
    """String.split(" ") in plain Python."""
    if text == "":
        return [""]
    parts = text.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def single_queue(path, width=14):
    """All live records' values as one queue in (topic, partition, offset) order."""
    vals = []
    for r in records(path):
        vals.extend((parse(f), r["partition"], r["offset"])
                    for f in r["value"].decode("utf-8", "replace").split(";") if f != "")
    return {f: ([x[0] for x in vals[f * width:(f + 1) * width]], vals[(f + 1) * width - 1][1],
                vals[(f + 1) * width - 1][2]) for f in range(len(vals) // width)}
