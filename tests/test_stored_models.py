"""Stored models and statistics over real frames against NumPy statements."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamwright.operators import forecast, framing
from streamwright.plans import flow_jobs
from streamwright.sources.tables import read_table


def _numpy_model(spec, flows):
    g = (lambda z: 1 / (1 + np.exp(-z))) if spec.gate_activation == "sigmoid" else \
        (lambda z: np.clip(0.2 * z + 0.5, 0, 1))
    u = spec.units
    h = np.zeros(u)
    c = np.zeros(u)
    y = None
    for t in range(spec.output_index + 1):
        z = flows[t] * spec.input_scale * spec.kernel + h @ spec.recurrent_kernel + spec.bias
        c = g(z[u:2 * u]) * c + g(z[:u]) * np.tanh(z[2 * u:3 * u])
        h = g(z[3 * u:]) * np.tanh(c)
        y = h @ spec.dense_kernel + spec.dense_bias
    return y / spec.input_scale


def test_accuracy_matches_direct_computation(spark, small_tables):
    acc = {(r.series, r.model_id): r for r in flow_jobs.forecast_accuracy(spark, small_tables).collect()}
    frames = framing.frames_by_key(read_table(spark, small_tables, "flow_records"))
    lv = forecast.last_value_forecasts(frames).select("series", "predicted", "supplied_flow").collect()
    per = {}
    for r in lv:
        if math.isfinite(r.predicted) and math.isfinite(r.supplied_flow):
            per.setdefault(r.series, []).append(r.predicted - r.supplied_flow)
    for series, errs in per.items():
        a = acc[(series, "last_value")]
        assert a.frames == len(errs)
        assert a.mae == pytest.approx(np.mean(np.abs(errs)), rel=1e-9)
        assert a.rmse == pytest.approx(math.sqrt(np.mean(np.square(errs))), rel=1e-9)


def test_flow_quantiles_within_rank_bounds(spark, odd_tables):
    frames = framing.frames_by_key(read_table(spark, odd_tables, "flow_records"))
    values = {}
    for r in frames.select("series", "supplied_flow").collect():
        if not math.isnan(r.supplied_flow):
            values.setdefault(r.series, []).append(r.supplied_flow)
    for r in forecast.flow_quantiles(frames).collect():
        vals = sorted(values[r.series])
        n = len(vals)
        assert r.frames == n
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            slack = max(1, math.ceil(0.01 * n))
            lo, hi = max(0, math.floor(q * n) - slack - 1), min(n - 1, math.ceil(q * n) + slack)
            assert v in vals and vals[lo] <= v <= vals[hi]
