"""Refitting the flow forecaster in the stored-model layout.

The forecaster the streaming job loads is a recurrent layer plus a dense
layer.  Refitting keeps that layout but fixes the recurrent layer and learns
only the dense readout (reservoir-style training):

* each of ``u`` units has input and output gates pinned open and a forget
  gate pinned at its own decay ``a`` (hard-sigmoid gates driven by bias
  alone are exact constants), and a small input weight, so its cell holds an
  exponentially weighted sum of the scaled flows and its hidden state is a
  smooth, near-linear summary of the last 12 intervals at that decay;
* the dense layer minimizes the mean absolute error of the supplied flow
  (scaled) given the final hidden states, by iteratively reweighted least
  squares started from the last-value forecast.  Each iteration is one
  distributed aggregation of weighted outer products (each task adds its
  own frames, partial sums merge map-side), so only a ``(u+1) x (u+1)``
  system reaches the driver, where SVD-based least squares solves it despite
  the strongly correlated states.  Absolute error keeps the fit robust to
  the frames that a short record shifted out of alignment (epoch times in
  flow slots), which would dominate a squared-error fit.

Training uses only frames whose 13 flow values lie within ``OUTLIER_FACTOR``
times the median 12th flow: a record that lacks its current flow shifts the
detector's later frames so that an epoch time (about 1.8e9) sits in a flow
slot, and such frames say nothing about traffic.  The median is taken over
the 12th flow of all training frames; a shifted frame holds one such value
among 14, so the median stays a flow.

Decay 0 reproduces the last-value forecast, the starting point of the fit.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamwright.functions.columns import is_finite
from streamwright.functions.correction import DEFAULT_SCALE
from streamwright.operators.models import ModelSpec
from streamwright.operators.scoring import hidden_state_udf

# Forget-gate decays of the fixed units, from "last value only" to slow.
DECAYS = (0.0, 0.3, 0.5, 0.7, 0.8, 0.9, 0.95, 0.98)
# Input weight of the cell: small, so tanh stays in its linear range.
INPUT_WEIGHT = 1e-3
# Hard-sigmoid bias that holds a gate fully open (0.2 * 2.5 + 0.5 = 1).
OPEN = 2.5
# Training frames must keep every flow within this factor of the median flow.
OUTLIER_FACTOR = 100.0


def reservoir(model_id: str, scale: float = DEFAULT_SCALE, decays=DECAYS, lag: int = 12) -> ModelSpec:
    """The fixed recurrent layer, with a zero dense layer."""
    u = len(decays)
    kernel = np.zeros(4 * u)
    kernel[2 * u:3 * u] = INPUT_WEIGHT
    bias = np.zeros(4 * u)
    bias[:u] = OPEN
    bias[u:2 * u] = [(a - 0.5) / 0.2 for a in decays]
    bias[3 * u:] = OPEN
    return ModelSpec(model_id=model_id, units=u, lag=lag, input_scale=float(scale),
                     gate_activation="hard_sigmoid", output_index=lag - 1,
                     kernel=kernel, recurrent_kernel=np.zeros((u, 4 * u)), bias=bias,
                     dense_kernel=np.zeros(u), dense_bias=0.0, correction={})


def finite_frames(frames: DataFrame) -> DataFrame:
    """Frames whose 12 flows, supplied flow and time are all finite."""
    return frames.where(F.forall("flows", lambda x: is_finite(x))
                        & is_finite("supplied_flow") & is_finite("time"))


def _weighted_solve(feats: DataFrame, u: int, weight) -> np.ndarray:
    x = [F.col("h")[i] for i in range(u)] + [F.lit(1.0)]
    sums = [F.sum(weight * x[i] * x[j]).alias(f"g{i}_{j}") for i in range(u + 1) for j in range(i, u + 1)]
    sums += [F.sum(weight * x[i] * F.col("y")).alias(f"b{i}") for i in range(u + 1)]
    row = feats.agg(*sums).first()
    if row is None or row[f"g{u}_{u}"] is None:
        raise ValueError("no training frames")
    gram = np.zeros((u + 1, u + 1))
    for i in range(u + 1):
        for j in range(i, u + 1):
            gram[i, j] = gram[j, i] = row[f"g{i}_{j}"]
    rhs = np.array([row[f"b{i}"] for i in range(u + 1)])
    d = np.sqrt(np.where(np.diag(gram) > 0, np.diag(gram), 1.0))
    z, *_ = np.linalg.lstsq(gram / np.outer(d, d), rhs / d, rcond=1e-12)
    return z / d


def typical_frames(frames: DataFrame, lag: int = 12) -> DataFrame:
    """Frames whose flows stay within ``OUTLIER_FACTOR`` of the median flow."""
    median = frames.agg(F.percentile_approx(F.abs(F.element_at("flows", lag)), 0.5, 10000)).first()[0]
    if median is None:
        return frames
    bound = F.lit(OUTLIER_FACTOR * (float(median) + 1.0))
    return frames.where(F.forall("flows", lambda x: F.abs(x) <= bound)
                        & (F.abs("supplied_flow") <= bound))


def fit_readout(train: DataFrame, base: ModelSpec, iterations: int = 12,
                floor: float = 1e-4) -> ModelSpec:
    """Dense layer minimizing absolute error on the final hidden states of ``base``.

    ``floor`` bounds the reweighting (in scaled units) so exact fits do not
    get unbounded weight.
    """
    u = base.units
    scale = F.lit(base.input_scale)
    feats = typical_frames(train, base.lag).select(hidden_state_udf(base)(F.col("flows")).alias("h"),
                         (F.col("supplied_flow") * scale).alias("y"),
                         (F.element_at("flows", base.lag) * scale).alias("last")).persist()
    try:
        predicted = F.col("last")
        coef = None
        for _ in range(iterations):
            weight = F.lit(1.0) / F.greatest(F.abs(F.col("y") - predicted), F.lit(floor))
            coef = _weighted_solve(feats, u, weight)
            predicted = reduce(lambda a, b: a + b,
                               [F.col("h")[i] * F.lit(float(coef[i])) for i in range(u)],
                               F.lit(float(coef[u])))
    finally:
        feats.unpersist()
    return ModelSpec(**{**base.__dict__, "dense_kernel": coef[:u], "dense_bias": float(coef[u])})


def model_rows(spark: SparkSession, spec: ModelSpec, note: str = "") -> tuple[DataFrame, DataFrame]:
    """A model as one ``flow_models`` row and its ``model_weights`` rows."""
    models = spark.createDataFrame(
        [(spec.model_id, spec.lag, spec.units, spec.input_scale, spec.gate_activation,
          spec.output_index, None, None, None, None, None, None,
          dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), note)],
        "model_id string, lag int, units int, input_scale double, gate_activation string, "
        "output_index int, corr_low double, corr_high double, corr_low_gain double, "
        "corr_high_gain double, corr_cap double, corr_drop double, created_at timestamp, note string")
    u = spec.units
    cells = []
    for c in range(4 * u):
        cells.append(("lstm", "kernel", 0, c, float(spec.kernel[c])))
        cells.append(("lstm", "bias", 0, c, float(spec.bias[c])))
        for r in range(u):
            cells.append(("lstm", "recurrent_kernel", r, c, float(spec.recurrent_kernel[r, c])))
    for r in range(u):
        cells.append(("dense", "kernel", r, 0, float(spec.dense_kernel[r])))
    cells.append(("dense", "bias", 0, 0, float(spec.dense_bias)))
    weights = spark.createDataFrame(
        [(spec.model_id, *cell) for cell in cells],
        "model_id string, layer string, tensor string, row_idx int, col_idx int, weight double")
    return models, weights
