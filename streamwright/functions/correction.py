"""The piecewise correction applied to raw forecasts, and flow scaling.

With ``y`` the unscaled prediction:

* ``y < low``:  ``y - (low - y) * low_gain`` (negative for small y; never clamped)
* ``low <= y <= high``: ``y``
* ``y > high``: ``u = y + (y - high) * high_gain``; ``u - drop`` when ``u > cap``

The cap test applies to ``u``, so results fall by ``drop`` once ``u`` passes
the cap: the function is discontinuous on purpose.  Operations run in this
order, unfolded, in double precision (folding ``y + (y - 100) * 2.25`` into
``3.25 * y - 225`` changes low bits).  NaN passes through unchanged; Spark
orders NaN above every number, so it is tested first.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from streamwright.functions.columns import as_col

# Scale the stored models were trained with: the double nearest 1/197.
DEFAULT_SCALE = 0.005076142131979695


@dataclass(frozen=True)
class Correction:
    """Constants of the piecewise correction (defaults: the shipped model's)."""
    low: float = 82.0
    high: float = 100.0
    low_gain: float = 1.25
    high_gain: float = 2.25
    cap: float = 400.0
    drop: float = 20.0


DEFAULT_CORRECTION = Correction()


def _lit_or_col(v) -> Column:
    return v if isinstance(v, Column) else F.lit(float(v))


def corrected(y, low=82.0, high=100.0, low_gain=1.25, high_gain=2.25,
              cap=400.0, drop=20.0) -> Column:
    """Apply the correction; constants may be floats or columns."""
    y = as_col(y)
    low, high, low_gain, high_gain, cap, drop = map(
        _lit_or_col, (low, high, low_gain, high_gain, cap, drop))
    u = y + (y - high) * high_gain
    return (F.when(F.isnan(y), y)
            .when(y < low, y - (low - y) * low_gain)
            .when(y > high, F.when(u > cap, u - drop).otherwise(u))
            .otherwise(y))


def correction_branch(y, low=82.0, high=100.0, high_gain=2.25, cap=400.0) -> Column:
    """Which branch fires: ``'low'``, ``'none'``, ``'high'`` or ``'high_drop'``."""
    y = as_col(y)
    low, high, high_gain, cap = map(_lit_or_col, (low, high, high_gain, cap))
    u = y + (y - high) * high_gain
    return (F.when(F.isnan(y), F.lit("none"))
            .when(y < low, F.lit("low"))
            .when(y > high, F.when(u > cap, F.lit("high_drop")).otherwise(F.lit("high")))
            .otherwise(F.lit("none")))


def apply_correction(y, c: Correction = DEFAULT_CORRECTION) -> Column:
    return corrected(y, c.low, c.high, c.low_gain, c.high_gain, c.cap, c.drop)


def corrected_or_raw(raw, low, high, low_gain, high_gain, cap, drop) -> Column:
    """Correction with per-row constants; a model without constants keeps raw."""
    applied = corrected(raw, as_col(low), as_col(high), as_col(low_gain),
                        as_col(high_gain), as_col(cap), as_col(drop))
    has_constants = (as_col(low).isNotNull() & as_col(high).isNotNull()
                     & as_col(low_gain).isNotNull() & as_col(high_gain).isNotNull()
                     & as_col(cap).isNotNull() & as_col(drop).isNotNull())
    return F.when(has_constants, applied).otherwise(as_col(raw))


def scale_flows(flows, scale) -> Column:
    """Multiply every flow by the model's input scale; no offset, no clipping."""
    s = _lit_or_col(scale)
    return F.transform(as_col(flows), lambda x: x * s)
