"""Binning and classification expressions (gate classes, phase bins, tides).

All bins are generated ``when`` chains over literal or per-row edges, so
they compile into the surrounding stage. Bins carry an integer ordinal so
that ordered output (Closed before Wide Open) never depends on labels.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewatch.functions.text import col_of


@dataclass(frozen=True)
class BinSpec:
    column: str
    edges: tuple
    labels: tuple


# Gate-opening classes, degrees. Labels carry the class range.
MTR_BINS = BinSpec("mtr_deg", (-1, 5, 39, 63, 88),
                   ("Closed (0-5°)", "Partially Open (5-39°)", "Open (39-63°)",
                    "Wide Open (>63°)"))
HINGE_BINS = BinSpec("hinge_deg", (-2, 4, 20, 35, 42),
                     ("Closed (-2-4°)", "Partially Open (4-20°)", "Open (20-35°)",
                      "Wide Open (>35°)"))
# Coarser MTR classes used by the gate-impact table and its chi-square test.
MTR_IMPACT_BINS = BinSpec("mtr_deg", (-1, 5, 30, 60, 90),
                          ("Closed (0-5°)", "Partially Open (5-30°)", "Open (30-60°)",
                           "Wide Open (>60°)"))
GATE_BINS = {"mtr": MTR_BINS, "hinge": HINGE_BINS}
# Class names without ranges, used to combine the two gates.
PLAIN_GATE_LABELS = ("Closed", "Partially Open", "Open", "Wide Open")

TIDE_LEVELS = ("Low Tide", "Mid Tide", "High Tide")
TIDAL_STATES = ("Rising", "Falling", "High Slack", "Low Slack")
UNKNOWN_STATE = "Unknown"
SLACK_THRESHOLD = 0.05

PHASE_BIN_COUNT = 12
PHASE_EDGES = tuple(i * (1.0 / PHASE_BIN_COUNT) for i in range(PHASE_BIN_COUNT)) + (1.0,)
PHASE_LABELS = tuple(f"{i / 12:.2f}-{(i + 1) / 12:.2f}" for i in range(PHASE_BIN_COUNT))

MONTH_ABBR = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep",
              "Oct", "Nov", "Dec")
WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday",
            "Sunday")


def _edge(e) -> Column:
    return e if isinstance(e, Column) else F.lit(float(e))


def bin_ordinal(c, edges, closed: str = "left", include_lowest: bool = False) -> Column:
    """1-based bin number of ``c`` over ``edges``; NULL outside or for NULL.

    ``closed='left'`` gives bins [a, b), ``'right'`` gives (a, b].
    ``include_lowest`` also admits the first edge into a right-closed bin.
    Edges may be literals or per-row columns.
    """
    if closed not in ("left", "right"):
        raise ValueError("closed must be 'left' or 'right'")
    x = col_of(c)
    out = None
    for i in range(len(edges) - 1):
        a, b = _edge(edges[i]), _edge(edges[i + 1])
        if closed == "left":
            cond = (x >= a) & (x < b)
        else:
            cond = (x > a) & (x <= b)
            if include_lowest and i == 0:
                cond = (x >= a) & (x <= b)
        out = F.when(cond, F.lit(i + 1)) if out is None else out.when(cond, F.lit(i + 1))
    return out


def pick(ordinal: Column, values) -> Column:
    """The 1-based ``ordinal``-th of ``values`` (literals or columns), else NULL."""
    if not any(isinstance(v, Column) for v in values):
        return F.get(F.array(*[F.lit(v) for v in values]), ordinal - 1)  # works out the ordinal once
    out = None
    for i, v in enumerate(values, start=1):
        v = v if isinstance(v, Column) else F.lit(v)
        out = F.when(ordinal == i, v) if out is None else out.when(ordinal == i, v)
    return out


def label_of(ordinal: Column, labels) -> Column:
    """Label for a 1-based ordinal (NULL stays NULL)."""
    return pick(ordinal, labels)


def gate_class(spec: BinSpec, closed: str = "left", plain: bool = False) -> Column:
    labels = PLAIN_GATE_LABELS if plain else spec.labels
    return label_of(bin_ordinal(spec.column, spec.edges, closed), labels)


def tide_level_ordinal(depth, q25, q75) -> Column:
    """1 Low (<= q25), 2 Mid (<= q75), 3 High; NULL for NULL depth."""
    d = col_of(depth)
    return (F.when(d.isNull(), F.lit(None).cast("int"))
            .when(d <= q25, F.lit(1)).when(d <= q75, F.lit(2)).otherwise(F.lit(3)))


def equal_width_edges(lo, hi, bins: int = 5) -> list[Column]:
    """Edges of ``bins`` equal-width bins spanning [lo, hi] (per-row columns).

    The first edge is lowered by 0.1% of the range so the minimum falls in
    the first right-closed bin. A zero range is widened by 0.1% of the value
    on each side (0.001 when the value is 0).
    """
    lo, hi = col_of(lo), col_of(hi)
    same = lo == hi
    lo_w = F.when(lo == 0, lo - 0.001).otherwise(lo - F.abs(lo) * 0.001)
    hi_w = F.when(hi == 0, hi + 0.001).otherwise(hi + F.abs(hi) * 0.001)
    start = F.when(same, lo_w).otherwise(lo)
    stop = F.when(same, hi_w).otherwise(hi)
    step = (stop - start) / F.lit(float(bins))
    edges = [F.lit(float(i)) * step + start for i in range(bins)] + [stop]
    edges[0] = F.when(same, edges[0]).otherwise(edges[0] - (hi - lo) * 0.001)
    return edges


def tidal_state(change, depth, median) -> Column:
    c, d = col_of(change), col_of(depth)
    return (F.when(c.isNull(), F.lit(UNKNOWN_STATE))
            .when(c > SLACK_THRESHOLD, F.lit("Rising"))
            .when(c < -SLACK_THRESHOLD, F.lit("Falling"))
            .when(d >= median, F.lit("High Slack"))
            .when(d < median, F.lit("Low Slack"))
            .otherwise(F.lit(UNKNOWN_STATE)))


def simple_gate_state(mtr_class, hinge_class) -> Column:
    """First match: either gate Wide Open, Open, Partially Open; both Closed."""
    m, h = col_of(mtr_class), col_of(hinge_class)
    out = None
    for state in ("Wide Open", "Open", "Partially Open"):
        cond = (m == state) | (h == state)
        cond = F.coalesce(cond, F.lit(False))
        out = F.when(cond, F.lit(state)) if out is None else out.when(cond, F.lit(state))
    both_closed = F.coalesce((m == "Closed") & (h == "Closed"), F.lit(False))
    return out.when(both_closed, F.lit("Closed")).otherwise(F.lit("Other"))


# Named (MTR class, hinge class) combinations, first match wins.
GATE_COMBOS = (
    ("MTR Closed & Hinge Closed", ("Closed",), ("Closed",)),
    ("MTR Partially Open & Hinge Closed", ("Partially Open",), ("Closed",)),
    ("MTR Partially Open & Hinge Partially/Open", ("Partially Open",),
     ("Partially Open", "Open")),
    ("MTR Open & Hinge Wide Open", ("Open",), ("Wide Open",)),
    ("MTR Wide Open", ("Wide Open",), None),
)


def specific_gate_combo(mtr_class, hinge_class) -> Column:
    m, h = col_of(mtr_class), col_of(hinge_class)
    out = None
    for label, ms, hs in GATE_COMBOS:
        cond = m.isin(*ms)
        if hs is not None:
            cond = cond & h.isin(*hs)
        cond = F.coalesce(cond, F.lit(False))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit("Other"))


def tidal_phase(depth, lo, hi) -> Column:
    """asin(2h - 1) / pi + 0.5 with h the depth scaled to [0, 1] over lo..hi."""
    d = col_of(depth)
    h = (d - lo) / (hi - lo)
    return F.when(d.isNotNull() & (hi != lo),
                  F.asin(F.lit(2.0) * h - F.lit(1.0)) / F.lit(math.pi) + F.lit(0.5))


def phase_bin(phase) -> Column:
    return label_of(bin_ordinal(phase, PHASE_EDGES, "right", include_lowest=True),
                    PHASE_LABELS)
