"""Exact and approximate quantiles that never gather a whole column in one task.

``percentile``/``median`` in Spark keep every distinct value of a group in one
aggregation buffer, so a global quantile over billions of rows runs in a
single task. ``exact_quantiles`` instead narrows in on the wanted ranks with
histograms: each pass is an ordinary distributed aggregation that returns at
most ``buckets`` rows per quantile to the driver, and the search ends once the
remaining candidate range holds at most ``local_limit`` rows (then their
distinct values are counted and read) or a single value. Each pass cuts the
candidate rows by roughly ``buckets``, so a few passes suffice at any scale.

Interpolation follows the usual linear rule: for ``n`` values and probability
``p``, position ``h = p (n - 1)`` counted from 0, result
``v[floor h] + (v[ceil h] - v[floor h]) * (h - floor h)``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class _Target:
    column: str
    prob: float
    rank: int
    frac: float
    lo: float
    hi: float
    below: int
    count: int
    done: bool = False
    value: float | None = None

    def settle(self, first: float, second: float | None) -> None:
        if self.frac == 0.0 or second is None:
            self.value = float(first)
        else:
            self.value = float(first) + (float(second) - float(first)) * self.frac
        self.done = True


def _clean(column: str):
    """The column as a double with NaN treated as missing."""
    c = F.col(column).cast("double")
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def exact_quantiles(
    df: DataFrame,
    requests: Mapping[str, Sequence[float]],
    *,
    buckets: int = 4096,
    local_limit: int = 65536,
) -> dict[tuple[str, float], float | None]:
    """Exact linearly interpolated quantiles of several columns.

    ``requests`` maps a column to the probabilities wanted for it. Nulls and
    NaN are ignored; a column without values gives ``None``. Returns
    ``{(column, p): value}``. Every pass scans only the requested columns.
    """
    columns = list(requests)
    values = df.select(*[_clean(c).alias(c) for c in columns])
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.count(c).alias(f"n{i}"), F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}")]
    stats = values.agg(*aggs).first()

    results: dict[tuple[str, float], float | None] = {}
    targets: list[_Target] = []
    for i, c in enumerate(columns):
        n = stats[f"n{i}"]
        for p in requests[c]:
            if not 0.0 <= p <= 1.0:
                raise ValueError(f"probability {p} is outside [0, 1]")
            if n == 0:
                results[(c, p)] = None
                continue
            h = p * (n - 1)
            rank = min(int(math.floor(h)), n - 1)
            t = _Target(c, p, rank, h - rank, stats[f"lo{i}"], stats[f"hi{i}"], 0, n)
            if t.lo == t.hi:
                t.settle(t.lo, t.lo)
            targets.append(t)

    while True:
        active = [t for t in targets if not t.done]
        if not active:
            break
        entries = []
        for idx, t in enumerate(active):
            v = F.col(t.column)
            width = (t.hi - t.lo) / buckets
            if t.count <= local_limit:
                key = v
            elif width > 0.0 and math.isfinite(width):
                key = F.least(F.floor((v - F.lit(t.lo)) / F.lit(width)), F.lit(buckets - 1)).cast("double")
            else:
                # Infinite or vanishing width: split off both ends, so the
                # next pass sees a finite interior range.
                key = F.when(v == F.lit(t.lo), F.lit(-1.0)).when(v == F.lit(t.hi), F.lit(float(buckets))).otherwise(F.lit(0.0))
            entries.append(
                F.when(v.between(F.lit(t.lo), F.lit(t.hi)),
                       F.struct(F.lit(idx).alias("t"), key.alias("b"), v.alias("v")))
            )
        hist = (
            values.select(F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("e"))
            .select("e.t", "e.b", "e.v")
            .groupBy("t", "b")
            .agg(F.count("*").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"))
            .collect()
        )
        per_target: dict[int, list] = {}
        for row in hist:
            per_target.setdefault(row["t"], []).append(row)
        for idx, t in enumerate(active):
            cells = sorted(per_target.get(idx, []), key=lambda r: r["lo"])
            _narrow(t, cells)

    for t in targets:
        results[(t.column, t.prob)] = t.value
    return results


def _narrow(t: _Target, cells: list) -> None:
    """Move ``t`` into the histogram cell holding its rank(s), or settle it."""
    k = t.rank - t.below
    seen = 0
    for j, cell in enumerate(cells):
        if seen + cell["n"] > k:
            need_next = t.frac > 0.0 and k + 1 >= seen + cell["n"]
            if need_next:
                following = cells[j + 1]["lo"] if j + 1 < len(cells) else None
                t.settle(cell["hi"], following)
            elif cell["lo"] == cell["hi"]:
                t.settle(cell["lo"], cell["lo"])
            else:
                t.lo, t.hi = cell["lo"], cell["hi"]
                t.below += seen
                t.count = cell["n"]
            return
        seen += cell["n"]
    raise RuntimeError(f"rank {t.rank} of {t.column} was not found; the input changed between passes")


def exact_quantile(df: DataFrame, column: str, p: float, **kwargs) -> float | None:
    return exact_quantiles(df, {column: [p]}, **kwargs)[(column, p)]


def approx_quantiles(
    df: DataFrame,
    requests: Mapping[str, Sequence[float]],
    accuracy: int = 10_000,
) -> dict[tuple[str, float], float | None]:
    """Approximate quantiles from Spark's mergeable quantile sketch.

    The rank of each returned value is within ``n / accuracy`` of the wanted
    rank; the sketch is combined map-side, so one pass at any scale.
    """
    columns = list(requests)
    aggs = [
        F.percentile_approx(_clean(c), list(requests[c]), accuracy).alias(f"q{i}")
        for i, c in enumerate(columns)
    ]
    row = df.agg(*aggs).first()
    out: dict[tuple[str, float], float | None] = {}
    for i, c in enumerate(columns):
        got = row[f"q{i}"]
        for j, p in enumerate(requests[c]):
            out[(c, p)] = None if got is None or got[j] is None else float(got[j])
    return out
