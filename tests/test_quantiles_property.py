"""The distributed exact quantile equals the textbook linear quantile."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from churnwise.operators.quantiles import approx_quantiles, exact_quantiles

values = st.lists(
    st.one_of(st.none(), st.integers(-1000, 1000).map(float), st.floats(-1e6, 1e6, allow_nan=False)),
    min_size=1, max_size=300,
)


@settings(max_examples=25, deadline=None)
@given(values, st.sampled_from([0.0, 0.1, 0.5, 0.8, 1.0]))
def test_exact_quantile_matches_numpy(spark, xs, p):
    df = spark.createDataFrame([(v,) for v in xs], "x double")
    present = np.array([v for v in xs if v is not None])
    got = exact_quantiles(df, {"x": [p]}, buckets=4, local_limit=5)[("x", p)]
    if present.size == 0:
        assert got is None
    else:
        expected = float(np.quantile(present, p, method="linear"))
        assert np.isclose(got, expected, rtol=1e-9, atol=1e-9)


def test_approximate_quantile_rank_bound(spark):
    xs = list(range(10_000))
    df = spark.createDataFrame([(float(v),) for v in xs], "x double")
    got = approx_quantiles(df, {"x": [0.8]})[("x", 0.8)]
    rank = sum(1 for v in xs if v <= got)
    assert abs(rank - 0.8 * len(xs)) <= 0.001 * len(xs) + 1


def test_infinite_values_stay_bounded(spark):
    xs = [float("-inf")] * 3 + [float(v) for v in range(1, 50)] + [float("inf")] * 2
    df = spark.createDataFrame([(v,) for v in xs], "x double")
    for p in (0.0, 0.03, 0.5, 0.96, 1.0):
        got = exact_quantiles(df, {"x": [p]}, buckets=4, local_limit=3)[("x", p)]
        expected = float(np.quantile(np.array(xs), p, method="lower"))
        h = p * (len(xs) - 1)
        if h == int(h):
            assert got == expected
