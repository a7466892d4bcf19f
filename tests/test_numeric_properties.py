"""Property checks of the numeric helpers against NumPy rounding and exact decimal sums."""

from __future__ import annotations

from decimal import ROUND_HALF_EVEN, Decimal

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from costpulse.functions.numeric import money_sum, rnd

cents = st.integers(min_value=-10**9, max_value=10**9).map(lambda c: c / 1000)


@settings(max_examples=25, deadline=None)
@given(st.lists(cents, min_size=1, max_size=40), st.sampled_from([1, 2, 4]))
def test_rnd_matches_numpy(spark, values, places):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(rnd("x", places)).collect()]
    assert got == [float(np.round(v, places)) + 0.0 for v in values]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(cents, st.none()), min_size=1, max_size=60), st.integers(1, 6))
def test_money_sum_is_the_exact_sum_rounded_half_even(spark, values, parts):
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(parts)
    got = df.agg(money_sum("x")).first()[0]
    present = [Decimal(repr(v)) for v in values if v is not None]
    if not present:
        assert got is None
    else:
        expected = float(sum(present).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN))
        assert got == expected
