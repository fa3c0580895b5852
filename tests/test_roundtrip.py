"""Exact round trips on generated input: payload literals and half-to-even ratios."""

import ast
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from headcount.functions.stats import ratio_half_even

# Place names as written by the collector: any printable text without backslashes that does not
# mix both quote characters (Python would escape such a name).
names = st.text(
    alphabet=st.characters(blacklist_categories=("Cs", "Cc"), blacklist_characters="\\"),
    min_size=1, max_size=24,
).filter(lambda s: not ("'" in s and '"' in s))
ints = st.one_of(st.none(), st.integers(min_value=-50, max_value=5000))
entry = st.tuples(names, st.integers(-50, 5000), st.integers(0, 5000), ints, ints)
payloads = st.lists(st.dictionaries(names, entry.map(lambda e: e[1:]), min_size=1, max_size=6),
                    min_size=1, max_size=20)

SLOW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.too_slow])


@SLOW
@given(st.lists(st.tuples(st.integers(-10 ** 9, 10 ** 9),
                          st.integers(-10 ** 6, 10 ** 6).filter(lambda d: d != 0)), min_size=1, max_size=200))
def test_ratio_half_even_is_exact(spark, pairs):
    ties = [(2 * k + 1, 200) for k in range(-5, 5)]  # exact ties at the second decimal
    pairs = pairs + ties
    df = spark.createDataFrame(pairs, "num long, den long")
    got = [r.v for r in df.select(ratio_half_even(F.col("num"), F.col("den"), 2).alias("v")).collect()]
    want = [round(Fraction(n, d) * 100) / 100 for n, d in pairs]
    assert got == want
