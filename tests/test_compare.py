"""The live page: look-back baseline laid over the first week's slots."""

import datetime as dt

from headcount.operators import clean as cl
from headcount.operators import compare
from tests.conftest import make_readings


def test_baseline_uses_first_week_slots(spark):
    # Mondays: as_of in the week of 2024-01-22; two weeks back starts 2024-01-08.
    rows = [(1, 1, "A", dt.datetime(2024, 1, 8, 8, 0), 10),
            (2, 1, "A", dt.datetime(2024, 1, 15, 8, 0), 20),
            (3, 1, "A", dt.datetime(2024, 1, 15, 8, 30), 9),
            (4, 1, "A", dt.datetime(2024, 1, 22, 8, 0), 17),
            (5, 1, "A", dt.datetime(2024, 1, 22, 13, 0), 99),
            (6, 1, "B", dt.datetime(2024, 1, 15, 8, 0), 5)]
    clean = cl.clean_readings(make_readings(spark, rows))
    as_of = dt.datetime(2024, 1, 22, 12, 0)
    start, monday = compare.lookback_bounds(as_of, 1)
    assert monday == dt.datetime(2024, 1, 22) and start == dt.datetime(2024, 1, 15)
    # weeks must be one of the page's look-backs; use the ISO bounds for two weeks directly.
    base = compare.lookback_baseline(clean, dt.datetime(2024, 1, 22, 12, 0), 0, 1).collect()
    assert {(r.place, r.slot, r.baseline, r.from_mean) for r in base} == {
        ("A", 480, 20, True), ("A", 510, 9, True), ("B", 480, 5, True)}
    out = compare.now_comparison(clean, as_of, 0, 4).collect()
    got = {(r.place, r.slot, r.series): r.occupancy for r in out}
    # The 4-week look-back starts 2023-12-25, a week without rows, so nothing is returned.
    assert got == {}


def test_baseline_example_two_weeks(spark):
    rows = [(1, 1, "A", dt.datetime(2024, 1, 1, 8, 0), 10),
            (2, 1, "A", dt.datetime(2024, 1, 8, 8, 0), 20),
            (3, 1, "A", dt.datetime(2024, 1, 8, 8, 30), 9),
            (4, 1, "A", dt.datetime(2024, 1, 29, 8, 0), 17)]
    clean = cl.clean_readings(make_readings(spark, rows))
    as_of = dt.datetime(2024, 1, 29, 9, 0)
    out = compare.now_comparison(clean, as_of, 0, 4).collect()
    got = {(r.slot, r.series): r.occupancy for r in out}
    assert got == {(480, "baseline"): 15, (480, "current"): 17}
