"""Door counters and outages, by hand-computed cases."""

import datetime as dt

from headcount.operators import visits
from headcount.operators.clean import clean_readings
from tests.conftest import READINGS_SCHEMA, make_readings


def test_visits_of_a_day_and_a_week_across_new_year(spark):
    t = dt.datetime(2024, 12, 31, 8, 0)  # Tuesday
    rows = [(k, 1, "A", at, 1, 100, i, o, at) for k, (at, i, o) in enumerate([
        (t, 17, 0), (t.replace(hour=9), 30, 2), (t.replace(hour=10), 28, 7), (t.replace(hour=11), 99, None),
        (t + dt.timedelta(days=1), 5, 5)])]
    got = visits.visits_report(clean_readings(spark.createDataFrame(rows, READINGS_SCHEMA))).collect()
    assert {(r.grouping, str(r.period_start)): (r.days, r.visits, r.departures, r.balance) for r in got} == {
        ("day", "2024-12-31"): (1, 30, 7, 23), ("day", "2025-01-01"): (1, 5, 5, 0), ("week", "2024-12-30"): (2, 35, 12, 23),
        ("month", "2024-12-01"): (1, 30, 7, 23), ("month", "2025-01-01"): (1, 5, 5, 0)}


def test_outage_over_a_night(spark):
    monday = dt.datetime(2024, 1, 8)
    rows = [(1, 1, "A", monday.replace(hour=8), None), (2, 1, "B", monday + dt.timedelta(days=1, hours=8, minutes=30), 4)]
    hours = spark.createDataFrame([(1, d, 480, 540) for d in range(7)] * 2, "site_id bigint, weekday int, open_slot int, close_slot int")
    r = visits.collection_outages(clean_readings(make_readings(spark, rows)), hours).collect()
    assert [tuple(x) for x in r] == [(1, monday.replace(hour=8, minute=30), monday + dt.timedelta(days=1, hours=8), 3, 2)]
