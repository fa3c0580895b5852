"""Quality reports and approximate quantiles."""

import datetime as dt

from pyspark.sql import functions as F

from headcount.operators import clean as cl
from headcount.operators import profiles, quality
from headcount.plans import jobs
from tests.conftest import make_readings


def test_quality_counts(spark):
    t = dt.datetime(2024, 1, 8, 8, 0)  # Monday
    rows = [(1, 1, "A", t, 5), (1, 1, "A", t, 5), (2, 1, "A", t, 6),            # a copy, a superseded row
            (3, 1, "A", t + dt.timedelta(hours=1), -2),                        # negative
            (4, 1, "A", t + dt.timedelta(hours=2), None),                      # null
            (5, 1, "A", t.replace(hour=5), 7),                                 # before opening
            (6, 1, "A", t + dt.timedelta(days=5), 0)]                          # Saturday, closed
    df = make_readings(spark, rows)
    oh = spark.createDataFrame([(1, d, 450, 1350) for d in range(5)],
                               "site_id bigint, weekday int, open_slot int, close_slot int")
    r = quality.readings_quality_report(df, oh).collect()[0]
    assert (r.raw_rows, r.exact_duplicates, r.superseded, r.clean_rows) == (7, 1, 1, 5)
    assert (r.negatives, r.null_occupancy, r.out_of_hours) == (1, 1, 2)
    assert (r.outliers, r.dead_day_rows) == (0, 1)


def _ranks_ok(values, v, p, slack):
    values = sorted(values)
    n = len(values)
    positions = [i + 1 for i, x in enumerate(values) if x == v]
    return any(abs(i - p * n) <= slack * n + 1 for i in positions)


def test_approximate_quantiles_within_rank_bounds(spark, data_dir):
    clean = jobs.clean_rows(spark, f"{data_dir}/sf0.01").where(F.col("occupancy").isNotNull())
    values = clean.groupBy("site_id", "place").agg(F.collect_list("occupancy").alias("v"))
    got = profiles.robust_ceiling_approx(clean).join(values, ["site_id", "place"]).collect()
    assert got and all(_ranks_ok(r.v, r.q992, 0.992, 0.001) and r.n == len(r.v) for r in got)
    slot_vals = clean.groupBy("site_id", "place", "weekday", "slot").agg(F.collect_list("occupancy").alias("v"))
    q = profiles.slot_quartiles_approx(clean).join(slot_vals, ["site_id", "place", "weekday", "slot"]).collect()
    assert q and all(_ranks_ok(r.v, r.q1, 0.25, 0.01) and _ranks_ok(r.v, r.q3, 0.75, 0.01) for r in q)


def test_wide_and_matrix(spark):
    t = dt.datetime(2024, 1, 8, 8, 0)
    rows = [(1, 1, "A", t, 5), (2, 1, "B", t, None), (3, 1, "A", t + dt.timedelta(days=1, minutes=30), 7)]
    clean = cl.clean_readings(make_readings(spark, rows))
    from headcount.operators import reshape

    wide = {r.ts: r.occupancy_by_place for r in reshape.readings_wide(clean).collect()}
    assert wide[t] == {"A": 5, "B": None}
    m = {r.weekday: r.cells for r in reshape.weekday_hour_matrix(profiles.hourly_profile(clean)).collect()
         if r.place == "A"}
    assert m == {0: {480: 5, 510: 0}, 1: {480: 0, 510: 7}}


def test_capacity_changes_ignore_unknown_capacity(spark):
    t = dt.datetime(2024, 1, 8, 8, 0)
    rows = [(1, "A", t + dt.timedelta(hours=h), c) for h, c in enumerate([10, 0, None, 10, 20])]
    clean = spark.createDataFrame(rows, "site_id bigint, place string, ts timestamp_ntz, capacity int")
    assert [(r.ts.hour, r.previous_capacity, r.capacity) for r in quality.place_capacity_changes(clean).collect()] == [(12, 10, 20)]


def test_trend_over_a_very_long_history(spark):
    from headcount.functions import stats

    # A level of 1000 + 2 * week over 2,000 weeks.
    weeks = spark.range(2000).select(F.col("id").alias("x"), (1000 + 2 * F.col("id")).alias("y"))
    s = weeks.agg(*stats.least_squares_sums("x", "y"))
    sums = [F.col(c) for c in ("_n", "_sx", "_sy", "_sxy", "_sxx")]
    assert s.select(stats.fitted_slope(*sums), stats.fitted_value(F.lit(1999), *sums)).first()[:] == (2.0, 4998.0)
