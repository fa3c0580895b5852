"""Small hand-computed cases on invented readings."""

import datetime as dt

from headcount.operators import clean as cl
from headcount.operators import profiles, trend
from tests.conftest import make_readings

T = dt.datetime


def _one_slot(spark, values, start=T(2023, 1, 2, 8, 0)):
    # Same weekday and slot in consecutive weeks, one value per week.
    rows = [(i + 1, 1, "Gym", start + dt.timedelta(days=7 * i), v) for i, v in enumerate(values)]
    return cl.clean_readings(make_readings(spark, rows))


def test_dedup_keeps_highest_seq_and_counts_copies_once(spark):
    ts = T(2023, 3, 6, 9, 0)
    df = make_readings(spark, [(1, 1, "Gym", ts, 7), (2, 1, "Gym", ts, 5), (2, 1, "Gym", ts, 5),
                               (3, 1, "gym", ts, 9)])
    out = {(r.place, r.occupancy, r.seq) for r in cl.dedup_keep_last(df).collect()}
    assert out == {("Gym", 5, 2), ("gym", 9, 3)}


def test_clamp_keeps_null(spark):
    rows = [(1, 1, "A", T(2023, 3, 6, 9, 0), -3), (2, 1, "A", T(2023, 3, 6, 9, 30), 0),
            (3, 1, "A", T(2023, 3, 6, 10, 0), None)]
    out = [r.occupancy for r in cl.clean_readings(make_readings(spark, rows)).orderBy("ts").collect()]
    assert out == [0, 0, None]


def test_calendar_fields(spark):
    rows = [(1, 1, "A", T(2023, 1, 1, 14, 45), 1), (2, 1, "A", T(2023, 1, 1, 15, 0), 1)]
    out = cl.clean_readings(make_readings(spark, rows)).orderBy("ts").collect()
    assert [(r.iso_year, r.iso_week, r.weekday, r.slot, r.period) for r in out] == [
        (2022, 52, 6, 885, "Mañana"), (2022, 52, 6, 900, "Tarde")]


def test_project_fence_drops_fifty_tukey_keeps_it(spark):
    clean = _one_slot(spark, [0, 10, 12, 30, 50])
    f = cl.slot_fences(clean).collect()[0]
    assert (f.q1, f.q3, f.lower, f.upper, f.n) == (10.0, 30.0, -5.0, 45.0, 5)
    kept = sorted(r.occupancy for r in cl.fence_flags(clean).where("inside").collect())
    assert kept == [0, 10, 12, 30]
    t = cl.slot_fences(clean, "tukey").collect()[0]
    assert (t.lower, t.upper) == (-20.0, 60.0)
    kept_t = sorted(r.occupancy for r in cl.fence_flags(clean, "tukey").where("inside").collect())
    assert kept_t == [0, 10, 12, 30, 50]


def test_quartiles_interpolate_linearly(spark):
    f = cl.slot_fences(_one_slot(spark, [1, 2, 4, 10])).collect()[0]
    assert (f.q1, f.q3) == (1.75, 5.5)


def test_dead_day_keyed_by_date_not_week(spark):
    # 2023-01-01 and 2023-12-31 are both Sundays in ISO week 52; only the first is all zero.
    rows = [(1, 1, "A", T(2023, 1, 1, 10, 0), 0), (2, 1, "A", T(2023, 1, 1, 10, 30), 0),
            (3, 1, "A", T(2023, 12, 31, 10, 0), 4), (4, 1, "A", T(2023, 12, 31, 10, 30), 6)]
    clean = cl.clean_readings(make_readings(spark, rows))
    kept = {r.date for r in cl.remove_outliers(clean).collect()}
    assert kept == {dt.date(2023, 12, 31)}
    dead = cl.dead_days(clean).collect()
    assert [(d.date, d.rows, d.all_rows) for d in dead] == [(dt.date(2023, 1, 1), 2, 2)]


def test_rounding_is_half_to_even(spark):
    rows = [(1, 1, "A", T(2023, 1, 2, 8, 0), 2), (2, 1, "A", T(2023, 1, 2, 8, 30), 3),
            (3, 1, "A", T(2023, 1, 3, 8, 0), 3), (4, 1, "A", T(2023, 1, 3, 8, 30), 4)]
    clean = cl.clean_readings(make_readings(spark, rows))
    out = {r.date.day: r.daily_mean for r in profiles.daily_max_mean(clean).collect()}
    assert out == {2: 2, 3: 4}


def test_season_cutoffs(spark):
    rows = [(1, 1, "A", T(2023, 3, 20, 0, 0), 1), (2, 1, "A", T(2023, 3, 20, 7, 30), 1),
            (3, 1, "A", T(2023, 12, 31, 10, 0), 1), (4, 1, "A", T(2023, 12, 21, 0, 0), 1)]
    from headcount.functions.calendar import season

    df = make_readings(spark, rows).select("ts", season("ts").alias("s")).orderBy("ts")
    assert [r.s for r in df.collect()] == ["Invierno", "Primavera", "Otoño", "Invierno"]


def test_weekly_level_mixes_maxima_and_means(spark):
    daily = spark.createDataFrame(
        [(1, "A", dt.date(2023, 1, 2), 100, 40), (1, "A", dt.date(2023, 1, 3), 80, 20)],
        "site_id bigint, place string, date date, daily_max int, daily_mean bigint")
    w = trend.weekly_level(daily, ["site_id", "place"]).collect()[0]
    assert (w.weekly_level, w.days, w.week_date) == (60, 2, dt.date(2023, 1, 3))


def test_trend_uses_row_position(spark):
    weeks = spark.createDataFrame([(1, "A", 0, 10), (1, "A", 1, 20), (1, "A", 2, 60), (1, "B", 0, 7)],
                                  "site_id bigint, place string, x int, y bigint")
    out = trend.fit_trend(weeks, ["site_id", "place"], "x", "y").orderBy("place", "x").collect()
    assert [(r.trend, r.slope) for r in out] == [(5.0, 25.0), (30.0, 25.0), (55.0, 25.0), (7.0, 0.0)]


def test_calendar_day_mean_of_period_means(spark):
    rows = [(1, 1, "A", T(2023, 5, 3, 9, 0), 10), (2, 1, "A", T(2023, 5, 3, 10, 0), 10),
            (3, 1, "A", T(2023, 5, 3, 11, 0), 10), (4, 1, "A", T(2023, 5, 3, 16, 0), 30)]
    clean = cl.clean_readings(make_readings(spark, rows))
    r = profiles.calendar_report(clean).collect()[0]
    assert (r.day_mean, r.difference, r.max_abs_difference) == (20, 20, 20)


def test_hourly_profile_drops_quarter_hours(spark):
    rows = [(1, 1, "A", T(2023, 5, 3, 9, 0), 10), (2, 1, "A", T(2023, 5, 3, 9, 15), 99)]
    clean = cl.clean_readings(make_readings(spark, rows))
    out = profiles.hourly_profile(clean).collect()
    assert [(r.slot, r.mean_occupancy) for r in out] == [(540, 10)]


def test_busiest_days_rank_and_null_ratio(spark):
    rows = [(1, 1, "A", T(2023, 5, 1, 9, 0), 10), (2, 1, "A", T(2023, 5, 2, 9, 0), 30),
            (3, 1, "A", T(2023, 5, 3, 9, 0), 30)]
    clean = cl.clean_readings(make_readings(spark, rows))
    out = profiles.busiest_days_vs_mean(clean).orderBy("rank").collect()
    assert [(r.date.day, r.rank) for r in out] == [(2, 1), (3, 2), (1, 3)]
    assert abs(out[0].ratio - 30 / (70 / 3)) < 1e-12


def test_crossfilter_takes_years_times_months(spark):
    rows = [(i, 1, "A", T(y, m, 2, 9, 0), 10 * i) for i, (y, m) in
            enumerate([(2023, 1), (2023, 2), (2024, 1), (2024, 2), (2024, 3)], 1)]
    clean = cl.clean_readings(make_readings(spark, rows))
    out = profiles.crossfilter_profiles(clean, [2023, 2024], [1, 2]).where("grouping = 'period'")
    assert {(r.year, r.mean_occupancy) for r in out.collect()} == {(2023, 15), (2024, 35)}


def test_site_daily_peak_takes_earliest_slot_on_ties(spark):
    t = T(2024, 1, 8, 9, 0)
    rows = [(1, 1, "A", t, 5), (2, 1, "B", t, 5), (3, 1, "A", t.replace(hour=11), 10),
            (4, 1, "A", t.replace(hour=10), 4), (5, 1, "B", t.replace(hour=10), 6)]
    clean = cl.clean_readings(make_readings(spark, rows))
    r = profiles.site_daily_peak(profiles.site_slot_totals(clean)).collect()[0]
    assert (r.peak_total, r.peak_ts, r.places) == (10, t, 2)
