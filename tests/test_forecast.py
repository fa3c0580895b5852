"""Forecasts and back-tests against the live page's own baseline and plain means."""

import datetime as dt
import os
import random
from collections import defaultdict

from pyspark.sql import functions as F

from headcount import config
from headcount.operators import clean as cl
from headcount.operators import compare
from headcount.operators.backtest import lookback_backtest
from headcount.operators.forecast import occupancy_forecast
from headcount.plans import jobs
from tests.conftest import make_readings

HOURS = "site_id bigint, weekday int, open_slot int, close_slot int"


def history(days=70, seed=1):
    """Two places with a weekly rhythm, closed days, spikes, gaps and empty readings."""
    rng, rows = random.Random(seed), []
    for place, level in (("A", 20), ("B", 6)):
        for day in range(days):
            if rng.random() < 0.15:
                continue
            ts = dt.datetime(2024, 1, 3) + dt.timedelta(days=day)
            closed = rng.random() < 0.1
            for slot in rng.sample(range(16, 24), 6):
                value = 0 if closed else level + 3 * slot % 11 + 5 * (ts.weekday() > 4) + rng.randint(0, 3)
                value = rng.choice([None, 400]) if rng.random() < 0.04 else value
                rows.append((len(rows), 1, place, ts + dt.timedelta(minutes=30 * slot), value))
    return rows


def test_backtest_equals_the_live_baseline_of_every_week(spark, monkeypatch):
    monkeypatch.setattr(config, "LOOKBACK_WEEKS", (1, 4))
    clean = cl.clean_readings(make_readings(spark, history())).cache()
    rows = [r for r in clean.collect() if r.place == "A"]
    wanted = defaultdict(list)
    for monday, weekday in {(r.ts.date() - dt.timedelta(days=r.weekday), r.weekday) for r in rows if r.weekday in (0, 5)}:
        for n in config.LOOKBACK_WEEKS:
            base = {r.slot: r.baseline for r in compare.lookback_baseline(clean, dt.datetime.combine(monday, dt.time()), weekday, n).where("place = 'A'").collect()}
            wanted[n] += [base[r.slot] - r.occupancy for r in rows if r.date == monday + dt.timedelta(days=weekday)
                          and r.occupancy is not None and base.get(r.slot) is not None]
    found = {r.n: r for r in lookback_backtest(clean.where("place = 'A' and weekday in (0, 5)")).collect()}
    assert set(found) == {n for n, errors in wanted.items() if errors}
    for n, r in found.items():
        errors = wanted[n]
        assert (r.pairs, r.mean_abs_error, r.bias) == (len(errors), sum(map(abs, errors)) / len(errors), sum(errors) / len(errors))


def test_backtest_of_three_mondays(spark):
    rows = [(i, 1, "A", dt.datetime(2024, 1, 1 + 7 * i, 8), v) for i, v in enumerate((10, 14, 20))]
    found = lookback_backtest(cl.clean_readings(make_readings(spark, rows))).collect()
    assert [tuple(r) for r in found] == [(1, "A", 1, 2, 5.0, -5.0)]


def test_forecast_beats_the_mean_and_never_sees_test_rows(spark):
    rows = history() + [(9000, 2, "new", dt.datetime(2024, 2, 1, 9), 5)]
    hours = spark.createDataFrame([(1, 0, 480, 540), (1, 6, 600, 600), (2, 3, 540, 555)], HOURS)
    clean = cl.clean_readings(make_readings(spark, rows))
    found = occupancy_forecast(clean, hours).collect()
    assert all(r.predicted >= 0 for r in found)
    kept = [r for r in clean.collect() if r.occupancy is not None]
    latest = {p: max(r.date for r in kept if r.place == p) for p in ("A", "B", "new")}
    test = {(r.place, r.ts): r for r in found if r.split == "test"}
    assert {k: r.actual for k, r in test.items()} == {
        (r.place, r.ts): r.occupancy for r in kept if r.place != "new" and r.date > latest[r.place] - dt.timedelta(days=7)}
    means = {p: (lambda v: sum(v) / len(v))([r.occupancy for r in kept if r.place == p and (p, r.ts) not in test]) for p in ("A", "B")}
    assert sum(abs(r.predicted - r.actual) for r in test.values()) < sum(abs(means[r.place] - r.actual) for r in test.values())

    coming = {(r.place, r.ts) for r in found if r.split == "next"}
    slots = {0: [480, 495, 510, 525, 540], 6: [600]}
    wanted = {(p, dt.datetime.combine(day, dt.time()) + dt.timedelta(minutes=s)) for p in ("A", "B") for i in range(1, 8)
              for day in [latest[p] + dt.timedelta(days=i)] for s in slots.get(day.weekday(), [])}
    assert coming == wanted | {("new", dt.datetime(2024, 2, 8, 9)), ("new", dt.datetime(2024, 2, 8, 9, 15))}

    changed = clean.withColumn("occupancy", F.when((F.col("place") == "A") & (F.col("date") > F.lit(latest["A"] - dt.timedelta(days=7))), F.col("occupancy") * 3)
                               .otherwise(F.col("occupancy")))
    again = occupancy_forecast(changed, hours).where("split = 'test'").collect()
    assert {(r.place, r.ts): r.predicted for r in again} == {k: r.predicted for k, r in test.items()}


def test_forecast_of_long_histories_is_closer_than_their_means(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    clean = jobs.clean_rows(spark, tables).where("occupancy is not null")
    test = jobs.occupancy_forecast(spark, tables).where("split = 'test'")
    before = clean.join(test.select("site_id", "place", "ts"), ["site_id", "place", "ts"], "left_anti")
    means = before.groupBy("site_id", "place").agg(F.avg("occupancy").alias("mean"), F.countDistinct("date").alias("days")).where("days >= 28")
    own, plain, n = test.join(means, ["site_id", "place"]).agg(
        F.avg(F.abs(F.col("predicted") - F.col("actual"))), F.avg(F.abs(F.col("mean") - F.col("actual"))), F.count("*")).first()
    assert n == 0 or own <= plain
