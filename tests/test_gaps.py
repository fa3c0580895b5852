"""Grid, interpolation and back-fill checked against a brute-force pandas version."""

import datetime as dt

import pandas as pd
import pytest

from headcount.operators import clean as cl
from headcount.operators import gaps
from tests.conftest import make_readings

OH_SCHEMA = "site_id bigint, weekday int, open_slot int, close_slot int"


def _series(spark):
    t = dt.datetime(2024, 1, 8, 8, 0)  # a Monday
    pts = [(t, 10), (t + dt.timedelta(minutes=30), 15), (t + dt.timedelta(minutes=45), None),
           (t + dt.timedelta(hours=2), 3), (t + dt.timedelta(days=1, hours=1), 8),
           (t + dt.timedelta(days=6, hours=2), 1)]
    rows = [(i + 1, 1, "A", ts, v) for i, (ts, v) in enumerate(pts)]
    rows.append((50, 1, "B", t, 4))
    return cl.clean_readings(make_readings(spark, rows))


def _brute(clean_pdf):
    out = []
    for (site, place), g in clean_pdf[clean_pdf.occupancy.notna()].groupby(["site_id", "place"]):
        s = g.set_index("ts").occupancy.astype(float).sort_index()
        grid = pd.date_range(s.index.min(), s.index.max(), freq="15min")
        full = s.reindex(grid)
        lin = full.interpolate(method="time")
        out.append(pd.DataFrame({"site_id": site, "place": place, "ts": grid, "raw": full.values,
                                 "lin": lin.values, "next": full.bfill().values}))
    return pd.concat(out)


def test_grid_interpolation_backfill(spark):
    clean = _series(spark)
    brute = _brute(clean.toPandas()).set_index(["place", "ts"])
    grid = gaps.resample_grid(clean).toPandas().set_index(["place", "ts"]).sort_index()
    assert list(grid.index) == list(brute.sort_index().index)
    b = brute.loc[grid.index]
    assert grid.occupancy.isna().tolist() == b.raw.isna().tolist()
    assert (grid.occupancy.dropna() == b.raw.dropna()).all()
    bf = gaps.backfill(clean).toPandas().set_index(["place", "ts"]).sort_index()
    assert (bf.occupancy.values == b.next.values).all()
    assert bf.filled.tolist() == b.raw.isna().tolist()
    oh = spark.createDataFrame([(1, d, 450, 1350) for d in range(5)], OH_SCHEMA)
    it = gaps.interpolate_gaps(clean, oh).toPandas().set_index(["place", "ts"]).sort_index()
    expect = b[[ts.weekday() < 5 and 450 <= ts.hour * 60 + ts.minute <= 1350 for _, ts in b.index]]
    assert list(it.index) == list(expect.index)
    # Half-to-even rounding of the time-weighted value.
    rounded = [round(v) for v in expect.lin.values]
    assert it.occupancy.tolist() == rounded
    assert it.loc[("A", pd.Timestamp(2024, 1, 8, 8, 15))].occupancy == 12


def test_slot_calendar_default_hours(spark):
    oh = spark.createDataFrame([(1, d, 450, 1350) for d in range(5)] + [(1, 5, 540, 1260), (1, 6, 570, 900)], OH_SCHEMA)
    out = gaps.slot_calendar(oh)
    assert out.count() == 377
    assert {r.slots_per_week for r in out.collect()} == {377}


def test_missing_slots_counts_half_hours(spark):
    oh = spark.createDataFrame([(1, 0, 480, 540)], OH_SCHEMA)
    t = dt.datetime(2024, 1, 8, 8, 0)
    rows = [(1, 1, "A", t, 1), (2, 1, "A", t + dt.timedelta(minutes=15), 1),
            (3, 1, "A", t + dt.timedelta(minutes=60), None), (4, 1, "A", t + dt.timedelta(days=1), 2)]
    out = gaps.missing_slots(cl.clean_readings(make_readings(spark, rows)), oh).collect()
    assert [(r.expected, r.observed, r.missing) for r in out] == [(3, 2, 1)]


@pytest.mark.parametrize("minute", [15, 45])
def test_cadence_periods(spark, minute):
    t = dt.datetime(2024, 1, 8, 8, 0)
    rows = [(1, 1, "A", t, 1), (2, 1, "A", t + dt.timedelta(minutes=30), 1),
            (3, 1, "A", t + dt.timedelta(minutes=60 + minute), 1), (4, 1, "A", t + dt.timedelta(hours=2), 1),
            (5, 1, "A", t - dt.timedelta(days=3), 1)]
    r = gaps.cadence_periods(cl.clean_readings(make_readings(spark, rows))).collect()[0]
    assert (r.first_quarter_ts, r.half_hour_rows, r.quarter_hour_rows) == (
        t + dt.timedelta(minutes=60 + minute), 3, 1)
