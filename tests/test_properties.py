"""Properties: results ignore partitioning, and adding a place changes no other place."""

from pyspark.sql import functions as F

from headcount.operators import clean as cl
from headcount.operators import profiles, trend
from headcount.sources import tables
from headcount.testing import rows_of


def _rows(df):
    return rows_of(df.toPandas(), df.columns)


def _reports(readings):
    fenced = cl.remove_outliers(cl.clean_readings(readings))
    return [profiles.hourly_profile(fenced), profiles.temporal_report(fenced), trend.annual_report(fenced)]


def test_results_ignore_input_partitioning(spark, data_dir):
    readings = tables.readings(spark, f"{data_dir}/sf0.001")
    shuffled = readings.repartition(7, F.rand(seed=3)).union(readings.where(F.lit(False)))
    for a, b in zip(_reports(readings), _reports(shuffled)):
        assert _rows(a) == _rows(b)


def test_adding_a_place_changes_no_other_place(spark, data_dir):
    readings = tables.readings(spark, f"{data_dir}/sf0.001")
    # An invented extra place at an existing site, with its own readings.
    extra = readings.where(F.col("site_id") == 1).select(
        (F.col("seq") + 10 ** 15).alias("seq"), "site_id", F.lit("Sala Nueva").alias("place"), "ts",
        (F.col("occupancy") * 2).alias("occupancy"), "capacity", "entries", "exits", "received_at")
    before = _reports(readings)
    after = [r.where(F.col("place") != "Sala Nueva") for r in _reports(readings.unionByName(extra))]
    for a, b in zip(before, after):
        assert _rows(a) == _rows(b)
    assert trend.annual_report(cl.remove_outliers(cl.clean_readings(readings.unionByName(extra)))) \
        .where(F.col("place") == "Sala Nueva").count() > 0


def test_exact_copies_do_not_change_results(spark, data_dir):
    readings = tables.readings(spark, f"{data_dir}/sf0.001")
    doubled = readings.unionByName(readings.where(F.col("seq") % 3 == 0))
    for a, b in zip(_reports(readings), _reports(doubled)):
        assert _rows(a) == _rows(b)

