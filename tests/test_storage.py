"""Stored tables: reruns replace what they load and merges are idempotent."""

from pyspark.sql import functions as F

from headcount.plans import jobs
from headcount.testing import rows_of


def _rows(df):
    return rows_of(df.toPandas(), sorted(df.columns))


def test_store_weekly_logs_rerun_replaces_weeks(spark, data_dir, scratch):
    tables_dir = f"{data_dir}/sf0.001"
    path, quarantine = scratch("store-logs"), scratch("quarantine")
    first = _rows(jobs.store_weekly_logs(spark, tables_dir, path, quarantine))
    again = jobs.store_weekly_logs(spark, tables_dir, path, quarantine)
    assert _rows(again) == first
    expected = jobs.load_weekly_logs(spark, tables_dir)
    assert again.count() == expected.count()
    bad = spark.read.parquet(quarantine)
    assert set(bad.columns) >= {"file_name", "line_no", "reason"}
    assert bad.count() == jobs.validate_log_lines(spark, tables_dir).count()


def test_store_upserted_readings_is_idempotent(spark, data_dir, scratch):
    tables_dir = f"{data_dir}/sf0.001"
    path = scratch("upsert")
    once = _rows(jobs.store_upserted_readings(spark, tables_dir, path))
    twice = jobs.store_upserted_readings(spark, tables_dir, path)
    assert _rows(twice) == once
    assert _rows(twice) == _rows(jobs.upsert_readings(spark, tables_dir))


def test_fences_of_deliveries_equal_those_of_the_whole_history(spark, scratch):
    import datetime as dt

    from headcount.operators import clean, fence_store
    from tests.conftest import make_readings

    # Made up for the test: corrections, an outdated correction, a value that becomes null, and a slot that empties.
    def at(week, hour):
        return dt.datetime(2024, 1, 1, hour) + dt.timedelta(days=7 * week)

    deliveries = [
        [(i, 1, "Gym", at(i, 9), v) for i, v in enumerate([5, 7, 9, 30, -2])] + [(10, 1, "Pool", at(0, 9), 4)],
        [(20, 1, "Gym", at(1, 9), 8), (21, 1, "Gym", at(1, 9), 6), (2, 1, "Gym", at(3, 9), 99), (22, 1, "Gym", at(2, 9), None)],
        [],
        [(30, 1, "Pool", at(0, 9), None), (31, 1, "Gym", at(5, 10), 3), (31, 1, "Gym", at(5, 10), 3)],
    ]
    path, seen = scratch("fences"), []
    for batch, rows in enumerate(deliveries):
        seen += rows
        for _ in range(2):  # as after a stop
            fence_store.add_readings(spark, make_readings(spark, rows), path, batch)
        whole = clean.slot_fences(clean.clean_readings(make_readings(spark, seen)))
        assert _rows(fence_store.stored_fences(spark, path)) == _rows(whole)
    recomputed = spark.read.parquet(f"{path}/fences").where("batch = 3").select("place", "slot").collect()
    assert {tuple(r) for r in recomputed} == {("Pool", 540), ("Gym", 600)}


def test_comparison_from_the_stored_history_reads_only_its_weeks(spark, data_dir, scratch):
    from headcount.operators import compare

    path = scratch("history")
    history = jobs.build_history(spark, f"{data_dir}/sf0.01", path)
    as_of = jobs.default_live_as_of(history, 4)
    found = jobs.stored_now_comparison(spark, path, as_of)
    assert _rows(found) == _rows(compare.now_comparison(history, as_of, as_of.weekday(), 4)) != []
    scan = [line for line in found._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")).splitlines() if "PartitionFilters" in line]
    assert len(scan) == 1 and "iso_year" in scan[0] and "iso_week" in scan[0]


def test_each_snapshot_delivery_is_kept(spark, data_dir, scratch):
    """Two deliveries from folders of their own, one after the other, then the first again."""
    source, stored, folders = f"{data_dir}/sf0.001", scratch("upserts"), []
    snapshots = spark.read.parquet(f"{source}/snapshots.parquet")
    middle = snapshots.approxQuantile("seq", [0.5], 0)[0]
    for part in (snapshots.where(snapshots.seq <= middle), snapshots.where(snapshots.seq > middle)):
        folders.append(scratch("delivery"))
        part.write.parquet(f"{folders[-1]}/snapshots.parquet")
        for name in ("places", "readings"):
            spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{folders[-1]}/{name}.parquet")
    for folder in [*folders, folders[0]]:
        found = jobs.store_upserted_readings(spark, folder, stored)
    wanted = jobs.upsert_readings(spark, source)
    assert sorted(map(str, found.collect())) == sorted(map(str, wanted.select(*found.columns).collect()))
