"""The combined history against its three sources."""

from headcount.operators import merge
from headcount.plans import jobs

VALUES = ["occupancy", "capacity", "entries", "exits"]


def _by_key(df):
    rows = df.select("site_id", "place", "ts", *VALUES).collect()
    found = {r[:3]: (None if r[3] is None else max(r[3], 0), *r[4:]) for r in rows}
    assert len(found) == len(rows)
    return found


def test_history_holds_every_source_once(spark, data_dir, scratch):
    tables_dir, path = f"{data_dir}/sf0.001", scratch("history")
    expected = _by_key(jobs.load_weekly_logs(spark, tables_dir)) | _by_key(jobs.upsert_readings(spark, tables_dir))
    for _ in range(2):  # a rerun changes nothing
        assert _by_key(jobs.build_history(spark, tables_dir, path)) == expected
    quarantine = spark.read.parquet(f"{path}/quarantine")
    assert quarantine.where("source = 'log_lines'").count() == jobs.validate_log_lines(spark, tables_dir).count()
    assert quarantine.where("reason is null").isEmpty() and not quarantine.where("source = 'snapshots'").isEmpty()


def test_stored_readings_win_ties_and_snapshots_win_by_seq(spark):
    schema = "site_id bigint, place string, ts timestamp_ntz, occupancy int, capacity int, entries int, exits int, seq bigint"
    table = lambda *rows: spark.sql("select " + ", ".join(f"cast(null as {c.split()[1]}) {c.split()[0]}" for c in schema.split(", "))).where(
        "false").unionByName(spark.createDataFrame(rows, "site_id bigint, place string, t string, occupancy int, seq bigint").selectExpr(
            "site_id", "place", "cast(t as timestamp_ntz) ts", "occupancy", "seq"), allowMissingColumns=True)
    at = "2024-01-01 08:00:00"
    found = merge.combined_history(
        table((1, "a", at, 1, 99), (1, "b", at, 2, 99), (2, "c", at, 3, 99)),
        table((1, "a", at, None, 5), (1, "b", at, 20, 5)),
        table((1, "a", at, 7, 5), (1, "b", at, -4, 6)))
    assert {(r.place, r.occupancy, r.source, r.iso_week) for r in found.collect()} == {
        ("a", None, "readings", 1), ("b", 0, "snapshots", 1), ("c", 3, "log_lines", 1)}


def test_sources_are_dealt_by_key_before_they_are_merged(spark, data_dir):
    readings = jobs.tables.readings(spark, f"{data_dir}/sf0.001")
    plan = merge.combined_history(readings, readings, readings)._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan[plan.index("Exchange hashpartitioning"):] and "REPARTITION_BY_NUM" in plan, plan
