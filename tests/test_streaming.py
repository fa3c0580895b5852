"""Streams: results independent of batch boundaries, restarts and replays."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from headcount.operators import clean as cl
from headcount.operators.merge import  stored_readings
from headcount.sources import snapshots as snaps, tables
from headcount.streaming import jobs as sj
from headcount.streaming.ingest import stored_daily
from headcount.testing import rows_of


def _split(df, path, key, parts):
    """Writes ``df`` as ``parts`` files in ``key`` order, like arrivals over time."""
    n = df.count()
    ordered = df.withColumn("_r", F.row_number().over(Window.orderBy(key)))
    size = max(1, -(-n // parts))
    for i in range(parts):
        chunk = ordered.where((F.col("_r") > i * size) & (F.col("_r") <= (i + 1) * size)).drop("_r")
        chunk.coalesce(1).write.mode("append").parquet(path)


def _expected_ingest(snapshots, places):
    rows = cl.clamp_negatives(snaps.complete_readings(snapshots, places)).select(
        "site_id", "place", "ts", "occupancy", "capacity", "entries", "exits", "seq")
    return cl.latest_per_key(rows, ["site_id", "place", "ts"])


def _same(a, b):
    cols = b.columns
    return rows_of(a.select(*cols).toPandas(), cols) == rows_of(b.toPandas(), cols)


def test_snapshot_stream_restart_and_replay(spark, data_dir, scratch):
    src_all = tables.snapshots(spark, f"{data_dir}/sf0.001")
    places = tables.places(spark, f"{data_dir}/sf0.001")
    first, rest = src_all.where(F.col("seq") % 2 == 0), src_all.where(F.col("seq") % 2 == 1)
    src = scratch("snap-src")
    out = scratch("snap-out")
    _split(first, src, "seq", 2)
    sj.run_snapshot_ingest(spark, src, places, out, daily=True, max_files=1)
    _split(rest, src, "seq", 3)
    sj.run_snapshot_ingest(spark, src, places, out, daily=True, max_files=1)
    # A third run finds nothing new and leaves the table as it is.
    sj.run_snapshot_ingest(spark, src, places, out, daily=True, max_files=1)
    got = stored_readings(spark, f"{out}/readings")
    expected = _expected_ingest(src_all, places)
    assert expected.count() > 0
    assert _same(got, expected)
    daily = stored_daily(spark, f"{out}/daily").select("site_id", "place", "date", "slots", "daily_max", "daily_mean")
    exp_daily = (expected.where(F.col("occupancy").isNotNull())
                 .groupBy("site_id", "place", F.to_date("ts").alias("date"))
                 .agg(F.count(F.lit(1)).alias("slots"), F.max("occupancy").alias("daily_max"),
                      F.bround(F.avg("occupancy"), 0).cast("bigint").alias("daily_mean")))
    assert _same(daily, exp_daily)


def test_replayed_batch_leaves_table_unchanged(spark, data_dir, scratch):
    from headcount.streaming.ingest import SnapshotIngest

    batch = tables.snapshots(spark, f"{data_dir}/sf0.001")
    places = tables.places(spark, f"{data_dir}/sf0.001")
    out = scratch("replay")
    h = SnapshotIngest(spark, places, f"{out}/readings", f"{out}/quarantine")
    h(batch, 0)
    once = stored_readings(spark, f"{out}/readings").checkpoint()
    h(batch, 0)
    assert _same(stored_readings(spark, f"{out}/readings"), once)
    assert spark.read.parquet(f"{out}/readings").count() == once.count()


def test_live_comparison_stream_matches_batch(spark, data_dir):
    from headcount.plans import jobs

    tables_dir = f"{data_dir}/sf0.01"
    streamed = sj.stream_live_comparison(spark, tables_dir)
    batch = jobs.now_comparison(spark, tables_dir)
    assert streamed.count() == batch.count()
    assert _same(streamed.where(F.col("series") == "baseline"), batch.where(F.col("series") == "baseline"))


def test_live_state_keeps_its_size_and_late_snapshots_count(spark, scratch):
    import datetime as dt

    from headcount.streaming.live import LiveComparison

    # Made up for the test: one site with two places, whose history is empty.
    monday = dt.datetime(2024, 1, 8)
    places = spark.createDataFrame(
        [(1, 5, "Gym", 1, 10, dt.datetime(2023, 1, 1)), (2, 5, "Pool", 2, 10, dt.datetime(2023, 1, 1))],
        "place_id bigint, site_id bigint, place string, api_id int, capacity int, active_from timestamp_ntz")
    source, out = scratch("live-source"), scratch("live")

    def arrive(seq, hour, gym, pool=1, day=monday):
        ts = day + dt.timedelta(hours=hour)
        body = f'[{{"IdRecinto": 1, "Ocupacion": {gym}}}, {{"IdRecinto": 1, "Ocupacion": 99}}, {{"IdRecinto": 2, "Ocupacion": {pool}}}]'
        spark.createDataFrame([(seq, 5, ts, ts, body)] * 2, "seq bigint, site_id bigint, ts timestamp_ntz, "
                              "fetched_at timestamp_ntz, body string").coalesce(1).write.mode("append").parquet(source)

    def curve(as_of):
        handler = LiveComparison(spark, places, lambda: history, as_of, as_of.weekday(), 1, f"{out}/day", f"{out}/page")
        sj.run_live_comparison(spark, source, handler, f"{out}/_checkpoint", max_files=1)
        return {(r.place, r.slot): r.occupancy for r in handler.day().collect()}

    history = cl.clean_readings(spark.createDataFrame([], "site_id bigint, place string, ts timestamp_ntz, occupancy int, "
                                                      "capacity int, entries int, exits int, seq bigint"))
    evening = monday + dt.timedelta(hours=20)
    for seq in range(1, 7):  # the same two slots over and over
        arrive(seq, 9 + seq % 2, seq)
    assert curve(evening) == {("Gym", 540): 6, ("Pool", 540): 1, ("Gym", 600): 5, ("Pool", 600): 1}
    arrive(9, 9, -3)  # late, but newer than what is known of its slot
    arrive(3, 10, 44)  # older than what is known
    arrive(10, 9, 70, day=monday - dt.timedelta(days=1))  # another day
    assert curve(evening) == {("Gym", 540): 0, ("Pool", 540): 1, ("Gym", 600): 5, ("Pool", 600): 1}
    stored = spark.read.parquet(f"{out}/day")
    assert stored.select("batch").distinct().count() == 2 and stored.count() == 8
    arrive(11, 9, 8, day=monday + dt.timedelta(days=1))  # the next day takes over the state of this one
    assert curve(evening + dt.timedelta(days=1)) == {("Gym", 540): 8, ("Pool", 540): 1}
    stored = spark.read.parquet(f"{out}/day")
    assert stored.groupBy("batch").count().agg(F.max("count")).first()[0] == 4


def test_compaction_changes_no_reader(spark, data_dir, scratch):
    from headcount.operators.merge import batch_numbers

    snapshots, places = (read(spark, f"{data_dir}/sf0.001") for read in (tables.snapshots, tables.places))
    source, out = scratch("arrivals"), scratch("compacted")
    _split(snapshots.where("seq % 5 != 0"), source, "seq", 4)
    writer = sj.run_snapshot_ingest(spark, source, places, out, max_files=1).writer
    before = stored_readings(spark, writer.path).checkpoint()
    assert batch_numbers(spark, writer.path) == [0, 1, 2, 3]
    assert writer.compact() == -1
    assert _same(stored_readings(spark, writer.path), before)  # both stand: as after a stop at this point
    writer.remove_replaced()
    assert batch_numbers(spark, writer.path) == [-1]
    assert _same(stored_readings(spark, writer.path), before)
    assert writer.compact() is None and batch_numbers(spark, writer.path) == [-1]
    # A replayed delivery changes nothing, and later ones go on replacing values by seq.
    writer.append(sj.SnapshotIngest(spark, places, writer.path, f"{out}/quarantine").rows(snapshots.where("seq % 5 != 0")), 2)
    assert _same(stored_readings(spark, writer.path), before)
    _split(snapshots.where("seq % 5 = 0"), source, "seq", 3)
    sj.run_snapshot_ingest(spark, source, places, out, max_files=1, compact_every=2)
    assert _same(stored_readings(spark, writer.path), _expected_ingest(snapshots, places))
    assert min(batch_numbers(spark, writer.path)) == -2
