"""Data-quality reports: defects per place, place lifetimes and unconfigured names or ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headcount import config
from headcount.functions.calendar import with_calendar
from headcount.functions.payload import payload_entries
from headcount.operators.clean import clamp_negatives, fence_flags
from headcount.sources.logs import parse_lines
from headcount.sources.snapshots import distinct_snapshots

KEYS = ["site_id", "place"]


def readings_quality_report(readings: DataFrame, opening_hours: DataFrame,
                            fence: str = config.FENCE_PROJECT, rows: int = 0) -> DataFrame:
    """Per place: raw rows, exact copies, superseded rows, and over the clean rows the counts of
    negatives, NULL occupancy, out-of-hours rows, outliers and rows of closed days.

    Two aggregation levels give both the latest row and the defect counts: per (key, seq) the
    copies collapse, per key the latest seq wins and the distinct seqs are counted.  One fence
    pass over the latest rows then flags outliers and closed days.
    """
    values = ["occupancy", "capacity", "entries", "exits"]
    per_seq = readings.groupBy(*KEYS, "ts", "seq").agg(
        F.count(F.lit(1)).alias("_copies"), *[F.first(c).alias(c) for c in values])
    latest = per_seq.groupBy(*KEYS, "ts").agg(
        F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_seqs"),
        *[F.max_by(c, "seq").alias(c) for c in values], F.max("seq").alias("seq"))
    latest = latest.withColumn("_neg", F.col("occupancy") < 0)
    clean = with_calendar(clamp_negatives(latest))
    flags = fence_flags(clean, fence, keep_null=True, rows=rows)
    oh = opening_hours.select("site_id", "weekday", "open_slot", "close_slot")
    in_hours = F.col("slot").between(F.col("open_slot"), F.col("close_slot"))
    nonnull = F.col("occupancy").isNotNull()
    return (
        flags.join(oh, ["site_id", "weekday"], "left")
        .groupBy(*KEYS).agg(
            F.sum("_rows").cast("bigint").alias("raw_rows"),
            (F.sum("_rows") - F.sum("_seqs")).cast("bigint").alias("exact_duplicates"),
            (F.sum("_seqs") - F.count(F.lit(1))).cast("bigint").alias("superseded"),
            F.count(F.lit(1)).alias("clean_rows"),
            F.count(F.when(F.col("_neg"), 1)).alias("negatives"),
            F.count(F.when(~nonnull, 1)).alias("null_occupancy"),
            F.count(F.when(F.col("open_slot").isNull() | ~in_hours, 1)).alias("out_of_hours"),
            F.count(F.when(nonnull & ~F.col("inside"), 1)).alias("outliers"),
            F.count(F.when(F.col("inside") & ~F.col("live_day"), 1)).alias("dead_day_rows"),
        )
    )


def place_capacity_changes(clean: DataFrame) -> DataFrame:
    """Slots at which a place's stored capacity differs from its previous known capacity; 0 and
    NULL mean that it is unknown.

    The window runs over a place's de-duplicated rows with a known capacity, ordered by time;
    a place holds at most one row per slot of its history.
    """
    rows = clean.where(F.col("capacity") > 0).select(*KEYS, "ts", "capacity")
    prev = F.lag("capacity").over(Window.partitionBy(*KEYS).orderBy("ts"))
    return (rows.withColumn("previous_capacity", prev)
            .where(F.col("previous_capacity").isNotNull() & (F.col("previous_capacity") != F.col("capacity")))
            .select(*KEYS, "ts", "previous_capacity", "capacity"))


def place_lifetimes(clean: DataFrame, places: DataFrame) -> DataFrame:
    """First and last reading, days and rows per place, and rows before its configured start.

    Rows are reduced per place and day first (at most one row per slot), so the join to the
    configuration only sees one row per place-day.
    """
    per_day = clean.groupBy(*KEYS, "date").agg(
        F.min("ts").alias("_first"), F.max("ts").alias("_last"), F.count(F.lit(1)).alias("_rows"),
        F.collect_list("ts").alias("_ts"))
    cfg = places.select("site_id", "place", F.col("active_from").alias("_af"))
    days = per_day.join(cfg, KEYS, "left")
    af = F.col("_af")
    before = (F.when(af.isNull(), F.lit(0))
              .when(F.col("_last") < af, F.col("_rows"))
              .when(F.col("_first") >= af, F.lit(0))
              .otherwise(F.size(F.filter("_ts", lambda t: t < af))))
    return days.groupBy(*KEYS).agg(
        F.min("_first").alias("first_ts"), F.max("_last").alias("last_ts"),
        F.count(F.lit(1)).alias("days"), F.sum("_rows").cast("bigint").alias("rows"),
        F.first("_af").alias("active_from"),
        F.sum(before).cast("bigint").alias("before_active"),
    )


def unconfigured_places(readings: DataFrame, log_lines: DataFrame, snapshots: DataFrame,
                        places: DataFrame) -> DataFrame:
    """Names and API ids seen in readings, log lines or snapshots but not configured for the site.

    Each source is first reduced to one row per (site_id, name or id) with its counts, so the
    anti join against the configuration never sees individual rows.
    """
    names = places.select("site_id", F.col("place").alias("name"))
    ids = places.select("site_id", "api_id")

    def summary(df, key):
        return df.groupBy("site_id", key).agg(
            F.count(F.lit(1)).alias("rows"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))

    from_readings = (
        summary(readings.select("site_id", F.col("place").alias("name"), "ts"), "name")
        .join(names, ["site_id", "name"], "left_anti")
        .select("site_id", F.lit("readings").alias("source"), "name",
                F.lit(None).cast("int").alias("api_id"), "rows", "first_ts", "last_ts")
    )
    parsed = parse_lines(log_lines).where(F.col("reason").isNull())
    line_names = parsed.select(
        "site_id", "ts",
        F.explode(F.array_distinct(F.transform(payload_entries("payload"), lambda e: e["place"])))
        .alias("name"))
    from_logs = (
        summary(line_names, "name").join(names, ["site_id", "name"], "left_anti")
        .select("site_id", F.lit("log_lines").alias("source"), "name",
                F.lit(None).cast("int").alias("api_id"), "rows", "first_ts", "last_ts")
    )
    snaps = distinct_snapshots(snapshots).where(F.col("valid"))
    snap_ids = snaps.select(
        "site_id", "ts",
        F.explode(F.array_distinct(F.transform("_entries", lambda e: e["IdRecinto"]))).alias("api_id"),
    ).where(F.col("api_id").isNotNull())
    from_snaps = (
        summary(snap_ids, "api_id").join(ids, ["site_id", "api_id"], "left_anti")
        .select("site_id", F.lit("snapshots").alias("source"), F.lit(None).cast("string").alias("name"),
                "api_id", "rows", "first_ts", "last_ts")
    )
    return from_readings.unionByName(from_logs).unionByName(from_snaps)
