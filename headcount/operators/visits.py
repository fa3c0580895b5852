"""Visits from door counters, and periods in which an open site recorded nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headcount.functions.calendar import at_time, weekday

KEYS = ["site_id", "place"]


def visits_report(clean: DataFrame) -> DataFrame:
    """Visits and departures per place by day, week and month.

    The counters start anew each day, so a day's visits are its largest ``entries`` and its
    departures the largest ``exits``, over rows that have both.
    """
    days = (clean.where(F.col("entries").isNotNull() & F.col("exits").isNotNull())
            .groupBy(*KEYS, "date").agg(F.max("entries").cast("bigint").alias("_in"), F.max("exits").cast("bigint").alias("_out")))
    starts = F.array(*[F.struct(F.lit(name).alias("grouping"), start.alias("period_start")) for name, start in (
        ("day", F.col("date")), ("week", F.trunc("date", "week")), ("month", F.trunc("date", "month")))])
    return (days.select(*KEYS, "_in", "_out", F.inline(starts)).groupBy(*KEYS, "grouping", "period_start")
            .agg(F.count(F.lit(1)).alias("days"), F.sum("_in").alias("visits"), F.sum("_out").alias("departures"))
            .withColumn("balance", F.col("visits") - F.col("departures")))


def collection_outages(clean: DataFrame, opening_hours: DataFrame) -> DataFrame:
    """Unbroken runs of half-hour opening slots for which no place of the site has a row.

    Only slots between a site's first and last row count.  Recorded slots are put in order, and the
    opening slots between two neighbours are one outage, so only gaps are expanded.
    """
    hours = opening_hours.select("site_id", "weekday", "open_slot", "close_slot").distinct()
    by_site = Window.partitionBy("site_id")
    seen = clean.select("site_id", "ts").distinct()
    seen = seen.withColumn("edge", (F.col("ts") == F.min("ts").over(by_site)) | (F.col("ts") == F.max("ts").over(by_site)))
    minute = F.hour("ts") * 60 + F.minute("ts")
    is_slot = (minute.between(F.col("open_slot"), F.col("close_slot")) & ((minute - F.col("open_slot")) % 30 == 0)
               & (at_time(F.to_date("ts"), minute) == F.col("ts")))
    marks = (seen.withColumn("weekday", weekday("ts")).join(hours, ["site_id", "weekday"], "left")
             .where(is_slot | F.col("edge")).select("site_id", "ts", "edge"))
    after = by_site.orderBy("ts")
    gaps = marks.select("site_id", F.col("ts").alias("_from"), F.lead("ts").over(after).alias("_to"),
                        (F.col("edge") | F.lead("edge").over(after)).alias("_edge"))
    gaps = gaps.where(F.col("_to").isNotNull() & (F.col("_edge") | (F.col("_to") > F.timestamp_add("MINUTE", F.lit(30), F.col("_from")))))
    days = gaps.select("site_id", "_from", "_to", F.explode(F.sequence(F.to_date("_from"), F.to_date("_to"))).alias("date"))
    slots = (days.withColumn("weekday", weekday("date")).join(hours, ["site_id", "weekday"])
             .where("open_slot <= close_slot")
             .select("site_id", "_from", "_to", "date", F.explode(F.sequence("open_slot", "close_slot", F.lit(30))).alias("slot"))
             .withColumn("ts", at_time("date", "slot")))
    return (slots.where((F.col("ts") > F.col("_from")) & (F.col("ts") < F.col("_to"))).groupBy("site_id", "_from")
            .agg(F.min("ts").alias("first_missed"), F.max("ts").alias("last_missed"),
                 F.count(F.lit(1)).alias("missed_slots"), F.count_distinct("date").alias("days")).drop("_from"))
