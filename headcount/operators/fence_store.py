"""Outlier fences of a growing history, kept current without reading it again.

Quartiles need only how often each value occurs in a slot.  These counts add up over deliveries: a reading that
becomes current adds one to its value, and one that is replaced takes one away.  A delivery therefore
recomputes only the slots that it touches.  Under ``path`` stand ``readings``, ``counts`` and ``fences``,
each a table of batches (see ``headcount.operators.merge``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headcount import config
from headcount.functions.calendar import with_calendar
from headcount.operators.clean import clamp_negatives, fence_bounds, latest_per_key
from headcount.operators.merge import KEY, append_batch, stored_batches

SLOT = ["site_id", "place", "weekday", "slot"]


def count_changes(rows: DataFrame, before: DataFrame | None) -> DataFrame:
    """By how much ``rows`` change the count ``n`` of each value of a slot, given the readings stored ``before``.

    A row that is older than what is stored of its place and time changes nothing; null values are not counted.
    """
    both = rows.select(*KEY, "occupancy", "seq", F.lit(None).cast("bigint").alias("_before"))
    if before is not None:
        days = rows.select("site_id", "date").distinct()
        both = both.unionByName(before.join(days, ["site_id", "date"], "left_semi").select(
            *KEY, "occupancy", "seq", F.col("seq").alias("_before")))
    values = both.groupBy(*KEY).agg(F.max_by("occupancy", "seq").alias("new"), F.max_by("occupancy", "_before").alias("old"))
    changes = values.unpivot(KEY, ["new", "old"], "change", "occupancy").where(F.col("occupancy").isNotNull())
    n = F.sum(F.when(F.col("change") == "new", 1).otherwise(-1))
    return with_calendar(clamp_negatives(changes)).groupBy(*SLOT, "occupancy").agg(n.alias("n")).where("n <> 0")


def fences_of_counts(counts: DataFrame, fence: str = config.FENCE_PROJECT) -> DataFrame:
    """Quartiles and outlier bounds of each slot from its value counts; a slot without values has n 0."""
    values = counts.groupBy(*SLOT, "occupancy").agg(F.sum("n").alias("n"))
    quartiles = values.groupBy(*SLOT).agg(F.sum("n").alias("n"), F.percentile("occupancy", [0.25, 0.75], F.col("n")).alias("_q"))
    return fence_bounds(quartiles, fence)


def add_readings(spark: SparkSession, rows: DataFrame, path: str, batch: int, fence: str = config.FENCE_PROJECT) -> None:
    """Stores a delivery of readings and the fences of every slot that it touches.

    Deliveries come in the order of their numbers.  One that stopped half way is added again under its own
    number, before any later one.
    """
    earlier = F.col("batch") < batch
    new = latest_per_key(rows.select(*KEY, "occupancy", "seq"), KEY).withColumn("date", F.to_date("ts"))
    append_batch(new, f"{path}/readings", batch, "date")
    readings = stored_batches(spark, f"{path}/readings")
    if readings is None:  # nothing but empty deliveries so far
        return
    append_batch(count_changes(readings.where(F.col("batch") == batch), readings.where(earlier)), f"{path}/counts", batch)
    counts = stored_batches(spark, f"{path}/counts").where(F.col("batch") <= batch)
    touched = counts.where(F.col("batch") == batch).select(*SLOT).distinct()
    append_batch(fences_of_counts(counts.join(touched, SLOT, "left_semi"), fence), f"{path}/fences", batch)


def stored_fences(spark: SparkSession, path: str) -> DataFrame:
    """The newest fences of every slot that has values."""
    return latest_per_key(stored_batches(spark, f"{path}/fences"), SLOT, "batch").where("n > 0").drop("batch")
