"""Streaming ingestion of API snapshots and weekly log lines.

Each micro-batch is stored as a batch of its own (see ``headcount.operators.merge``), so a batch that is
replayed after a crash replaces itself and nothing else is rewritten.  A long stream compacts its batches now and then.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headcount.functions.stats import mean0
from headcount.operators.clean import clamp_negatives, latest_per_key
from headcount.operators.merge import KEY, BatchWriter, append_batch, stored_batches
from headcount.sources import logs
from headcount.sources.snapshots import complete_readings, distinct_snapshots

READING_COLUMNS = ["site_id", "place", "ts", "occupancy", "capacity", "entries", "exits", "seq"]


@dataclass
class SnapshotIngest:
    """foreachBatch handler: the readings of complete snapshots are stored in ``readings_path``.

    With ``daily_path`` it also stores anew the daily peak and rounded mean of every touched day.  After
    every ``compact_every`` batches they are compacted; the replaced ones stay until the next
    compaction, so that queries which began before it can end.
    """

    spark: SparkSession
    places: DataFrame
    readings_path: str
    quarantine_path: str
    daily_path: str | None = None
    compact_every: int | None = None
    writer: BatchWriter = field(init=False)

    def __post_init__(self) -> None:
        self.writer = BatchWriter(self.spark, self.readings_path, "date")

    def rows(self, batch: DataFrame) -> DataFrame:
        rows = clamp_negatives(complete_readings(batch, self.places)).select(*READING_COLUMNS)
        return latest_per_key(rows, KEY).withColumn("date", F.to_date("ts"))

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        # All batches before this one are committed, so none that is compacted here can be replayed.
        if self.compact_every and len(self.writer.delivered) >= self.compact_every:
            self.writer.remove_replaced()
            self.writer.compact()
        bad = distinct_snapshots(batch).where(~F.col("valid")).select("seq", "site_id", "ts", "fetched_at", "body")
        append_batch(bad, self.quarantine_path, epoch_id)
        self.writer.append(self.rows(batch), epoch_id)
        if self.daily_path is not None:
            stored = stored_batches(self.spark, self.readings_path)
            if stored is not None:  # else no complete snapshot came yet
                stored = stored.where(F.col("batch") <= epoch_id)
                days = stored.where(F.col("batch") == epoch_id).select("site_id", "date").distinct()
                touched = stored.drop("batch").join(days, ["site_id", "date"], "left_semi")
                append_batch(daily_from_readings(latest_per_key(touched, KEY)), self.daily_path, epoch_id)


def daily_from_readings(readings: DataFrame) -> DataFrame:
    """Daily slots, peak and rounded mean of non-null occupancy; a day without any has 0 slots."""
    return readings.groupBy("site_id", "place", "date").agg(
        F.count("occupancy").alias("slots"), F.max("occupancy").alias("daily_max"), mean0("occupancy").alias("daily_mean"))


def stored_daily(spark: SparkSession, path: str) -> DataFrame:
    """The newest daily figures of each place and date."""
    latest = latest_per_key(stored_batches(spark, path), ["site_id", "place", "date"], "batch")
    return latest.where("slots > 0").drop("batch")


@dataclass
class LogIngest:
    """foreachBatch handler: loadable log lines are stored decoded, with all places of a line together,
    since a later correcting line replaces the earlier one whole."""

    readings_path: str
    quarantine_path: str

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        append_batch(logs.validate_log_lines(batch), self.quarantine_path, epoch_id)
        append_batch(logs.decoded_lines(logs.winning_lines(logs.parse_lines(batch))), self.readings_path, epoch_id)
