"""The live page on a stream: today's curve kept current from snapshots against the baseline.

The curve is a streaming aggregation with one row for each place and slot of the day, so its state keeps its
size however many batches arrive, and late snapshots of the compared day still count.  The baseline
is computed from the readings history at every batch, so changes to the history show in the next output.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headcount.operators.clean import clamp_negatives
from headcount.operators.compare import align_series, lookback_baseline, lookback_bounds
from headcount.operators.merge import stored_batches
from headcount.sources.snapshots import decoded_snapshots, gated_snapshots, place_entries


def compared_day(as_of: dt.datetime, weekday: int) -> tuple[dt.datetime, dt.datetime]:
    """[start, end] of the compared day: weekday ``weekday`` of as_of's week, up to as_of."""
    _, monday = lookback_bounds(as_of, 1)
    start = monday + dt.timedelta(days=weekday)
    return start, min(as_of, start + dt.timedelta(days=1) - dt.timedelta(microseconds=1))


@dataclass
class LiveComparison:
    """foreachBatch handler that stores the day's curve and rewrites the comparison.

    ``history`` reads the history anew, so that rows added while the stream runs are seen.  Each batch
    brings the whole ``curve`` and replaces the one before the last, so a batch that stops half way leaves the
    last one whole.  With one checkpoint the compared day may move on, but not back.
    """

    spark: SparkSession
    places: DataFrame
    history: Callable[[], DataFrame]
    as_of: dt.datetime
    weekday: int
    weeks: int
    day_path: str
    output_path: str
    baseline_path: str | None = None
    _baseline_files: tuple | None = field(default=None, repr=False)

    def compared(self) -> Column:
        start, end = compared_day(self.as_of, self.weekday)
        return F.col("ts").between(F.lit(start), F.lit(end))

    def curve(self, snapshots: DataFrame) -> DataFrame:
        """The latest occupancy of each place and slot from complete snapshots; ``snapshots`` may be a stream.

        Replayed snapshots need no removal here: a copy never replaces anything by something else.
        """
        gated = gated_snapshots(decoded_snapshots(snapshots.where(self.compared())), self.places)
        rows = clamp_negatives(place_entries(gated.where(F.col("complete")), self.places))
        latest = F.struct("ts", "seq", -F.col("pos"))
        return rows.groupBy("site_id", "place", (F.hour("ts") * 60 + F.minute("ts")).alias("slot")).agg(
            F.max("ts").alias("ts"), F.max_by("occupancy", latest).alias("occupancy"))

    def __call__(self, curve: DataFrame, epoch_id: int) -> None:
        curve.withColumn("epoch", F.lit(epoch_id)).write.mode("overwrite").parquet(f"{self.day_path}/batch={epoch_id % 2}")
        self.output().write.mode("overwrite").parquet(self.output_path)

    def day(self) -> DataFrame:
        """The compared day's curve after the newest batch."""
        stored = stored_batches(self.spark, self.day_path)
        if stored is None:
            return self.spark.createDataFrame([], "site_id bigint, place string, slot int, occupancy int")
        newest = stored.agg(F.max("epoch")).first()[0]
        return stored.where((F.col("epoch") == newest) & self.compared())

    def baseline(self) -> DataFrame:
        """The look-back baseline, recomputed only when the files behind the history change
        (Parquet files are immutable, so the file list identifies the table's content)."""
        history = self.history()
        base = lookback_baseline(history, self.as_of, self.weekday, self.weeks)
        if self.baseline_path is None:
            return base
        files = tuple(sorted(history.inputFiles()))
        if files != self._baseline_files:
            base.write.mode("overwrite").parquet(self.baseline_path)
            self._baseline_files = files
        return self.spark.read.parquet(self.baseline_path)

    def output(self) -> DataFrame:
        return align_series(self.baseline(), self.day())
