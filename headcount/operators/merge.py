"""Merging histories, and stored tables that grow by batches.

A stored table is a folder of batches, ``batch=<number>``.  Writing a batch touches nothing that is
stored, so it costs what the batch holds, and a crash loses no row: the batch is written again under
its own number.  A row may thus be stored in several versions; readers take the latest one of each key.
So a compacted copy of some batches changes no reader's result, whether those batches are still there or not:
``BatchWriter`` first stores the copy and only then removes what it replaces.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headcount.functions.calendar import iso_week, iso_year, with_calendar
from headcount.operators.clean import clamp_negatives, latest_per_key
from headcount.session import dealt_by
from headcount.sources.logs import (LINE_KEY, decoded_lines, file_keys, latest_lines, parse_lines, readings_of_lines,
                                    validate_log_lines, winning_lines)
from headcount.sources.snapshots import distinct_snapshots

WEEK = ["iso_year", "iso_week"]
KEY = ["site_id", "place", "ts"]


def upsert_readings(stored: DataFrame, new_rows: DataFrame) -> DataFrame:
    """For every key in either input, the row with the highest seq; values unchanged."""
    cols = ["site_id", "place", "ts", "occupancy", "capacity", "entries", "exits", "seq", "received_at"]
    both = stored.select(*cols).unionByName(new_rows.select(*cols))
    return latest_per_key(dealt_by(both, *KEY), KEY).select(*cols)


def combined_history(log_readings: DataFrame, readings: DataFrame, snapshot_readings: DataFrame) -> DataFrame:
    """One clean row per (site_id, place, ts) of three sources, named in ``source``.

    Stored readings and snapshots go before log lines; between those two the highest seq wins, and
    the stored reading on a tie.
    """
    cols = [*KEY, "occupancy", "capacity", "entries", "exits", "seq"]
    ranked = [
        df.select(*cols, F.lit(name).alias("source"), F.lit(first).alias("_first"), F.lit(second).alias("_second"))
        for df, name, first, second in (
            (log_readings, "log_lines", 0, 0), (readings, "readings", 1, 1), (snapshot_readings, "snapshots", 1, 0))]
    values = ["occupancy", "capacity", "entries", "exits", "source"]
    latest = (dealt_by(ranked[0].unionByName(ranked[1]).unionByName(ranked[2]), *KEY).groupBy(*KEY)
              .agg(F.max_by(F.struct(*values), F.struct("_first", "seq", "_second")).alias("_r"))
              .select(*KEY, *(f"_r.{c}" for c in values)))
    return with_calendar(clamp_negatives(latest)).select(
        *KEY, *values, "date", *WEEK, "weekday", "slot", "period")


def unreadable_input(lines: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Log lines and snapshots that cannot be read, with the reason."""
    bad_lines = validate_log_lines(lines).select(
        F.lit("log_lines").alias("source"), "site_id", "file_name", "line_no", F.lit(None).cast("bigint").alias("seq"), "reason")
    bad_bodies = distinct_snapshots(snapshots).where(~F.col("valid")).select(
        F.lit("snapshots").alias("source"), "site_id", "seq",
        F.when(F.col("body").isNull(), "null_body").otherwise("bad_body").alias("reason"))
    return bad_lines.unionByName(bad_bodies, allowMissingColumns=True)


def with_week(df: DataFrame, ts: str = "ts") -> DataFrame:
    d = F.to_date(F.col(ts))
    return df.withColumn("iso_year", iso_year(d)).withColumn("iso_week", iso_week(d))


def append_batch(rows: DataFrame, path: str, batch: int, partition_by: str | None = None) -> None:
    """Stores ``rows`` as the given batch of the table at ``path``; a repeated batch replaces itself."""
    if partition_by:
        rows = rows.hint("rebalance", partition_by)
    writer = rows.write.mode("overwrite")
    (writer.partitionBy(partition_by) if partition_by else writer).parquet(f"{path}/batch={batch}")


def stored_batches(spark: SparkSession, path: str) -> DataFrame | None:
    """All rows of the table at ``path`` with the number of their batch; None if nothing is stored."""
    try:
        return spark.read.option("basePath", path).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def batch_numbers(spark: SparkSession, path: str) -> list[int]:
    """The numbers of the batches stored at ``path``, from the names of their folders."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []
    return sorted(int(n.removeprefix("batch=")) for n in names if n.startswith("batch="))


@dataclass
class BatchWriter:
    """Stores the readings that one run delivers to the table at ``path``, and compacts them.

    Deliveries have numbers from 0; compacted batches count down from -1, so neither ever meets the other, and
    a delivery that is replayed after its compaction only adds copies.  A writer removes only batches that
    it stored itself.  What earlier runs left stays: ``compact`` merges none of it.
    """

    spark: SparkSession
    path: str
    partition_by: str | None = None
    delivered: set[int] = field(default_factory=set)
    replaced: set[int] = field(default_factory=set)

    def append(self, rows: DataFrame, batch: int) -> None:
        append_batch(rows, self.path, batch, self.partition_by)
        self.delivered.add(batch)
        self.replaced.discard(batch)

    def compact(self) -> int | None:
        """Stores the latest rows of this run's deliveries as one new batch and returns its number.

        The deliveries stay until ``remove_replaced``, since a query may still be reading them.  With fewer
        than two there is nothing to do.
        """
        if len(self.delivered) < 2:
            return None
        small = stored_batches(self.spark, self.path)
        if small is None:  # no delivery held a row
            return None
        rows = latest_per_key(small.where(F.col("batch").isin(sorted(self.delivered))).drop("batch"), KEY)
        number = min(0, *batch_numbers(self.spark, self.path)) - 1
        append_batch(rows, self.path, number, self.partition_by)
        self.replaced |= self.delivered
        self.delivered = set()
        return number

    def remove_replaced(self) -> None:
        """Removes the deliveries whose rows stand in a compacted batch; call it once no query reads them."""
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        for batch in sorted(self.replaced):
            folder = hadoop.Path(f"{self.path}/batch={batch}")
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
            self.replaced.discard(batch)


def stored_readings(spark: SparkSession, path: str) -> DataFrame:
    """The latest stored reading of each place and slot: the one with the highest seq."""
    return latest_per_key(stored_batches(spark, path).drop("batch"), KEY)


def stored_log_readings(spark: SparkSession, path: str) -> DataFrame:
    """Readings of the log lines stored at ``path``; a correcting line replaces the earlier one whole."""
    return readings_of_lines(latest_lines(stored_batches(spark, path), "entries"))


def refresh_from_logs(spark: SparkSession, lines: DataFrame, path: str) -> int:
    """Adds landed log lines that are not stored yet to the table at ``path``; returns their number.

    Per site, only files of the newest stored file week onward, and files that are not stored at all,
    are looked at.  So a repeated refresh adds nothing, and ``stored_log_readings`` equals a full load of
    every line seen.
    """
    parsed = parse_lines(lines)
    stored = stored_batches(spark, path)
    if stored is None:
        new, batch = decoded_lines(winning_lines(parsed)), 0
    else:
        _, year, week = file_keys("file_name")
        file = ["site_id", "file_name"]
        known = stored.select(*file).distinct().withColumn("known", F.lit(True))
        newest = known.groupBy("site_id").agg(F.max(F.struct(year, week)).alias("newest"))
        seen = lines.select(*file).distinct().join(known, file, "left").join(newest, "site_id", "left")
        reload = seen.where(F.col("known").isNull() | (F.struct(year, week) >= F.col("newest"))).select(*file)
        line = [*LINE_KEY, "line_no", "line_id"]
        new = decoded_lines(winning_lines(parsed.join(reload, file, "left_semi"))).join(
            stored.join(reload, file, "left_semi").select(*line), line, "left_anti")
        batch = stored.agg(F.max("batch")).first()[0] + 1
    new = new.persist()
    try:
        n = new.count()
        if n:
            append_batch(new, path, batch)
        return n
    finally:
        new.unpersist()
