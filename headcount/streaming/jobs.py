"""Streaming jobs over the stored tables: ``job(spark, tables_dir, **parameters) -> DataFrame``.

Each job reads its source table as a file stream, runs until everything available has been
processed (``availableNow``) and returns the stored result.  ``output_dir`` defaults to a fresh
folder below ``spark.checkpoint.dir``; passing the same folder again resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headcount.operators.merge import stored_log_readings, stored_readings
from headcount.session import checkpoint_root, scratch_path
from headcount.sources import tables
from headcount.streaming.ingest import READING_COLUMNS, LogIngest, SnapshotIngest, stored_daily
from headcount.streaming.live import LiveComparison


# Files per micro-batch: bounds a batch (and the partitions it rewrites) when a backlog is
# processed; ``availableNow`` still runs until everything present has been consumed.
DEFAULT_MAX_FILES = 1000


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p).isFile()


def _stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """A file stream over a Parquet table folder; a single-file table is streamed from its
    folder with a file-name filter."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files or DEFAULT_MAX_FILES)
    if _is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _run(stream: DataFrame, handler, checkpoint: str, mode: str = "append") -> None:
    q = (stream.writeStream.outputMode(mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def run_snapshot_ingest(spark: SparkSession, source: str, places: DataFrame, output_dir: str,
                        daily: bool = False, max_files: int | None = None,
                        compact_every: int | None = None) -> SnapshotIngest:
    """Ingests the snapshot files under ``source`` into ``output_dir``/readings (and /daily).

    Returns the handler, whose ``writer`` can compact what this run has stored."""
    checkpoint_root(spark)
    handler = SnapshotIngest(spark, places, f"{output_dir}/readings", f"{output_dir}/quarantine",
                             f"{output_dir}/daily" if daily else None, compact_every)
    _run(_stream(spark, source, max_files), handler, f"{output_dir}/_checkpoint")
    return handler


def run_log_ingest(spark: SparkSession, source: str, output_dir: str,
                   max_files: int | None = None) -> None:
    """Ingests the log-line files under ``source`` into ``output_dir``/readings."""
    checkpoint_root(spark)
    handler = LogIngest(f"{output_dir}/readings", f"{output_dir}/quarantine")
    _run(_stream(spark, source, max_files), handler, f"{output_dir}/_checkpoint")


def stream_ingest(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Arriving snapshots merged into a readings table, last write per place and slot."""
    out = output_dir or scratch_path(spark, "stream_ingest")
    run_snapshot_ingest(spark, tables.table_path(tables_dir, "snapshots"),
                        tables.places(spark, tables_dir), out)
    return stored_readings(spark, f"{out}/readings").select(*READING_COLUMNS)


def compact_readings(spark: SparkSession, source: str, places: DataFrame, output_dir: str) -> DataFrame:
    """Ingests the snapshot files under ``source`` one by one, then merges the stored deliveries into one batch.

    Readers of ``output_dir``/readings find the same rows before, during and after it."""
    writer = run_snapshot_ingest(spark, source, places, output_dir, max_files=1).writer
    writer.compact()
    writer.remove_replaced()
    return stored_readings(spark, writer.path).select(*READING_COLUMNS)


def stream_daily_max_mean(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Daily peak and rounded mean per place, kept current as snapshots arrive."""
    out = output_dir or scratch_path(spark, "stream_daily")
    run_snapshot_ingest(spark, tables.table_path(tables_dir, "snapshots"),
                        tables.places(spark, tables_dir), out, daily=True)
    return stored_daily(spark, f"{out}/daily").select(
        "site_id", "place", "date", "slots", "daily_max", "daily_mean")


def stream_log_ingest(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Log lines loaded continuously; the readings table equals a batch load of all lines seen."""
    out = output_dir or scratch_path(spark, "stream_logs")
    run_log_ingest(spark, tables.table_path(tables_dir, "log_lines"), out)
    return stored_log_readings(spark, f"{out}/readings")


def run_live_comparison(spark: SparkSession, source: str, handler: LiveComparison, checkpoint: str,
                        max_files: int | None = None) -> None:
    """Brings the handler's curve up to date with the snapshot files under ``source``."""
    checkpoint_root(spark)
    _run(handler.curve(_stream(spark, source, max_files)), handler, checkpoint, "complete")


def stream_live_comparison(spark: SparkSession, tables_dir: str, as_of=None, weekday: int | None = None,
                           weeks: int = 4, output_dir: str | None = None) -> DataFrame:
    """Today's curve from arriving snapshots against the baseline from the readings history.

    Defaults for as_of and weekday are those of the batch comparison.
    """
    from headcount.plans.jobs import clean_rows, live_parameters

    at, wd = live_parameters(spark, tables_dir, as_of, weekday, weeks)
    out = output_dir or scratch_path(spark, "stream_live")
    handler = LiveComparison(spark, tables.places(spark, tables_dir), lambda: clean_rows(spark, tables_dir),
                             at, wd, weeks, f"{out}/day", f"{out}/comparison", f"{out}/baseline")
    run_live_comparison(spark, tables.table_path(tables_dir, "snapshots"), handler, f"{out}/_checkpoint")
    # Also after a resumed run without new snapshots, the history may have changed.
    return handler.output()
