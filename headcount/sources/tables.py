"""Reading the stored tables.

Tables are Parquet, one folder or file per table under a tables folder given by the caller.
Each reader selects only the columns its job needs so the scan prunes the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

READINGS_COLUMNS = [
    "seq", "site_id", "place", "ts", "occupancy", "capacity", "entries", "exits", "received_at",
]
LOG_LINE_COLUMNS = ["line_id", "site_id", "file_name", "line_no", "day", "time", "payload"]
SNAPSHOT_COLUMNS = ["seq", "site_id", "ts", "fetched_at", "body"]
PLACE_COLUMNS = ["place_id", "site_id", "place", "api_id", "capacity", "active_from"]
OPENING_HOURS_COLUMNS = ["site_id", "weekday", "open_slot", "close_slot"]
SITE_COLUMNS = ["site_id", "name", "city", "timezone", "file_prefix"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "readings", READINGS_COLUMNS)


def log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "log_lines", LOG_LINE_COLUMNS)


def snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "snapshots", SNAPSHOT_COLUMNS)


def places(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "places", PLACE_COLUMNS)


def opening_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opening hours, one row per (site_id, weekday); repeated rows are copies and collapse."""
    return read_table(spark, tables_dir, "opening_hours", OPENING_HOURS_COLUMNS).dropDuplicates(
        ["site_id", "weekday"])


def sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sites", SITE_COLUMNS)
