"""Matrices and wide rows for charts, as maps so that places and slots stay data, not schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headcount.functions.calendar import month_label, weekday_label


def _matrix(df: DataFrame, row: str, col: str, value: str) -> DataFrame:
    """Per place and ``row``: a map from every ``col`` value of the place to ``value``, 0 where
    the row lacks it."""
    keys = ["site_id", "place"]
    rows = df.groupBy(*keys, row).agg(
        F.map_from_entries(F.collect_list(F.struct(col, value))).alias("_m"))
    # The place's columns: union of the keys of its rows' maps (a handful of rows per place),
    # taken with a window so the input is aggregated once.
    all_keys = F.collect_list(F.map_keys("_m")).over(Window.partitionBy(*keys))
    joined = rows.withColumn("_cols", F.sort_array(F.array_distinct(F.flatten(all_keys))))
    cells = F.map_from_arrays(
        F.col("_cols"),
        F.transform("_cols", lambda k: F.coalesce(F.col("_m")[k], F.lit(0)).cast("bigint")),
    )
    return joined.select(*keys, row, cells.alias("cells"))


def weekday_hour_matrix(hourly: DataFrame) -> DataFrame:
    """Weekday by slot matrix of the hourly profile, gaps as 0."""
    m = _matrix(hourly, "weekday", "slot", "mean_occupancy")
    return m.select("site_id", "place", "weekday", weekday_label("weekday").alias("weekday_name"),
                    "cells")


def month_day_matrix(calendar: DataFrame) -> DataFrame:
    """Month by day-of-month matrices of the calendar page, one per measure, gaps as 0."""
    long = calendar.select(
        "site_id", "place", "month", "day",
        F.inline(F.array(
            F.struct(F.lit("mean").alias("measure"), F.col("day_mean").alias("v")),
            F.struct(F.lit("difference").alias("measure"), F.col("difference").alias("v")),
        )),
    ).withColumn("row", F.struct("month", "measure"))
    m = _matrix(long, "row", "day", "v")
    return m.select("site_id", "place", F.col("row.month").alias("month"),
                    month_label(F.col("row.month")).alias("month_name"),
                    F.col("row.measure").alias("measure"), "cells")


def readings_wide(clean: DataFrame) -> DataFrame:
    """One row per site and slot with a map from each reporting place to its occupancy."""
    return clean.groupBy("site_id", "ts").agg(
        F.map_from_entries(F.collect_list(F.struct("place", "occupancy"))).alias("occupancy_by_place"))
