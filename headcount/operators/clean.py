"""Cleaning: latest value per slot, clamping, calendar fields, outlier fences and closed days.

Scale notes.  ``dedup_keep_last`` is a hash aggregation with ``max_by``.  Few readings are superseded,
so rows are dealt by key first: aggregating before the shuffle would hold nearly every row of an
input split in memory.  All copies of a key meet in one task, which keeps only the latest of those
it has read.  The fence and closed-day steps run as two window passes over one hash partitioning on
``(site_id, place)``: a slot group and a day group both lie inside one such partition, so the second
window needs no further exchange.  Callers that know the number of stored readings pass it as ``rows``:
a longer history is then dealt over more tasks.  After the de-duplication a place holds at most one row per slot
of the history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headcount import config
from headcount.functions.calendar import CALENDAR_COLUMNS, with_calendar
from headcount.session import dealt_by

VALUE_COLUMNS = ["occupancy", "capacity", "entries", "exits"]
CLEAN_COLUMNS = [
    "site_id", "place", "ts", *VALUE_COLUMNS, "seq", *CALENDAR_COLUMNS,
]


def latest_per_key(df: DataFrame, keys: list[str], order: str | Column = "seq") -> DataFrame:
    """One row per ``keys``: the row with the largest ``order``; rows tied on it are copies.

    One ``max_by`` per column rather than one over a struct of all columns: columns a later
    step does not use are pruned down to the scan, and fixed-width buffers keep the
    aggregation hash-based.
    """
    rest = [c for c in df.columns if c not in keys]
    order_col = F.col(order) if isinstance(order, str) else order
    aggs = [(F.max(order_col) if isinstance(order, str) and c == order else F.max_by(F.col(c), order_col)).alias(c)
            for c in rest]
    return df.groupBy(*keys).agg(*aggs).select(*keys, *rest)


def dedup_keep_last(readings: DataFrame, order: str | Column = "seq", rows: int = 0) -> DataFrame:
    """Latest stored row (highest seq) per (site_id, place, ts), all columns unchanged."""
    keys = ["site_id", "place", "ts"]
    out = latest_per_key(dealt_by(readings, *keys, rows=rows), keys, order)
    return out.select(*readings.columns)


def clamp_negatives(df: DataFrame, col: str = "occupancy") -> DataFrame:
    """Negative counts become 0; NULL stays NULL."""
    return df.withColumn(col, F.when(F.col(col) < 0, F.lit(0)).otherwise(F.col(col)))


def clean_readings(readings: DataFrame, order: str | Column = "seq", rows: int = 0) -> DataFrame:
    """Latest row per place and slot, negative occupancy set to 0, calendar fields added.

    ``order`` decides which stored row is the latest; by default the highest seq.
    """
    keys = ["site_id", "place", "ts"]
    latest = latest_per_key(dealt_by(readings.select(*keys, *VALUE_COLUMNS, "seq"), *keys, rows=rows), keys, order)
    return with_calendar(clamp_negatives(latest)).select(*CLEAN_COLUMNS)


def _spread(q1, q3, fence: str):
    if fence == config.FENCE_PROJECT:
        return q1 * 1.5
    if fence == config.FENCE_TUKEY:
        return (q3 - q1) * 1.5
    raise ValueError(f"unknown fence rule {fence!r}")


def fence_bounds(quartiles: DataFrame, fence: str = config.FENCE_PROJECT) -> DataFrame:
    """Outlier bounds of slots whose quartiles stand in ``_q``."""
    q1, q3 = F.col("_q")[0], F.col("_q")[1]
    spread = _spread(q1, q3, fence)
    return quartiles.select(
        "site_id", "place", "weekday", "slot", "n",
        q1.alias("q1"), q3.alias("q3"),
        (q1 - spread).alias("lower"), (q3 + spread).alias("upper"),
    )


def slot_fences(clean: DataFrame, fence: str = config.FENCE_PROJECT) -> DataFrame:
    """Quartiles (linear interpolation) and outlier bounds per place, weekday and slot."""
    q = (
        clean.where(F.col("occupancy").isNotNull())
        .groupBy("site_id", "place", "weekday", "slot")
        .agg(F.count(F.lit(1)).alias("n"),
             F.percentile(F.col("occupancy"), [0.25, 0.75]).alias("_q"))
    )
    return fence_bounds(q, fence)


def fence_flags(clean: DataFrame, fence: str = config.FENCE_PROJECT, keep_null: bool = False,
                basis: Column | None = None, rows: int = 0) -> DataFrame:
    """Clean rows with non-null occupancy (all rows with ``keep_null``), flagged by the two
    cleaning steps.

    Adds ``inside`` (within its slot's inclusive fences; NULL for NULL occupancy),
    ``kept_day_mean`` (mean of the day's rows inside their fences, NULL when none is) and
    ``live_day`` (that mean is above 0).  Quantiles and means ignore NULL occupancy.  With
    ``basis``, only rows where it holds are cleaned: fences and day means come from them alone
    and ``inside`` is NULL elsewhere, so other rows can travel in the same pass.
    """
    flagged = clean if keep_null else clean.where(F.col("occupancy").isNotNull())
    # Everything that follows is by place, so later steps reuse this partitioning.
    flagged = dealt_by(flagged, "site_id", "place", rows=rows)
    by_slot = Window.partitionBy("site_id", "place", "weekday", "slot")
    by_day = Window.partitionBy("site_id", "place", "weekday", "date")
    value = F.col("occupancy") if basis is None else F.when(basis, F.col("occupancy"))
    q = F.percentile(value, [0.25, 0.75]).over(by_slot)
    flagged = flagged.withColumn("_q", q)
    q1, q3 = F.col("_q")[0], F.col("_q")[1]
    spread = _spread(q1, q3, fence)
    flagged = flagged.withColumn("inside", value.between(q1 - spread, q3 + spread)).drop("_q")
    flagged = flagged.withColumn(
        "kept_day_mean", F.avg(F.when(F.col("inside"), F.col("occupancy"))).over(by_day)
    )
    return flagged.withColumn("live_day", F.coalesce(F.col("kept_day_mean") > 0, F.lit(False)))


def remove_outliers(clean: DataFrame, fence: str = config.FENCE_PROJECT, keep: tuple[str, ...] = (),
                    rows: int = 0) -> DataFrame:
    """Rows inside their slot fences, on days whose remaining mean is above 0.

    ``keep`` names extra columns of ``clean`` to carry through unchanged.
    """
    flags = fence_flags(clean, fence, rows=rows)
    return flags.where(F.col("inside") & F.col("live_day")).select(*CLEAN_COLUMNS, *keep)


def dead_days(clean: DataFrame, fence: str = config.FENCE_PROJECT, rows: int = 0) -> DataFrame:
    """Days treated as closed: rows inside the fences exist and all of them are 0."""
    flags = fence_flags(clean, fence, rows=rows)
    return (
        flags.groupBy("site_id", "place", "date")
        .agg(F.count(F.when(F.col("inside"), 1)).alias("rows"),
             F.count(F.lit(1)).alias("all_rows"),
             F.max("kept_day_mean").alias("_mean"))
        .where((F.col("rows") > 0) & (F.col("_mean") <= 0))
        .select("site_id", "place", "date", "rows", "all_rows")
    )


def opening_hours_filter(clean: DataFrame, opening_hours: DataFrame) -> DataFrame:
    """Clean rows inside their site's inclusive opening hours for the weekday.

    ``opening_hours`` is a small dimension (one row per site and weekday); the optimizer
    broadcasts it only when its measured size is under the broadcast threshold.
    """
    oh = opening_hours.select("site_id", "weekday", "open_slot", "close_slot")
    return (
        clean.join(oh, ["site_id", "weekday"], "inner")
        .where(F.col("slot").between(F.col("open_slot"), F.col("close_slot")))
        .select(*clean.columns)
    )


def capacity_breaches(clean: DataFrame) -> DataFrame:
    """Clean rows whose occupancy exceeds a known (positive) capacity."""
    return clean.where(
        (F.col("capacity") > 0) & (F.col("occupancy") > F.col("capacity"))
    ).select(
        "site_id", "place", "ts", "occupancy", "capacity",
        (F.col("occupancy").cast("double") / F.col("capacity")).alias("ratio"),
    )
