"""The live page: this week's curve of a weekday against a cleaned look-back baseline."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headcount import config
from headcount.functions.stats import mean0
from headcount.operators.clean import fence_flags


def lookback_bounds(as_of: dt.datetime, weeks: int) -> tuple[dt.datetime, dt.datetime]:
    """(from, M): M is Monday 00:00 of as_of's ISO week, from is ``weeks`` weeks before it."""
    if weeks not in config.LOOKBACK_WEEKS:
        raise ValueError(f"look-back must be one of {config.LOOKBACK_WEEKS}, got {weeks}")
    monday = dt.datetime.combine(as_of.date() - dt.timedelta(days=as_of.weekday()), dt.time())
    return monday - dt.timedelta(days=7 * weeks), monday


def _slot_summary(clean: DataFrame, as_of: dt.datetime, weekday: int, weeks: int,
                  fence: str) -> DataFrame:
    """One pass over the rows of weekday ``weekday`` from the look-back's start to ``as_of``.

    The history [from, M) is cleaned on its own (fences and closed days from it alone), and per
    slot the result holds the cleaned mean, the first week's row (``_n_first``, ``_raw``) and
    today's row (``_n_cur``, ``_cur``).  The summary groups by (site_id, place, weekday, slot),
    which the cleaning's partitioning already clusters, so it adds no shuffle.
    """
    start, monday = lookback_bounds(as_of, weeks)
    ts = F.col("ts")
    rows = clean.where((F.col("weekday") == weekday) & (ts >= F.lit(start)) & (ts <= F.lit(as_of)))
    history = ts < F.lit(monday)
    first = ts < F.lit(start + dt.timedelta(days=7))
    current = ts >= F.lit(monday)
    flags = fence_flags(rows, fence, keep_null=True, basis=history)
    kept = history & F.col("inside") & F.col("live_day")
    return flags.groupBy("site_id", "place", "weekday", "slot").agg(
        mean0(F.when(kept, F.col("occupancy"))).alias("_mean"),
        F.count(F.when(first, 1)).alias("_n_first"),
        F.max(F.when(first, F.col("occupancy"))).alias("_raw"),
        F.max(F.when(current, F.col("occupancy"))).cast("bigint").alias("_cur"),
    )


def _baseline_of(summary: DataFrame) -> DataFrame:
    return summary.where(F.col("_n_first") > 0).select(
        "site_id", "place", "slot",
        F.coalesce(F.col("_mean"), F.col("_raw").cast("bigint")).alias("baseline"),
        F.col("_mean").isNotNull().alias("from_mean"),
        "_cur",
    )


def lookback_baseline(clean: DataFrame, as_of: dt.datetime, weekday: int, weeks: int,
                      fence: str = config.FENCE_PROJECT) -> DataFrame:
    """Cleaned mean per slot over the look-back, laid over the slots of its first week.

    A slot without a mean keeps the first week's raw value; ``from_mean`` tells which.
    """
    return _baseline_of(_slot_summary(clean, as_of, weekday, weeks, fence)).drop("_cur")


def align_series(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Long output: a 'baseline' and a 'current' row per baseline slot; NULL where no value."""
    cur = current.select("site_id", "place", "slot", F.col("occupancy").cast("bigint").alias("current"))
    wide = baseline.select("site_id", "place", "slot", "baseline").join(
        cur, ["site_id", "place", "slot"], "left")
    return wide.unpivot(["site_id", "place", "slot"], ["baseline", "current"], "series", "occupancy")


def now_comparison(clean: DataFrame, as_of: dt.datetime, weekday: int, weeks: int,
                   fence: str = config.FENCE_PROJECT) -> DataFrame:
    """Today's curve against the cleaned look-back mean of the same weekday, slot by slot,
    from a single pass over the readings."""
    base = _baseline_of(_slot_summary(clean, as_of, weekday, weeks, fence))
    wide = base.select("site_id", "place", "slot", "baseline", F.col("_cur").alias("current"))
    return wide.unpivot(["site_id", "place", "slot"], ["baseline", "current"], "series", "occupancy")
