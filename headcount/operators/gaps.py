"""The collection grid and gap filling.

Gaps are found with ``lead`` over a place's readings ordered by time, and each gap is expanded
with ``sequence`` on the row that opens it, so no grid is joined back and no frame reaches to
the end of a partition.  After de-duplication a place holds one row per slot of its history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headcount import config



def slot_calendar(opening_hours: DataFrame, step: int = config.QUARTER_HOUR) -> DataFrame:
    """Every ``step`` minutes from opening to closing, both inclusive, per site and weekday."""
    slots = opening_hours.select(
        "site_id", "weekday",
        F.explode(F.sequence("open_slot", "close_slot", F.lit(step))).alias("slot"),
    )
    per_site = slots.groupBy("site_id").agg(F.count(F.lit(1)).alias("slots_per_week"))
    return slots.join(per_site, "site_id")


def _observed(clean: DataFrame) -> DataFrame:
    """Observed points with the next observed point of the place (``_t1``, ``_v1``) and the
    offset ``_klast`` of the last grid point before it, in 15-minute steps from ``ts``."""
    obs = clean.where(F.col("occupancy").isNotNull()).select("site_id", "place", "ts", "occupancy")
    w = Window.partitionBy("site_id", "place").orderBy("ts")
    obs = obs.select("*", F.lead("ts").over(w).alias("_t1"), F.lead("occupancy").over(w).alias("_v1"))
    span = F.timestamp_diff("MINUTE", F.col("ts"), F.col("_t1"))
    klast = F.when(F.col("_t1").isNull(), F.lit(0)).otherwise(
        F.ceil(span / config.QUARTER_HOUR).cast("int") - 1)
    return obs.withColumn("_span", span).withColumn("_klast", klast)


def _point(k: str = "_k"):
    return F.timestamp_add("MINUTE", F.col(k) * config.QUARTER_HOUR, F.col("_t0"))


def _expand(obs: DataFrame) -> DataFrame:
    """One row per grid point: each observed row (k = 0) and the empty points up to the next."""
    pts = obs.select(
        "site_id", "place", F.col("ts").alias("_t0"), F.col("occupancy").alias("_v0"), "_t1", "_v1",
        "_span", F.explode(F.sequence(F.lit(0), F.col("_klast"))).alias("_k"),
    )
    return pts.withColumn("ts", _point())


def resample_grid(clean: DataFrame) -> DataFrame:
    """Each place's readings on a continuous 15-minute grid from its first to its last reading."""
    pts = _expand(_observed(clean))
    return pts.select(
        "site_id", "place", "ts",
        F.when(F.col("_k") == 0, F.col("_v0")).alias("occupancy"),
    )


def _expand_in_hours(obs: DataFrame, opening_hours: DataFrame) -> DataFrame:
    """Grid points inside opening hours only: each gap is first split into the days it spans,
    the days are joined to the (small) opening-hours table, and only the open slots of each day
    are generated.  Nights and closed days never materialize."""
    step = config.QUARTER_HOUR
    last_point = F.timestamp_add("MINUTE", F.col("_klast") * step, F.col("ts"))
    days = obs.select(
        "site_id", "place", F.col("ts").alias("_t0"), F.col("occupancy").alias("_v0"), "_t1", "_v1",
        "_span", "_klast", F.explode(F.sequence(F.to_date("ts"), F.to_date(last_point))).alias("_day"),
    ).withColumn("weekday", F.weekday("_day"))
    oh = opening_hours.select("site_id", "weekday", "open_slot", "close_slot")
    days = days.join(oh, ["site_id", "weekday"])
    # Minutes from the gap's first point to this day's midnight, then the open window as offsets.
    to_day = F.timestamp_diff("MINUTE", F.col("_t0"), F.col("_day").cast("timestamp_ntz"))
    k_lo = F.greatest(F.lit(0), F.ceil((to_day + F.col("open_slot")) / step).cast("int"))
    k_hi = F.least(F.col("_klast"), F.floor((to_day + F.col("close_slot")) / step).cast("int"))
    pts = days.where(k_lo <= k_hi).select(
        "site_id", "place", "_t0", "_v0", "_t1", "_v1", "_span",
        F.explode(F.sequence(k_lo, k_hi)).alias("_k"))
    return pts.withColumn("ts", _point())


def interpolate_gaps(clean: DataFrame, opening_hours: DataFrame) -> DataFrame:
    """Linear interpolation in time over the grid, rounded half to even, then only points inside
    the site's opening hours for their weekday."""
    pts = _expand_in_hours(_observed(clean), opening_hours)
    offset = F.col("_k").cast("bigint") * config.QUARTER_HOUR
    num = F.col("_v0").cast("bigint") * F.col("_span") + (F.col("_v1") - F.col("_v0")).cast("bigint") * offset
    filled = F.bround(num.cast("double") / F.col("_span").cast("double"), 0).cast("bigint")
    observed = F.col("_k") == 0
    value = F.when(observed, F.col("_v0").cast("bigint")).otherwise(filled)
    value = F.when(value.isNull(), F.raise_error(F.lit("grid point left unfilled"))).otherwise(value)
    return pts.select("site_id", "place", "ts", value.alias("occupancy"), (~observed).alias("interpolated"))


def backfill(clean: DataFrame) -> DataFrame:
    """Grid points without a reading take the next observed value of the place."""
    pts = _expand(_observed(clean))
    observed = F.col("_k") == 0
    return pts.select(
        "site_id", "place", "ts",
        F.when(observed, F.col("_v0")).otherwise(F.col("_v1")).alias("occupancy"),
        (~observed).alias("filled"),
    )


def missing_slots(clean: DataFrame, opening_hours: DataFrame, step: int = config.HALF_HOUR) -> DataFrame:
    """Per place and ISO week with data: expected half-hour slots of the opening hours, those
    observed and those missing.  The expected count comes from the hours, not from a grid, and
    the clean rows are read once: a left join to the (small) hours keeps every week."""
    oh = opening_hours.select("site_id", "weekday", "open_slot", "close_slot")
    per_week = oh.groupBy("site_id").agg(
        F.sum(F.floor((F.col("close_slot") - F.col("open_slot")) / step) + 1).cast("bigint")
        .alias("expected"))
    on_grid = (F.col("slot").between(F.col("open_slot"), F.col("close_slot"))
               & (((F.col("slot") - F.col("open_slot")) % step) == 0))
    observed = (
        clean.select("site_id", "place", "iso_year", "iso_week", "weekday", "slot")
        .join(oh, ["site_id", "weekday"], "left")
        .groupBy("site_id", "place", "iso_year", "iso_week")
        .agg(F.count(F.when(on_grid, 1)).alias("observed"))
    )
    return (
        observed.join(per_week, "site_id", "left")
        .select("site_id", "place", "iso_year", "iso_week",
                F.coalesce("expected", F.lit(0)).cast("bigint").alias("expected"),
                F.col("observed").cast("bigint").alias("observed"))
        .withColumn("missing", F.col("expected") - F.col("observed"))
    )


def cadence_periods(clean: DataFrame) -> DataFrame:
    """When each place started quarter-hour sampling, with half- and quarter-hour row counts.

    Rows are first reduced per day (at most one row per slot), then a window over a place's days
    finds the first quarter-hour reading.
    """
    minute = F.minute("ts")
    quarter = minute.isin(15, 45)
    half = minute.isin(0, 30)
    days = clean.groupBy("site_id", "place", "date").agg(
        F.min(F.when(quarter, F.col("ts"))).alias("_q"),
        F.count(F.when(quarter, 1)).alias("_nq"),
        F.count(F.when(half, 1)).alias("_nh"),
        F.collect_list(F.when(half, F.col("ts"))).alias("_half_ts"),
    )
    days = days.withColumn("_fq", F.min("_q").over(Window.partitionBy("site_id", "place")))
    fq = F.col("_fq")
    half_before = F.when(fq.isNull() | (F.col("date") < F.to_date(fq)), F.col("_nh")).when(
        F.col("date") == F.to_date(fq), F.size(F.filter("_half_ts", lambda t: t < fq))
    ).otherwise(F.lit(0))
    return days.groupBy("site_id", "place").agg(
        F.first(fq).alias("first_quarter_ts"),
        F.sum(half_before).cast("bigint").alias("half_hour_rows"),
        F.sum("_nq").cast("bigint").alias("quarter_hour_rows"),
    )
