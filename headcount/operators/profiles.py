"""Profiles: means of cleaned occupancy over calendar groupings, ceilings and selectors.

All are hash aggregations with a partial (map-side) and a final step.  Reports with several
groupings use one ``groupingSets`` aggregation, so the cleaned rows are expanded and combined
map-side once instead of being shuffled once per grouping.  Windows that span a whole place only
run over per-day or per-slot aggregates, whose size per place is bounded by the calendar.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headcount import config
from headcount.functions.calendar import month_label, season, weekday_label
from headcount.functions.stats import mean0

PLACE_KEYS = ["site_id", "place"]


def _not_quarter(ts: str = "ts"):
    return ~F.minute(F.col(ts)).isin(15, 45)


def hourly_profile(fenced: DataFrame) -> DataFrame:
    """Mean occupancy by weekday and half-hour slot; quarter-hour rows are left out."""
    return (
        fenced.where(_not_quarter())
        .groupBy(*PLACE_KEYS, "weekday", "slot")
        .agg(F.count(F.lit(1)).alias("rows"), mean0("occupancy").alias("mean_occupancy"))
    )


def daily_max_mean(fenced: DataFrame) -> DataFrame:
    """Daily peak and rounded daily mean per calendar date."""
    return (
        fenced.groupBy(*PLACE_KEYS, "date")
        .agg(F.count(F.lit(1)).alias("rows"),
             F.max("occupancy").alias("daily_max"),
             mean0("occupancy").alias("daily_mean"))
    )


def daily_series_long(daily: DataFrame) -> DataFrame:
    """Two rows per day, measure 'max' and 'mean', both wide values kept on each row."""
    measures = F.array(
        F.struct(F.lit("max").alias("measure"), F.col("daily_max").cast("bigint").alias("value")),
        F.struct(F.lit("mean").alias("measure"), F.col("daily_mean").alias("value")),
    )
    return daily.select(*PLACE_KEYS, "date", F.inline(measures), "daily_max", "daily_mean")


def year_markers(fenced: DataFrame) -> DataFrame:
    """1 January of each ISO year in which the place has rows in ISO week 1."""
    return (
        fenced.where(F.col("iso_week") == 1)
        .select(*PLACE_KEYS, F.col("iso_year").alias("year"))
        .distinct()
        .withColumn("marker", F.make_date(F.col("year"), F.lit(1), F.lit(1)))
    )


def slot_mean_median(clean: DataFrame) -> DataFrame:
    """Unfenced mean and median per weekday and slot, the place's peak and a rounded axis top."""
    per_slot = (
        clean.where(F.col("occupancy").isNotNull())
        .groupBy(*PLACE_KEYS, "weekday", "slot")
        .agg(F.avg("occupancy").alias("mean_occupancy"),
             F.median("occupancy").alias("median_occupancy"))
    )
    peak = F.max(F.greatest("mean_occupancy", "median_occupancy")).over(
        Window.partitionBy(*PLACE_KEYS))
    return per_slot.withColumn("peak", peak).withColumn(
        "axis_top", (F.ceil(F.col("peak") / config.AXIS_STEP) * config.AXIS_STEP).cast("bigint"))


def robust_ceiling(clean: DataFrame) -> DataFrame:
    """Exact 0.992 quantile (linear interpolation) and 1.2 times the maximum, per place.

    The exact percentile keeps a count per distinct value; head counts have few distinct values,
    so the buffer stays small and combines map-side.
    """
    return (
        clean.where(F.col("occupancy").isNotNull())
        .groupBy(*PLACE_KEYS)
        .agg(F.percentile("occupancy", config.CEILING_QUANTILE).alias("q992"),
             (F.max("occupancy") * config.CEILING_MAX_FACTOR).alias("max_ceiling"))
    )


def robust_ceiling_approx(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 0.992 quantile from a mergeable sketch, rank error about 1/accuracy."""
    return (
        clean.where(F.col("occupancy").isNotNull())
        .groupBy(*PLACE_KEYS)
        .agg(F.count(F.lit(1)).alias("n"),
             F.percentile_approx("occupancy", config.CEILING_QUANTILE, accuracy).alias("q992"))
    )


def slot_quartiles_approx(clean: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate quartiles per weekday and slot from a mergeable sketch."""
    return (
        clean.where(F.col("occupancy").isNotNull())
        .groupBy(*PLACE_KEYS, "weekday", "slot")
        .agg(F.count(F.lit(1)).alias("n"),
             F.percentile_approx("occupancy", [0.25, 0.75], accuracy).alias("_q"))
        .select(*PLACE_KEYS, "weekday", "slot", "n",
                F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3"))
    )


def available_dimensions(clean: DataFrame) -> DataFrame:
    """Years (newest first), day periods (byte order) and weekdays present, per place."""
    return (
        clean.groupBy(*PLACE_KEYS)
        .agg(F.sort_array(F.collect_set(F.year("ts")), asc=False).alias("years"),
             F.sort_array(F.collect_set("period")).alias("periods"),
             F.sort_array(F.collect_set("weekday")).alias("weekdays"))
    )


def _grouped_means(rows: DataFrame, groupings: dict[str, list[str]], all_cols: list[str],
                   hour_grouping: str | None = None) -> DataFrame:
    """Rounded means over several groupings in one aggregation.

    ``groupings`` maps a grouping name to its columns.  The grouping named ``hour_grouping``
    only averages rows whose minute is not 15 or 45.
    """
    names = list(groupings)
    sets = [[*PLACE_KEYS, *[F.col(c) for c in groupings[n]]] for n in names]
    rows = rows.withColumn("_half_hour", _not_quarter())
    agg = rows.groupingSets(
        [[F.col(c) if isinstance(c, str) else c for c in s] for s in sets],
        *PLACE_KEYS, *all_cols,
    ).agg(
        F.avg("occupancy").alias("_mean"),
        F.avg(F.when(F.col("_half_hour"), F.col("occupancy"))).alias("_half_mean"),
        F.grouping_id().alias("_gid"),
    )
    # grouping_id has one bit per grouping column (PLACE_KEYS then all_cols, most significant
    # first); a bit is 1 when that column is aggregated away.
    cols = [*PLACE_KEYS, *all_cols]
    gid_of = {}
    for n in names:
        present = set(PLACE_KEYS) | set(groupings[n])
        gid_of[n] = sum(1 << (len(cols) - 1 - i) for i, c in enumerate(cols) if c not in present)
    grouping = None
    mean = None
    for n in names:
        cond = F.col("_gid") == gid_of[n]
        grouping = F.when(cond, F.lit(n)) if grouping is None else grouping.when(cond, F.lit(n))
        m = F.col("_half_mean") if n == hour_grouping else F.col("_mean")
        mean = F.when(cond, m) if mean is None else mean.when(cond, m)
    out = agg.select(*PLACE_KEYS, grouping.alias("grouping"), *all_cols,
                     F.bround(mean, 0).cast("bigint").alias("mean_occupancy"))
    return out.where(F.col("mean_occupancy").isNotNull())


TEMPORAL_GROUPINGS = {
    "month": ["year", "month"],
    "weekday": ["weekday", "year"],
    "period": ["year", "period"],
    "hour": ["weekday", "slot"],
}


def temporal_report(fenced: DataFrame) -> DataFrame:
    """Means by (year, month), (weekday, year), (year, period) and half-hour (weekday, slot)."""
    rows = fenced.select(*PLACE_KEYS, "ts", "occupancy", "weekday", "period", "slot",
                         F.year("ts").alias("year"), F.month("ts").alias("month"))
    cols = ["year", "month", "weekday", "period", "slot"]
    out = _grouped_means(rows, TEMPORAL_GROUPINGS, cols, hour_grouping="hour")
    return out.select(
        *PLACE_KEYS, "grouping", "year", "month", month_label("month").alias("month_name"),
        "weekday", weekday_label("weekday").alias("weekday_name"), "period", "slot",
        "mean_occupancy",
    )


CROSSFILTER_GROUPINGS = {
    "weekday": ["weekday", "year"],
    "period": ["year", "period"],
    "hour": ["weekday", "slot"],
}


def in_years(years: list[int]) -> Column:
    """Whether ``ts`` lies in one of the years, with bounds that a Parquet scan can use."""
    if not years:
        return F.lit(False)
    first, after = dt.date(min(years), 1, 1), dt.date(max(years) + 1, 1, 1)
    return (F.col("ts") >= F.lit(first)) & (F.col("ts") < F.lit(after)) & F.year("ts").isin(years)


def crossfilter_profiles(clean: DataFrame, years: Iterable[int], months: Iterable[int]) -> DataFrame:
    """Weekday, period and hourly means for every chosen year with every chosen month,
    without outlier removal."""
    rows = clean.where(
        F.col("occupancy").isNotNull()
        & in_years(list(years))
        & F.month("ts").isin(list(months))
    ).select(*PLACE_KEYS, "ts", "occupancy", "weekday", "period", "slot",
             F.year("ts").alias("year"))
    cols = ["year", "weekday", "period", "slot"]
    out = _grouped_means(rows, CROSSFILTER_GROUPINGS, cols, hour_grouping="hour")
    return out.select(*PLACE_KEYS, "grouping", *cols, "mean_occupancy")


SEASON_GROUPINGS = {
    "weekday": ["weekday", "season"],
    "year": ["season", "year"],
    "period": ["season", "period"],
}


def season_report(fenced: DataFrame) -> DataFrame:
    """Means by (weekday, season), (season, year) and (season, period)."""
    rows = fenced.select(*PLACE_KEYS, "ts", "occupancy", "weekday", "period",
                         F.year("ts").alias("year"), season("ts").alias("season"))
    cols = ["season", "weekday", "year", "period"]
    out = _grouped_means(rows, SEASON_GROUPINGS, cols)
    return out.select(*PLACE_KEYS, "grouping", *cols, "mean_occupancy")


def calendar_report(fenced: DataFrame) -> DataFrame:
    """Per month and day of month: mean of the rounded period means, afternoon minus morning,
    and the place's largest absolute difference."""
    pm = (
        fenced.groupBy(*PLACE_KEYS, F.month("ts").alias("month"),
                       F.dayofmonth("ts").alias("day"), "period")
        .agg(mean0("occupancy").alias("pm"))
    )
    per_day = (
        pm.groupBy(*PLACE_KEYS, "month", "day")
        .agg(mean0("pm").alias("day_mean"),
             F.max(F.when(F.col("period") == config.AFTERNOON, F.col("pm"))).alias("_pm"),
             F.max(F.when(F.col("period") == config.MORNING, F.col("pm"))).alias("_am"))
        .withColumn("difference", F.coalesce(F.col("_pm") - F.col("_am"), F.lit(0)).cast("bigint"))
    )
    return per_day.withColumn(
        "max_abs_difference", F.max(F.abs("difference")).over(Window.partitionBy(*PLACE_KEYS))
    ).select(*PLACE_KEYS, "month", "day", "day_mean", "difference", "max_abs_difference")


def busiest_days_vs_mean(fenced: DataFrame) -> DataFrame:
    """Days ranked by their mean relative to the place's mean day (each day weighs the same)."""
    days = fenced.groupBy(*PLACE_KEYS, "date").agg(F.avg("occupancy").alias("day_mean"))
    place = Window.partitionBy(*PLACE_KEYS)
    days = days.withColumn("place_mean", F.avg("day_mean").over(place))
    days = days.withColumn(
        "ratio", F.when(F.col("place_mean") != 0, F.col("day_mean") / F.col("place_mean")))
    order = place.orderBy(F.col("ratio").desc_nulls_last(), F.col("date").asc())
    return days.withColumn("rank", F.row_number().over(order))


def site_slot_totals(clean: DataFrame) -> DataFrame:
    """Sum of occupancy over the places that reported, per site and slot."""
    return (
        clean.where(F.col("occupancy").isNotNull())
        .groupBy("site_id", "ts")
        .agg(F.sum("occupancy").cast("bigint").alias("total"),
             F.count(F.lit(1)).alias("places"))
    )


def occupancy_rate_profile(fenced: DataFrame) -> DataFrame:
    """Share of capacity in use by weekday and half-hour slot: the mean and the largest
    occupancy / capacity over cleaned rows whose capacity is known and positive."""
    rate = F.col("occupancy").cast("double") / F.col("capacity")
    return (
        fenced.where((F.col("capacity") > 0) & _not_quarter())
        .groupBy(*PLACE_KEYS, "weekday", "slot")
        .agg(F.count(F.lit(1)).alias("rows"), F.avg(rate).alias("mean_rate"), F.max(rate).alias("peak_rate"))
    )


def site_daily_peak(totals: DataFrame) -> DataFrame:
    """Per site and date: the largest whole-site head count, the earliest slot that reached it,
    and how many places reported then.  ``totals`` is the output of ``site_slot_totals``."""
    # Within a date, the earlier slot wins a tie: rank by total, then by minus the time of day.
    second_of_day = F.hour("ts") * 3600 + F.minute("ts") * 60 + F.second("ts")
    rank = F.struct(F.col("total"), -second_of_day)
    return (
        totals.groupBy("site_id", F.to_date("ts").alias("date"))
        .agg(F.max("total").alias("peak_total"),
             F.max_by(F.col("ts"), rank).alias("peak_ts"),
             F.max_by(F.col("places"), rank).alias("places"))
    )
