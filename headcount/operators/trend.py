"""Weekly levels and least-squares trends.

The fit runs over one row per week (or month) of a place, so its window spans at most the
weeks of the calendar, never the readings.  Sums are exact integers; the fitted values come
from one division each so that half-to-even rounding at two decimals sees exact ties.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headcount.functions.stats import fitted_slope, fitted_value, mean0


def fit_trend(df: DataFrame, keys: list[str], x: str, y: str) -> DataFrame:
    """Adds ``slope`` and ``trend`` of the least-squares line of ``y`` on ``x`` per ``keys``,
    rounded half to even to 2 decimals; one point gives slope 0 and its own value."""
    w = Window.partitionBy(*keys)
    xs, ys = F.col(x).cast("bigint"), F.col(y).cast("bigint")
    df = df.select(
        "*",
        F.count(F.lit(1)).over(w).alias("_n"),
        F.sum(xs).over(w).alias("_sx"),
        F.sum(ys).over(w).alias("_sy"),
        F.sum(xs * ys).over(w).alias("_sxy"),
        F.sum(xs * xs).over(w).alias("_sxx"),
    )
    n, sx, sy, sxy, sxx = (F.col(c) for c in ("_n", "_sx", "_sy", "_sxy", "_sxx"))
    return df.withColumn("trend", fitted_value(xs, n, sx, sy, sxy, sxx, 2)).withColumn(
        "slope", fitted_slope(n, sx, sy, sxy, sxx, 2)
    ).drop("_n", "_sx", "_sy", "_sxy", "_sxx")


def weekly_level(daily: DataFrame, keys: list[str], carry: tuple[str, ...] = ()) -> DataFrame:
    """Per ISO week: number of days, latest date and the rounded mean of the daily maxima and
    daily means taken together.  ``carry`` columns (constant per place) are kept."""
    d = daily.withColumn("iso_year", F.extract(F.lit("YEAROFWEEK"), "date").cast("int")) \
             .withColumn("iso_week", F.weekofyear("date"))
    total = F.sum(F.col("daily_max").cast("bigint")) + F.sum(F.col("daily_mean"))
    return (
        d.groupBy(*keys, "iso_year", "iso_week")
        .agg(F.max("date").alias("week_date"),
             F.count(F.lit(1)).alias("days"),
             F.bround(total.cast("double") / (F.count(F.lit(1)) * 2), 0).cast("bigint")
             .alias("weekly_level"),
             *[F.max(c).alias(c) for c in carry])
    )


def annual_report(fenced: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Weekly level of each place with a least-squares trend over its weeks in order.

    ``carry`` names columns of ``fenced`` that are constant per place and are kept on every row.
    """
    keys = ["site_id", "place"]
    daily = fenced.groupBy(*keys, "date").agg(
        F.max("occupancy").alias("daily_max"), mean0("occupancy").alias("daily_mean"),
        *[F.max(c).alias(c) for c in carry])
    weeks = weekly_level(daily, keys, carry)
    pos = F.row_number().over(Window.partitionBy(*keys).orderBy("iso_year", "iso_week")) - 1
    weeks = weeks.withColumn("_x", pos)
    out = fit_trend(weeks, keys, "_x", "weekly_level")
    return out.select(*keys, "iso_year", "iso_week", "week_date", "days", "weekly_level",
                      "trend", "slope", *carry)


def monthly_trend(fenced: DataFrame, first_month_index: int) -> DataFrame:
    """Rounded monthly means and their least-squares trend on months since the first month.

    ``first_month_index`` is ``year * 12 + month - 1`` of the window's first month.
    """
    months = (
        fenced.groupBy("site_id", "place", F.year("ts").alias("year"), F.month("ts").alias("month"))
        .agg(mean0("occupancy").alias("mean_occupancy"))
        .withColumn("_x", F.col("year") * 12 + F.col("month") - 1 - F.lit(first_month_index))
    )
    out = fit_trend(months, ["site_id", "place"], "_x", "mean_occupancy")
    return out.select("site_id", "place", "year", "month", "mean_occupancy", "trend", "slope")
