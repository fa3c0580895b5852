"""Calendar expressions over naive wall-clock timestamps.

Every function returns a Column built from Spark's own functions, so it stays inside
whole-stage code generation.  Weekdays are numbered Monday = 0 to Sunday = 6; a slot is the
time of day in minutes since midnight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headcount import config


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def weekday(ts: str | Column) -> Column:
    """Monday = 0 .. Sunday = 6."""
    return F.weekday(_c(ts))


def slot(ts: str | Column) -> Column:
    """Minutes since midnight."""
    ts = _c(ts)
    return F.hour(ts) * 60 + F.minute(ts)


def iso_week(d: str | Column) -> Column:
    """ISO 8601 week number of a date."""
    return F.weekofyear(_c(d))


def iso_year(d: str | Column) -> Column:
    """ISO 8601 week-numbering year of a date."""
    return F.extract(F.lit("YEAROFWEEK"), _c(d)).cast("int")


def period(ts: str | Column) -> Column:
    """Day period: afternoon from 15:00 on, morning before."""
    return F.when(F.hour(_c(ts)) >= config.AFTERNOON_FROM_HOUR, F.lit(config.AFTERNOON)).otherwise(
        F.lit(config.MORNING)
    )


def season(ts: str | Column) -> Column:
    """Season of a timestamp by the midnight cut-offs of its calendar year.

    A timestamp at or before a cut-off's midnight belongs to the season ending there, so daytime
    on a cut-off date already belongs to the next season, and late December is winter again.
    """
    ts = _c(ts)
    year = F.year(ts)
    expr = None
    for month, day, label in config.SEASON_CUTOFFS:
        cutoff = F.make_timestamp_ntz(year, F.lit(month), F.lit(day), F.lit(0), F.lit(0), F.lit(0))
        expr = (F.when(ts <= cutoff, F.lit(label)) if expr is None
                else expr.when(ts <= cutoff, F.lit(label)))
    return expr.otherwise(F.lit(config.LATE_SEASON))


def weekday_label(wd: str | Column) -> Column:
    """Spanish weekday name of a Monday = 0 weekday number."""
    return F.try_element_at(F.array(*[F.lit(n) for n in config.WEEKDAY_LABELS]), _c(wd) + 1)


def month_label(month: str | Column) -> Column:
    """Spanish month name of a month number 1 .. 12."""
    return F.try_element_at(F.array(*[F.lit(n) for n in config.MONTH_LABELS]), _c(month))


def weekday_name(wd: str | Column) -> Column:
    """Lower-case English weekday name, as written in weekly log lines."""
    return F.try_element_at(F.array(*[F.lit(n) for n in config.WEEKDAY_NAMES]), _c(wd) + 1)


def weekday_number(name: str | Column) -> Column:
    """Monday = 0 number of a lower-case English weekday name, NULL when unknown."""
    pos = F.array_position(F.array(*[F.lit(n) for n in config.WEEKDAY_NAMES]), _c(name))
    return F.when(pos > 0, (pos - 1).cast("int"))


def iso_week_monday(year: str | Column, week: str | Column) -> Column:
    """Monday of ISO week ``week`` of ISO year ``year`` (4 January is always in week 1)."""
    year, week = _c(year), _c(week)
    return F.date_add(F.trunc(F.make_date(year, F.lit(1), F.lit(4)), "week"), (week - 1) * 7)


def monday_first_week_monday(year: str | Column, week: str | Column) -> Column:
    """Monday of week ``week`` when week 1 starts on the first Monday of the calendar year."""
    year, week = _c(year), _c(week)
    first_monday = F.next_day(F.make_date(year - 1, F.lit(12), F.lit(31)), "Mon")
    return F.date_add(first_monday, (week - 1) * 7)


def at_time(d: str | Column, minutes: str | Column) -> Column:
    """Naive timestamp of date ``d`` plus ``minutes`` since midnight."""
    return F.timestamp_add("MINUTE", _c(minutes), _c(d).cast("timestamp_ntz"))


def hhmm(ts: str | Column) -> Column:
    """Time of day as ``HH:MM``."""
    return F.date_format(_c(ts), "HH:mm")


def week_start(ts: str | Column) -> Column:
    """Monday 00:00 of the ISO week holding ``ts``, as a naive timestamp."""
    return F.trunc(F.to_date(_c(ts)), "week").cast("timestamp_ntz")


def with_calendar(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Adds date, iso_year, iso_week, weekday, slot and period derived from ``ts``."""
    return (
        df.withColumn("date", F.to_date(F.col(ts)))
        .withColumn("iso_year", iso_year("date"))
        .withColumn("iso_week", iso_week("date"))
        .withColumn("weekday", weekday(ts))
        .withColumn("slot", slot(ts))
        .withColumn("period", period(ts))
    )


CALENDAR_COLUMNS = ["date", "iso_year", "iso_week", "weekday", "slot", "period"]
