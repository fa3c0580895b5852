"""A place's next week from its past weeks, and how well the same method would have met the last one.

Each half hour of the week has a level, the median of what was counted then, where recent weeks weigh more; a
median ignores rare spikes and closed days.  Levels that rest on few readings lean on the same half hour of the other
weekdays, and those on all of the place's levels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headcount import config
from headcount.functions.calendar import at_time

#: Days held out to test the forecast, and days ahead that are forecast.
DAYS = 7
#: A reading counts half as much as one that is this many days younger.
HALF_LIFE_DAYS = 56
#: Weight of a reading of the latest day, and of the wider level that each level leans on.
WEIGHT = 1024
_HALVES = 24 * 60 // config.HALF_HOUR


def _levels(cells: Column, kind: str) -> Column:
    """The forecast of every half hour of the week, Monday first, from the weights ``w_<kind>`` of ``cells`` and their
    medians times these, ``s_<kind>``, leaning on the column ``mean_<kind>``; null if that is null."""
    days = [F.slice(cells, d * _HALVES + 1, _HALVES) for d in range(7)]
    s, w = (lambda x: x[f"s_{kind}"]), (lambda x: x[f"w_{kind}"])
    place = F.col(f"mean_{kind}")

    def half_hour(day: Column, h: Column) -> Column:
        same = [F.get(d, h) for d in days]
        wide = (sum((s(x) for x in same[1:]), s(same[0])) + WEIGHT * place) / (sum((w(x) for x in same[1:]), w(same[0])) + WEIGHT)
        own = F.get(cells, day * _HALVES + h)
        return (s(own) + WEIGHT * wide) / (w(own) + WEIGHT)

    return F.transform(F.sequence(F.lit(0), F.lit(7 * _HALVES - 1)), lambda i: half_hour(F.floor(i / _HALVES).cast("int"), i % _HALVES))


def occupancy_forecast(clean: DataFrame, opening_hours: DataFrame) -> DataFrame:
    """Forecasts of every place as (site_id, place, ts, split, actual, predicted).

    split 'test': the readings of the place's last seven days, forecast from earlier ones alone; places without
    earlier readings have none.  split 'next': every collection slot of the seven days after, from all readings.

    Readings are reduced by half hour first; one row for each place then holds a week of levels, and
    the readings and slots to forecast, so the history is read and shuffled by place once.
    """
    place = ["site_id", "place"]
    rows = clean.where(F.col("occupancy").isNotNull()).select(*place, "ts", "date", "weekday", "slot", "occupancy").repartition(*place)
    rows = rows.withColumn("latest", F.max("date").over(Window.partitionBy(*place)))
    age = F.date_diff("latest", "date")
    weight = F.greatest(F.lit(1), F.round(WEIGHT * F.pow(F.lit(2.0), -age / HALF_LIFE_DAYS))).cast("bigint")
    rows, old = rows.withColumn("w_all", weight).withColumn("w_old", F.when(age >= DAYS, weight).otherwise(0)), F.col("w_old") > 0
    summed = [F.coalesce(x, F.lit(0)).alias(name) for kind in ("all", "old") for name, x in (
        (f"s_{kind}", F.percentile("occupancy", 0.5, F.col(f"w_{kind}")) * F.sum(f"w_{kind}")), (f"w_{kind}", F.sum(f"w_{kind}")))]
    at = (F.col("weekday") * _HALVES + F.floor(F.col("slot") / config.HALF_HOUR)).cast("int")
    cells = rows.groupBy(*place, "latest", at.alias("at")).agg(
        F.struct(*summed).alias("sums"),
        F.collect_list(F.when(~old, F.struct("ts", F.col("occupancy").alias("actual")))).alias("test"))
    empty = F.struct(*[F.lit(0).cast(kind).alias(c) for c, kind in (("s_all", "double"), ("w_all", "bigint"), ("s_old", "double"), ("w_old", "bigint"))])
    week = F.transform(F.sequence(F.lit(0), F.lit(7 * _HALVES - 1)), lambda i: F.coalesce(F.try_element_at("known", i), empty))
    places = cells.groupBy(*place, "latest").agg(
        F.map_from_entries(F.collect_list(F.struct("at", "sums"))).alias("known"), F.flatten(F.collect_list("test")).alias("test"))
    hours = opening_hours.groupBy("site_id").agg(F.collect_set(F.struct("weekday", "open_slot", "close_slot")).alias("hours"))
    total = lambda name: F.aggregate("cells", F.lit(0.0), lambda a, x: a + x[name])
    places = places.withColumn("cells", week).withColumns({f"mean_{k}": F.try_divide(total(f"s_{k}"), total(f"w_{k}")) for k in ("old", "all")})
    places = places.join(hours, "site_id", "left").select(
        *place, "latest", "test", "hours", _levels(F.col("cells"), "old").alias("before"), _levels(F.col("cells"), "all").alias("ahead"))

    def slots(day: Column) -> Column:
        open_ = F.filter("hours", lambda h: h["weekday"] == F.weekday(day))
        return F.flatten(F.transform(open_, lambda h: F.transform(
            F.sequence(h["open_slot"], h["close_slot"], F.lit(config.QUARTER_HOUR)), lambda s: at_time(day, s))))

    coming = F.flatten(F.transform(F.sequence(F.lit(1), F.lit(DAYS)), lambda i: slots(F.date_add("latest", i))))
    no_count = F.lit(None).cast("int").alias("actual")
    targets = F.concat(
        F.transform("test", lambda x: F.struct(x["ts"].alias("ts"), F.lit("test").alias("split"), x["actual"].alias("actual"))),
        F.transform(F.coalesce(coming, F.array().cast("array<timestamp_ntz>")), lambda ts: F.struct(ts.alias("ts"), F.lit("next").alias("split"), no_count)))
    found = places.select(*place, "before", "ahead", F.explode(targets).alias("_t")).select(*place, "before", "ahead", "_t.*")
    half = (F.weekday("ts") * _HALVES + F.floor((F.hour("ts") * 60 + F.minute("ts")) / config.HALF_HOUR)).cast("int")
    predicted = F.when(F.col("split") == "test", F.get("before", half)).otherwise(F.get("ahead", half))
    return found.select(*place, "ts", "split", "actual", predicted.alias("predicted")).where("predicted is not null")
