"""Jobs over the readings history, weekly log lines, snapshots and configuration tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headcount import config
from headcount.functions import calendar as cal
from headcount.functions.payload import dict_literal, python_str_literal, python_tuple
from headcount.operators import clean as cl
from headcount.operators import backtest, compare, forecast, gaps, merge, profiles, quality, reshape, trend, visits
from headcount.session import dealt_by, scratch_path
from headcount.sources import logs, snapshots as snaps, tables, weekly_files

# ---------------------------------------------------------------- shared inputs


def _n_readings(spark: SparkSession, tables_dir: str) -> int:
    """The number of stored readings; Parquet files tell it without a scan."""
    return tables.readings(spark, tables_dir).count()


def clean_rows(spark: SparkSession, tables_dir: str, rows: int | None = None) -> DataFrame:
    """Latest reading per place and slot, clamped, with calendar fields.  ``rows``: the number of
    stored readings, where the caller has it already."""
    rows = _n_readings(spark, tables_dir) if rows is None else rows
    return cl.clean_readings(tables.readings(spark, tables_dir), rows=rows)


def fenced_rows(spark: SparkSession, tables_dir: str, fence: str = config.FENCE_PROJECT) -> DataFrame:
    """Clean rows inside their slot fences, on days that were open."""
    rows = _n_readings(spark, tables_dir)
    return cl.remove_outliers(clean_rows(spark, tables_dir, rows), fence, rows=rows)


def latest_ts(spark: SparkSession, tables_dir: str) -> dt.datetime:
    """The latest slot in the readings history (one scalar)."""
    return tables.readings(spark, tables_dir).agg(F.max("ts")).first()[0]


def _latest_year(spark: SparkSession, tables_dir: str) -> int:
    return latest_ts(spark, tables_dir).year


def _recent_years(spark: SparkSession, tables_dir: str, years: Iterable[int] | None) -> list[int]:
    if years is not None:
        return sorted(set(int(y) for y in years))
    last = _latest_year(spark, tables_dir)
    return [last - 1, last]


def _as_of(spark: SparkSession, tables_dir: str, as_of) -> dt.datetime:
    if as_of is None:
        return latest_ts(spark, tables_dir)
    if isinstance(as_of, str):
        return dt.datetime.fromisoformat(as_of)
    if isinstance(as_of, dt.datetime):
        return as_of
    return dt.datetime.combine(as_of, dt.time())

# ---------------------------------------------------------------- cleaning


def dedup_keep_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest stored row per (site_id, place, ts), values unchanged."""
    return cl.dedup_keep_last(tables.readings(spark, tables_dir), rows=_n_readings(spark, tables_dir))


def clean_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The input of every profile: latest row per slot, negatives set to 0, calendar fields."""
    return clean_rows(spark, tables_dir)


def slot_fences(spark: SparkSession, tables_dir: str, fence: str = config.FENCE_PROJECT) -> DataFrame:
    """Quartiles and outlier bounds per place, weekday and slot."""
    return cl.slot_fences(clean_rows(spark, tables_dir), fence)


def remove_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows without outliers (project fences) and without closed days."""
    return fenced_rows(spark, tables_dir)


def remove_outliers_tukey(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows without outliers by Tukey's fences and without closed days."""
    return fenced_rows(spark, tables_dir, config.FENCE_TUKEY)


def dead_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days treated as closed: every reading inside the fences is 0."""
    rows = _n_readings(spark, tables_dir)
    return cl.dead_days(clean_rows(spark, tables_dir, rows), rows=rows)


def opening_hours_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows inside their site's opening hours."""
    return cl.opening_hours_filter(clean_rows(spark, tables_dir), tables.opening_hours(spark, tables_dir))


def capacity_breaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows above a known capacity."""
    return cl.capacity_breaches(clean_rows(spark, tables_dir))

# ---------------------------------------------------------------- profiles


def hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned mean occupancy by weekday and half-hour slot."""
    return profiles.hourly_profile(fenced_rows(spark, tables_dir))


def daily_max_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily peak and rounded daily mean of cleaned readings."""
    return profiles.daily_max_mean(fenced_rows(spark, tables_dir))


def daily_series_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily max and mean as one long series with a measure label."""
    return profiles.daily_series_long(daily_max_mean(spark, tables_dir))


def year_markers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1 January of each year with cleaned data in ISO week 1."""
    return profiles.year_markers(fenced_rows(spark, tables_dir))


def slot_mean_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unfenced mean and median per slot with the place's peak and axis top."""
    return profiles.slot_mean_median(clean_rows(spark, tables_dir))


def robust_ceiling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact 0.992 quantile and 1.2 x max per place."""
    return profiles.robust_ceiling(clean_rows(spark, tables_dir))


def robust_ceiling_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based 0.992 quantile per place."""
    return profiles.robust_ceiling_approx(clean_rows(spark, tables_dir))


def slot_quartiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based quartiles per place, weekday and slot."""
    return profiles.slot_quartiles_approx(clean_rows(spark, tables_dir))


def available_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Years, periods and weekdays present per place."""
    return profiles.available_dimensions(clean_rows(spark, tables_dir))


def temporal_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The statistics page over all years."""
    return profiles.temporal_report(fenced_rows(spark, tables_dir))


def temporal_report_selected_years(spark: SparkSession, tables_dir: str,
                                   years: Iterable[int] | None = None) -> DataFrame:
    """The statistics page for chosen years (default: the latest two), cleaned on them alone."""
    ys = _recent_years(spark, tables_dir, years)
    rows = _n_readings(spark, tables_dir)
    chosen = clean_rows(spark, tables_dir, rows).where(profiles.in_years(ys))
    return profiles.temporal_report(cl.remove_outliers(chosen, rows=rows))


def season_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The season page over all years."""
    return profiles.season_report(fenced_rows(spark, tables_dir))


def season_report_selected_years(spark: SparkSession, tables_dir: str,
                                 years: Iterable[int] | None = None) -> DataFrame:
    """The season page for chosen years (default: the latest two), cleaned on them alone."""
    ys = _recent_years(spark, tables_dir, years)
    rows = _n_readings(spark, tables_dir)
    chosen = clean_rows(spark, tables_dir, rows).where(profiles.in_years(ys))
    return profiles.season_report(cl.remove_outliers(chosen, rows=rows))


def calendar_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The calendar page: day-of-year means and afternoon-minus-morning differences."""
    return profiles.calendar_report(fenced_rows(spark, tables_dir))


def crossfilter_profiles(spark: SparkSession, tables_dir: str, years: Iterable[int] | None = None,
                         months: Iterable[int] = (1, 2)) -> DataFrame:
    """Profiles for chosen years crossed with chosen months, without outlier removal."""
    ys = _recent_years(spark, tables_dir, years)
    return profiles.crossfilter_profiles(clean_rows(spark, tables_dir), ys, list(months))


def busiest_days_vs_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days ranked by their mean against the place's mean day."""
    return profiles.busiest_days_vs_mean(fenced_rows(spark, tables_dir))


def site_daily_peak(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The busiest slot of each site per day, from whole-site totals."""
    return profiles.site_daily_peak(profiles.site_slot_totals(clean_rows(spark, tables_dir)))


def occupancy_rate_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and peak share of capacity in use by weekday and half-hour slot."""
    return profiles.occupancy_rate_profile(fenced_rows(spark, tables_dir))


def site_slot_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-site head count per slot."""
    return profiles.site_slot_totals(clean_rows(spark, tables_dir))

# ---------------------------------------------------------------- trends


def annual_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly levels with a least-squares trend per place."""
    return trend.annual_report(fenced_rows(spark, tables_dir))


def annual_report_filtered(spark: SparkSession, tables_dir: str, year: int | None = None,
                           mode: str = "from", periods: Iterable[str] | None = None) -> DataFrame:
    """The annual page for one year ('only') or a year onward ('from') and chosen day periods,
    filtered before cleaning; each row carries the place's ceiling of 1.2 x max over the year
    rows.  Defaults: the year before the latest, onward, both periods."""
    y = year if year is not None else _latest_year(spark, tables_dir) - 1
    if mode not in ("only", "from"):
        raise ValueError(f"mode must be 'only' or 'from', got {mode!r}")
    ps = list(periods) if periods is not None else [config.MORNING, config.AFTERNOON]
    chosen = profiles.in_years([y]) if mode == "only" else F.col("ts") >= F.lit(dt.date(y, 1, 1))
    rows = _n_readings(spark, tables_dir)
    year_rows = dealt_by(clean_rows(spark, tables_dir, rows).where(chosen), "site_id", "place", rows=rows)
    # The ceiling is taken over the year rows before the period filter, as a window column, so
    # the history is read and de-duplicated once.
    year_rows = year_rows.withColumn(
        "ceiling", F.max("occupancy").over(Window.partitionBy("site_id", "place")) * config.CEILING_MAX_FACTOR)
    fenced = cl.remove_outliers(year_rows.where(F.col("period").isin(ps)), keep=("ceiling",), rows=rows)
    return trend.annual_report(fenced, carry=("ceiling",))


def monthly_trend(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None,
                  months: int = 24) -> DataFrame:
    """Least-squares trend of monthly cleaned means over the ``months`` calendar months ending
    with as_of's month (default: the date of the latest reading)."""
    day = _as_of(spark, tables_dir, as_of).date()
    first = day.year * 12 + day.month - 1 - (months - 1)
    start = dt.date(first // 12, first % 12 + 1, 1)
    rows = _n_readings(spark, tables_dir)
    chosen = clean_rows(spark, tables_dir, rows).where(
        (F.col("date") >= F.lit(start)) & (F.col("date") <= F.lit(day)))
    return trend.monthly_trend(cl.remove_outliers(chosen, rows=rows), first)

# ---------------------------------------------------------------- live page


def default_live_as_of(clean: DataFrame, weeks: int) -> dt.datetime | None:
    """The last slot of the latest day on which some place also has readings on the same weekday
    ``weeks`` weeks earlier, so that the look-back's first week is not empty.  Works on the
    distinct (place, date) pairs; returns one scalar."""
    days = clean.select("site_id", "place", "date").distinct()
    earlier = days.select("site_id", "place", F.date_add("date", 7 * weeks).alias("date"))
    latest_day = days.join(earlier, ["site_id", "place", "date"], "left_semi").agg(F.max("date")).first()[0]
    if latest_day is None:
        return None
    return clean.where(F.col("date") == F.lit(latest_day)).agg(F.max("ts")).first()[0]


def live_parameters(spark: SparkSession, tables_dir: str, as_of, weekday: int | None,
                    weeks: int) -> tuple[dt.datetime, int]:
    """(as_of, weekday) of the live page, with the data-derived defaults."""
    if as_of is None:
        at = default_live_as_of(clean_rows(spark, tables_dir), weeks) or latest_ts(spark, tables_dir)
    else:
        at = _as_of(spark, tables_dir, as_of)
    wd = at.weekday() if weekday is None else int(weekday)
    return at, wd


def lookback_baseline(spark: SparkSession, tables_dir: str, as_of=None, weekday: int | None = None,
                      weeks: int = 4) -> DataFrame:
    """Cleaned mean per slot of one weekday over the last ``weeks`` weeks (defaults: the latest
    day with a comparable day ``weeks`` weeks before, its weekday, 4 weeks)."""
    at, wd = live_parameters(spark, tables_dir, as_of, weekday, weeks)
    return compare.lookback_baseline(clean_rows(spark, tables_dir), at, wd, weeks)


def now_comparison(spark: SparkSession, tables_dir: str, as_of=None, weekday: int | None = None,
                   weeks: int = 4) -> DataFrame:
    """Today's curve against the look-back baseline, slot by slot (defaults as in
    ``lookback_baseline``)."""
    at, wd = live_parameters(spark, tables_dir, as_of, weekday, weeks)
    return compare.now_comparison(clean_rows(spark, tables_dir), at, wd, weeks)


def stored_now_comparison(spark: SparkSession, path: str, as_of: dt.datetime, weekday: int | None = None,
                          weeks: int = 4) -> DataFrame:
    """The live page's comparison from the history that ``build_history`` stored at ``path``.

    It reads the weeks of the look-back and no others, however long the history is."""
    start, _ = compare.lookback_bounds(as_of, weeks)
    rows = logs.read_stored_weeks(spark, f"{path}/readings", start, as_of)
    return compare.now_comparison(rows, as_of, as_of.weekday() if weekday is None else weekday, weeks)


def lookback_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each look-back would have predicted every place's days so far."""
    return backtest.lookback_backtest(clean_rows(spark, tables_dir))


def occupancy_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every place's next seven days, and the same forecast of its last seven beside what was counted."""
    return forecast.occupancy_forecast(clean_rows(spark, tables_dir), tables.opening_hours(spark, tables_dir))

# ---------------------------------------------------------------- reshaping


def weekday_hour_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekday by slot matrix of the hourly profile."""
    return reshape.weekday_hour_matrix(hourly_profile(spark, tables_dir))


def month_day_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month by day matrices of the calendar page."""
    return reshape.month_day_matrix(calendar_report(spark, tables_dir))


def readings_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per site and slot with every reporting place's occupancy."""
    return reshape.readings_wide(clean_rows(spark, tables_dir))

# ---------------------------------------------------------------- grid and gaps


def slot_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every 15 minutes of each site's opening hours."""
    return gaps.slot_calendar(tables.opening_hours(spark, tables_dir))


def resample_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each place's readings on a continuous 15-minute grid."""
    return gaps.resample_grid(clean_rows(spark, tables_dir))


def interpolate_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear interpolation of grid gaps, kept inside opening hours."""
    return gaps.interpolate_gaps(clean_rows(spark, tables_dir), tables.opening_hours(spark, tables_dir))


def backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid gaps filled from the next observed value."""
    return gaps.backfill(clean_rows(spark, tables_dir))


def missing_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing half-hour slots of the opening hours per place and week."""
    return gaps.missing_slots(clean_rows(spark, tables_dir), tables.opening_hours(spark, tables_dir))


def collection_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which an open site recorded nothing."""
    return visits.collection_outages(clean_rows(spark, tables_dir), tables.opening_hours(spark, tables_dir))


def visits_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits to each place per day, week and month."""
    return visits.visits_report(clean_rows(spark, tables_dir))


def cadence_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each place moved to quarter-hour sampling."""
    return gaps.cadence_periods(clean_rows(spark, tables_dir))

# ---------------------------------------------------------------- quality


def readings_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Defects per place found or fixed by the cleaning."""
    return quality.readings_quality_report(tables.readings(spark, tables_dir),
                                           tables.opening_hours(spark, tables_dir), rows=_n_readings(spark, tables_dir))


def place_lifetimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last readings of each place against its configured start."""
    return quality.place_lifetimes(clean_rows(spark, tables_dir), tables.places(spark, tables_dir))


def place_capacity_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slots at which each place's stored capacity changed."""
    return quality.place_capacity_changes(clean_rows(spark, tables_dir))


def unconfigured_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names and ids arriving in the data without configuration."""
    return quality.unconfigured_places(
        tables.readings(spark, tables_dir), tables.log_lines(spark, tables_dir),
        tables.snapshots(spark, tables_dir), tables.places(spark, tables_dir))

# ---------------------------------------------------------------- weekly logs


def validate_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log lines that cannot be loaded, with the reason."""
    return logs.validate_log_lines(tables.log_lines(spark, tables_dir))


def load_weekly_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings decoded from every loadable log line."""
    return logs.load_weekly_logs(tables.log_lines(spark, tables_dir))


def store_weekly_logs(spark: SparkSession, tables_dir: str, readings_path: str,
                      quarantine_path: str) -> DataFrame:
    """Loads every log line into a week-partitioned readings table (a rerun replaces the weeks it
    loads) and writes unloadable lines with their reason to ``quarantine_path``."""
    lines = tables.log_lines(spark, tables_dir)
    logs.validate_log_lines(lines).write.mode("overwrite").parquet(quarantine_path)
    logs.write_readings_by_week(logs.load_weekly_logs(lines), readings_path)
    return spark.read.parquet(readings_path)


def log_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row per landed log file."""
    return logs.log_file_inventory(tables.log_lines(spark, tables_dir))


def scan_week_range(spark: SparkSession, tables_dir: str, start: int = 1, end: int = 4,
                    reverse: bool = False) -> DataFrame:
    """Lines of the files at positions [start, end) of each site's name-ordered list."""
    return logs.scan_week_range(tables.log_lines(spark, tables_dir), start, end, reverse)


def scan_latest_weeks(spark: SparkSession, tables_dir: str, top: int = 2) -> DataFrame:
    """Lines of each site's ``top`` newest files."""
    return logs.scan_latest_weeks(tables.log_lines(spark, tables_dir), top)


def rebuild_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line timestamps under the ISO and Monday-first week rules."""
    return logs.rebuild_timestamp(tables.log_lines(spark, tables_dir))


def export_weekly_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The readings history as weekly log lines in the collector's format."""
    return logs_export(cl.dedup_keep_last(tables.readings(spark, tables_dir)),
                       tables.places(spark, tables_dir))


def store_exported_logs(spark: SparkSession, tables_dir: str, folder: str, prefix: str = "log") -> None:
    """Writes the exported lines as one headerless CSV file per site and ISO week, in time order."""
    lines = export_weekly_logs(spark, tables_dir).withColumn("file_name", weekly_files.weekly_file_name(prefix))
    weekly_files.write_weekly_files(lines, folder, "ts")


def load_weekly_folder(spark: SparkSession, folder: str, quarantine_path: str | None = None,
                       week_rule: str = "iso") -> DataFrame:
    """Readings of a folder of weekly CSV files, each with its file and line.

    ``week_rule`` is 'iso', or 'monday_first' where week 1 begins on the year's first Monday.  Records
    that cannot be loaded are stored in ``quarantine_path`` with the reason.
    """
    records = weekly_files.read_weekly_files(spark, folder)
    weekly_files.unloadable_records(records, week_rule).write.mode("overwrite").parquet(
        quarantine_path or scratch_path(spark, "quarantine"))
    return weekly_files.load_records(records, week_rule)


def restore_weekly_archive(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Archives the readings history as weekly CSV files and rebuilds it from those files alone."""
    folder = folder or scratch_path(spark, "archive")
    store_exported_logs(spark, tables_dir, folder)
    restored = weekly_files.load_records(weekly_files.read_weekly_files(spark, folder))
    return weekly_files.with_file_week(restored).drop("file_name", "line_no")


def logs_export(latest: DataFrame, places: DataFrame) -> DataFrame:
    """Log lines, one per (site_id, ts), from de-duplicated readings and the place order."""
    order = places.select("site_id", "place", "place_id")
    rows = latest.join(order, ["site_id", "place"], "left")
    four = F.col("entries").isNotNull() & F.col("exits").isNotNull()
    value = F.when(four, python_tuple(F.col("occupancy"), F.col("capacity"), F.col("entries"), F.col("exits"))) \
        .otherwise(python_tuple(F.col("occupancy"), F.col("capacity")))
    entry = F.struct(F.col("place_id").isNull().alias("_unknown"), F.col("place_id"), F.col("place"),
                     python_str_literal("place").alias("key"), value.alias("value"))
    lines = rows.groupBy("site_id", "ts").agg(F.array_sort(F.collect_list(entry)).alias("_e"))
    d = F.to_date("ts")
    return lines.select(
        "site_id", "ts", cal.iso_year(d).alias("iso_year"), cal.iso_week(d).alias("iso_week"),
        cal.weekday_name(cal.weekday("ts")).alias("day"), cal.hhmm("ts").alias("time"),
        dict_literal(F.col("_e")).alias("payload"))

# ---------------------------------------------------------------- snapshots


def normalize_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One reading per snapshot and configured place."""
    return snaps.normalize_snapshots(tables.snapshots(spark, tables_dir), tables.places(spark, tables_dir))


def complete_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each snapshot reports every configured place."""
    return snaps.complete_snapshots(tables.snapshots(spark, tables_dir), tables.places(spark, tables_dir))


def collect_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly log lines from complete snapshots."""
    return snaps.collect_snapshots(tables.snapshots(spark, tables_dir), tables.places(spark, tables_dir)) \
        .drop("ts")


def store_collected_snapshots(spark: SparkSession, tables_dir: str, path: str, prefix: str = "log") -> DataFrame:
    """Adds one log line per complete snapshot to its site's file for the ISO week, in seq order, and
    returns the counts of written, incomplete and malformed snapshots.

    ``path/lines`` keeps every line with its seq, and ``path/files`` the weekly CSV files made from them.
    Lines that are stored already are not added again, so a rerun changes nothing."""
    snapshots, places = tables.snapshots(spark, tables_dir), tables.places(spark, tables_dir)
    lines = snaps.collect_snapshots(snapshots, places).withColumn("file_name", weekly_files.weekly_file_name(prefix))
    stored = merge.stored_batches(spark, f"{path}/lines")
    batch, new = 0, lines
    if stored is not None:
        batch, new = stored.agg(F.max("batch")).first()[0] + 1, lines.join(stored.select("seq"), "seq", "left_anti")
    merge.append_batch(new, f"{path}/lines", batch)
    # Every file of this delivery is written whole, also where an earlier run stopped before it came to that.
    files = ["site_id", "file_name"]
    stored = merge.stored_batches(spark, f"{path}/lines")
    touched = stored.join(lines.select(*files).distinct(), files, "left_semi")
    weekly_files.write_weekly_files(touched, f"{path}/files", "seq")
    return snaps.collect_summary(snapshots, places)


def store_upserted_readings(spark: SparkSession, tables_dir: str, path: str) -> DataFrame:
    """Adds the readings of complete snapshots to the stored history at ``path`` (which starts as the
    readings history) and returns its latest rows.

    A delivery is known by its highest seq: a rerun stores the same batch again, and other deliveries stay."""
    cols = ["site_id", "place", "ts", "occupancy", "capacity", "entries", "exits", "seq", "received_at"]
    if merge.stored_batches(spark, path) is None:
        merge.append_batch(tables.readings(spark, tables_dir).select(*cols), path, 0)
    snapshots = tables.snapshots(spark, tables_dir)
    newest = snapshots.agg(F.max("seq")).first()[0]
    if newest is not None:
        new = snaps.complete_readings(snapshots, tables.places(spark, tables_dir)).withColumnRenamed("fetched_at", "received_at")
        merge.append_batch(new.select(*cols), path, newest + 1)
    return merge.stored_readings(spark, path).select(*cols)


def upsert_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The readings history merged with the complete snapshots, highest seq per key."""
    new = snaps.complete_readings(tables.snapshots(spark, tables_dir), tables.places(spark, tables_dir)) \
        .withColumnRenamed("fetched_at", "received_at")
    return merge.upsert_readings(tables.readings(spark, tables_dir), new)

# ---------------------------------------------------------------- the whole history


def build_history(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """One history of every site from weekly logs, stored readings and API snapshots.

    Stores it by ISO week in ``path/readings``, and in ``path/quarantine`` the log lines and snapshots
    that cannot be read, with the reason; returns the stored history.  A rerun replaces the weeks it
    loads.  Without ``path`` a new folder below the checkpoint folder is taken.
    """
    path = path or scratch_path(spark, "history")
    lines, snapshots = tables.log_lines(spark, tables_dir), tables.snapshots(spark, tables_dir)
    merge.unreadable_input(lines, snapshots).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("source").parquet(f"{path}/quarantine")
    history = merge.combined_history(
        logs.load_weekly_logs(lines), tables.readings(spark, tables_dir),
        snaps.complete_readings(snapshots, tables.places(spark, tables_dir)))
    logs.write_readings_by_week(history, f"{path}/readings")
    return spark.read.parquet(f"{path}/readings").select(history.columns)
