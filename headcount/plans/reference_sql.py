"""Reference SQL (DuckDB dialect) for queries whose result SQL can state exactly.

Tables are registered as views under their names.  The statements are an independent
formulation used by the tests to check the Spark jobs; they are not used by the jobs.
"""

from __future__ import annotations

# A payload in this dialect, for names without escapes: {'name': (1, 2), "name": (1, 2, 3, 4)}.
_QUOTED = """(?:'[^'\\\\]*'|"[^"\\\\]*")"""
_NUMBERS = r"-?[0-9]+\s*,\s*-?[0-9]+\s*(?:,\s*-?[0-9]+\s*,\s*-?[0-9]+\s*)?,?\s*"
_PAIR = rf"{_QUOTED}\s*:\s*\(\s*{_NUMBERS}\)"
_PAYLOAD = rf"\s*\{{\s*(?:{_PAIR}(?:\s*,\s*{_PAIR})*\s*,?)?\s*\}}\s*"
_ENTRY_GROUPS = rf"({_QUOTED})\s*:\s*\(([^)]*)\)"

def _half_even(num: str, den: str) -> str:
    """SQL for num / den rounded half to even to 2 decimals, in exact integer arithmetic."""
    a = f"(CAST({num} AS HUGEINT) * 100 * sign({den}))"
    d = f"abs(CAST({den} AS HUGEINT))"
    r = f"((({a}) % ({d}) + ({d})) % ({d}))"
    q = f"((({a}) - {r}) // ({d}))"
    return (f"(CAST(CASE WHEN 2 * {r} > {d} OR (2 * {r} = {d} AND {q} % 2 <> 0) "
            f"THEN {q} + 1 ELSE {q} END AS DOUBLE) / 100)")


def _fit(y: str) -> str:
    """Select list fragment: exact least-squares sums of ``y`` on x over the place."""
    w = "OVER (PARTITION BY site_id, place)"
    return (f"count(*) {w} AS n, sum(x) {w} AS sx, sum({y}) {w} AS sy, "
            f"sum(x * {y}) {w} AS sxy, sum(x * x) {w} AS sxx")


_DEN = "(n * sxx - sx * sx)"
_SLOPE = f"CASE WHEN {_DEN} = 0 THEN 0.0 ELSE {_half_even('n * sxy - sx * sy', _DEN)} END"


def _trend(y: str) -> str:
    return (f"CASE WHEN {_DEN} = 0 THEN {_half_even('sy', 'n')} ELSE "
            f"{_half_even(f'sy * {_DEN} + (n * sxy - sx * sy) * (n * x - sx)', f'n * {_DEN}')} END")


# Latest stored row per (site_id, place, ts).
LATEST = """
latest AS (
  SELECT * FROM readings
  QUALIFY row_number() OVER (PARTITION BY site_id, place, ts ORDER BY seq DESC) = 1
)"""

# Clean rows: latest row, negatives clamped, calendar fields.
CLEAN = LATEST + """,
clean AS (
  SELECT site_id, place, ts,
         CASE WHEN occupancy < 0 THEN 0 ELSE occupancy END AS occupancy,
         capacity, entries, exits, seq,
         CAST(ts AS DATE) AS date,
         CAST(isoyear(ts) AS INTEGER) AS iso_year,
         CAST(week(ts) AS INTEGER) AS iso_week,
         CAST(isodow(ts) - 1 AS INTEGER) AS weekday,
         CAST(hour(ts) * 60 + minute(ts) AS INTEGER) AS slot,
         CASE WHEN hour(ts) >= 15 THEN 'Tarde' ELSE 'Mañana' END AS period
  FROM latest
)"""


def _fenced_on(base: str, spread: str = "1.5 * f.q1") -> str:
    """Clean rows, a ``base`` CTE selected from them, and its fences, kept rows and fenced rows."""
    return CLEAN + f""",
base AS ({base}),
fences AS (
  SELECT site_id, place, weekday, slot, count(*) AS n,
         quantile_cont(occupancy, 0.25) AS q1, quantile_cont(occupancy, 0.75) AS q3
  FROM base WHERE occupancy IS NOT NULL GROUP BY ALL
),
inside AS (
  SELECT c.* FROM base c JOIN fences f USING (site_id, place, weekday, slot)
  WHERE c.occupancy BETWEEN f.q1 - {spread} AND f.q3 + {spread}
),
live AS (
  SELECT site_id, place, date FROM inside GROUP BY ALL HAVING avg(occupancy) > 0
),
fenced AS (
  SELECT i.* FROM inside i SEMI JOIN live USING (site_id, place, date)
)"""


def _fenced(spread: str) -> str:
    return _fenced_on("SELECT * FROM clean", spread)


FENCED = _fenced("1.5 * f.q1")
FENCED_TUKEY = _fenced("1.5 * (f.q3 - f.q1)")

DEDUP_KEEP_LAST_SQL = "WITH" + LATEST + " SELECT * FROM latest"

CLEAN_READINGS_SQL = "WITH" + CLEAN + " SELECT * FROM clean"

SLOT_FENCES_SQL = "WITH" + CLEAN + """
SELECT site_id, place, weekday, slot, count(*) AS n,
       quantile_cont(occupancy, 0.25) AS q1, quantile_cont(occupancy, 0.75) AS q3,
       quantile_cont(occupancy, 0.25) - 1.5 * quantile_cont(occupancy, 0.25) AS lower,
       quantile_cont(occupancy, 0.75) + 1.5 * quantile_cont(occupancy, 0.25) AS upper
FROM clean WHERE occupancy IS NOT NULL GROUP BY ALL"""

REMOVE_OUTLIERS_SQL = "WITH" + FENCED + " SELECT * FROM fenced"

REMOVE_OUTLIERS_TUKEY_SQL = "WITH" + FENCED_TUKEY + " SELECT * FROM fenced"

DEAD_DAYS_SQL = "WITH" + FENCED + """,
kept AS (SELECT site_id, place, date, count(*) AS rows, avg(occupancy) AS m FROM inside GROUP BY ALL),
alld AS (SELECT site_id, place, date, count(*) AS all_rows FROM clean WHERE occupancy IS NOT NULL GROUP BY ALL)
SELECT k.site_id, k.place, k.date, k.rows, a.all_rows
FROM kept k JOIN alld a USING (site_id, place, date) WHERE k.m <= 0"""

OPENING_HOURS_FILTER_SQL = "WITH" + CLEAN + """
SELECT c.* FROM clean c
WHERE EXISTS (SELECT 1 FROM opening_hours o WHERE o.site_id = c.site_id AND o.weekday = c.weekday
              AND c.slot BETWEEN o.open_slot AND o.close_slot)"""

CAPACITY_BREACHES_SQL = "WITH" + CLEAN + """
SELECT site_id, place, ts, occupancy, capacity, occupancy / capacity AS ratio
FROM clean WHERE capacity > 0 AND occupancy > capacity"""

HOURLY_PROFILE_SQL = "WITH" + FENCED + """
SELECT site_id, place, weekday, slot, count(*) AS rows,
       CAST(round_even(avg(occupancy), 0) AS BIGINT) AS mean_occupancy
FROM fenced WHERE minute(ts) NOT IN (15, 45) GROUP BY ALL"""

DAILY_MAX_MEAN_SQL = "WITH" + FENCED + """
SELECT site_id, place, date, count(*) AS rows, max(occupancy) AS daily_max,
       CAST(round_even(avg(occupancy), 0) AS BIGINT) AS daily_mean
FROM fenced GROUP BY ALL"""

DAILY_SERIES_LONG_SQL = "WITH" + FENCED + """,
d AS (SELECT site_id, place, date, max(occupancy) AS daily_max,
             CAST(round_even(avg(occupancy), 0) AS BIGINT) AS daily_mean FROM fenced GROUP BY ALL)
SELECT site_id, place, date, 'max' AS measure, CAST(daily_max AS BIGINT) AS value, daily_max, daily_mean FROM d
UNION ALL
SELECT site_id, place, date, 'mean', daily_mean, daily_max, daily_mean FROM d"""

YEAR_MARKERS_SQL = "WITH" + FENCED + """
SELECT DISTINCT site_id, place, iso_year AS year, make_date(iso_year, 1, 1) AS marker
FROM fenced WHERE iso_week = 1"""

SLOT_MEAN_MEDIAN_SQL = "WITH" + CLEAN + """,
s AS (SELECT site_id, place, weekday, slot, avg(occupancy) AS mean_occupancy,
             quantile_cont(occupancy, 0.5) AS median_occupancy
      FROM clean WHERE occupancy IS NOT NULL GROUP BY ALL)
SELECT *, max(greatest(mean_occupancy, median_occupancy)) OVER (PARTITION BY site_id, place) AS peak,
       CAST(ceil(max(greatest(mean_occupancy, median_occupancy)) OVER (PARTITION BY site_id, place) / 20) * 20 AS BIGINT) AS axis_top
FROM s"""

ROBUST_CEILING_SQL = "WITH" + CLEAN + """
SELECT site_id, place, quantile_cont(occupancy, 0.992) AS q992, max(occupancy) * 1.2 AS max_ceiling
FROM clean WHERE occupancy IS NOT NULL GROUP BY ALL"""

SITE_SLOT_TOTALS_SQL = "WITH" + CLEAN + """
SELECT site_id, ts, CAST(sum(occupancy) AS BIGINT) AS total, count(*) AS places
FROM clean WHERE occupancy IS NOT NULL GROUP BY ALL"""

TEMPORAL_REPORT_SQL = "WITH" + FENCED + """,
r AS (SELECT *, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month FROM fenced)
SELECT site_id, place, grouping, year, month,
       ['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto', 'Septiembre',
        'Octubre', 'Noviembre', 'Diciembre'][month] AS month_name,
       weekday,
       ['Lunes', 'Martes', 'Miércoles', 'Jueves', 'Viernes', 'Sábado', 'Domingo'][weekday + 1] AS weekday_name,
       period, slot, mean_occupancy
FROM (
SELECT site_id, place, 'month' AS grouping, year, month, NULL::INTEGER AS weekday, NULL::VARCHAR AS period,
       NULL::INTEGER AS slot, CAST(round_even(avg(occupancy), 0) AS BIGINT) AS mean_occupancy
FROM r GROUP BY site_id, place, year, month
UNION ALL
SELECT site_id, place, 'weekday', year, NULL, weekday, NULL, NULL, CAST(round_even(avg(occupancy), 0) AS BIGINT)
FROM r GROUP BY site_id, place, weekday, year
UNION ALL
SELECT site_id, place, 'period', year, NULL, NULL, period, NULL, CAST(round_even(avg(occupancy), 0) AS BIGINT)
FROM r GROUP BY site_id, place, year, period
UNION ALL
SELECT site_id, place, 'hour', NULL, NULL, weekday, NULL, slot, CAST(round_even(avg(occupancy), 0) AS BIGINT)
FROM r WHERE minute(ts) NOT IN (15, 45) GROUP BY site_id, place, weekday, slot
)"""

SEASON_REPORT_SQL = "WITH" + FENCED + """,
r AS (SELECT *, CAST(year(ts) AS INTEGER) AS year,
        CASE WHEN ts <= make_timestamp(year(ts), 3, 20, 0, 0, 0) THEN 'Invierno'
             WHEN ts <= make_timestamp(year(ts), 6, 21, 0, 0, 0) THEN 'Primavera'
             WHEN ts <= make_timestamp(year(ts), 9, 23, 0, 0, 0) THEN 'Verano'
             WHEN ts <= make_timestamp(year(ts), 12, 21, 0, 0, 0) THEN 'Otoño'
             ELSE 'Invierno' END AS season
      FROM fenced)
SELECT site_id, place, 'weekday' AS grouping, season, weekday, NULL::INTEGER AS year, NULL::VARCHAR AS period,
       CAST(round_even(avg(occupancy), 0) AS BIGINT) AS mean_occupancy
FROM r GROUP BY site_id, place, weekday, season
UNION ALL
SELECT site_id, place, 'year', season, NULL, year, NULL, CAST(round_even(avg(occupancy), 0) AS BIGINT)
FROM r GROUP BY site_id, place, season, year
UNION ALL
SELECT site_id, place, 'period', season, NULL, NULL, period, CAST(round_even(avg(occupancy), 0) AS BIGINT)
FROM r GROUP BY site_id, place, season, period"""

CALENDAR_REPORT_SQL = "WITH" + FENCED + """,
pm AS (SELECT site_id, place, CAST(month(ts) AS INTEGER) AS month, CAST(day(ts) AS INTEGER) AS day, period,
              CAST(round_even(avg(occupancy), 0) AS BIGINT) AS pm
       FROM fenced GROUP BY ALL),
d AS (SELECT site_id, place, month, day, CAST(round_even(avg(pm), 0) AS BIGINT) AS day_mean,
             CAST(coalesce(max(pm) FILTER (WHERE period = 'Tarde') - max(pm) FILTER (WHERE period = 'Mañana'), 0) AS BIGINT) AS difference
      FROM pm GROUP BY ALL)
SELECT *, max(abs(difference)) OVER (PARTITION BY site_id, place) AS max_abs_difference FROM d"""

ANNUAL_REPORT_SQL = "WITH" + FENCED + """,
d AS (SELECT site_id, place, date, max(occupancy) AS mx, round_even(avg(occupancy), 0) AS mn
      FROM fenced GROUP BY ALL),
w AS (SELECT site_id, place, CAST(isoyear(date) AS INTEGER) AS iso_year, CAST(week(date) AS INTEGER) AS iso_week,
             max(date) AS week_date, count(*) AS days,
             CAST(round_even((sum(mx) + sum(mn)) / (2.0 * count(*)), 0) AS BIGINT) AS weekly_level
      FROM d GROUP BY ALL),
x AS (SELECT *, row_number() OVER (PARTITION BY site_id, place ORDER BY iso_year, iso_week) - 1 AS x FROM w),
f AS (SELECT *, """ + _fit("weekly_level") + """ FROM x)
SELECT site_id, place, iso_year, iso_week, week_date, days, weekly_level,
       """ + _trend("weekly_level") + """ AS trend,
       """ + _SLOPE + """ AS slope
FROM f"""

BUSIEST_DAYS_VS_MEAN_SQL = "WITH" + FENCED + """,
d AS (SELECT site_id, place, date, avg(occupancy) AS day_mean FROM fenced GROUP BY ALL),
p AS (SELECT *, avg(day_mean) OVER (PARTITION BY site_id, place) AS place_mean FROM d),
r AS (SELECT *, CASE WHEN place_mean <> 0 THEN day_mean / place_mean END AS ratio FROM p)
SELECT *, CAST(row_number() OVER (PARTITION BY site_id, place ORDER BY ratio DESC NULLS LAST, date) AS INTEGER) AS rank
FROM r"""

AVAILABLE_DIMENSIONS_SQL = "WITH" + CLEAN + """
SELECT site_id, place,
       list_sort(list_distinct(list(CAST(year(ts) AS INTEGER))), 'DESC') AS years,
       list_sort(list_distinct(list(period))) AS periods,
       list_sort(list_distinct(list(weekday))) AS weekdays
FROM clean GROUP BY ALL"""

SLOT_CALENDAR_SQL = """
WITH oh AS (SELECT DISTINCT site_id, weekday, open_slot, close_slot FROM opening_hours),
s AS (SELECT site_id, weekday, CAST(unnest(range(open_slot, close_slot + 1, 15)) AS INTEGER) AS slot FROM oh)
SELECT *, count(*) OVER (PARTITION BY site_id) AS slots_per_week FROM s"""

MISSING_SLOTS_SQL = "WITH" + CLEAN + """,
oh AS (SELECT DISTINCT site_id, weekday, open_slot, close_slot FROM opening_hours),
exp AS (SELECT site_id, CAST(sum((close_slot - open_slot) // 30 + 1) AS BIGINT) AS expected FROM oh GROUP BY ALL),
obs AS (SELECT c.site_id, c.place, c.iso_year, c.iso_week, count(*) AS observed
        FROM clean c JOIN oh o ON o.site_id = c.site_id AND o.weekday = c.weekday
        WHERE c.slot BETWEEN o.open_slot AND o.close_slot AND (c.slot - o.open_slot) % 30 = 0
        GROUP BY ALL),
wk AS (SELECT DISTINCT site_id, place, iso_year, iso_week FROM clean)
SELECT wk.*, coalesce(exp.expected, 0) AS expected, coalesce(obs.observed, 0) AS observed,
       coalesce(exp.expected, 0) - coalesce(obs.observed, 0) AS missing
FROM wk LEFT JOIN obs USING (site_id, place, iso_year, iso_week) LEFT JOIN exp USING (site_id)"""

PLACE_LIFETIMES_SQL = "WITH" + CLEAN + """
SELECT c.site_id, c.place, min(c.ts) AS first_ts, max(c.ts) AS last_ts, count(DISTINCT c.date) AS days,
       count(*) AS rows, any_value(p.active_from) AS active_from,
       count(*) FILTER (WHERE c.ts < p.active_from) AS before_active
FROM clean c LEFT JOIN places p ON p.site_id = c.site_id AND p.place = c.place
GROUP BY c.site_id, c.place"""

OCCUPANCY_RATE_PROFILE_SQL = "WITH" + FENCED + """
SELECT site_id, place, weekday, slot, count(*) AS rows,
       avg(occupancy / capacity) AS mean_rate, max(occupancy / capacity) AS peak_rate
FROM fenced WHERE capacity > 0 AND minute(ts) NOT IN (15, 45) GROUP BY ALL"""

PLACE_CAPACITY_CHANGES_SQL = "WITH" + CLEAN + """,
k AS (SELECT site_id, place, ts, capacity,
             lag(capacity) OVER (PARTITION BY site_id, place ORDER BY ts) AS previous_capacity
      FROM clean WHERE capacity > 0)
SELECT site_id, place, ts, previous_capacity, capacity FROM k
WHERE previous_capacity IS NOT NULL AND previous_capacity <> capacity"""

SITE_DAILY_PEAK_SQL = "WITH" + CLEAN + """,
t AS (SELECT site_id, ts, CAST(sum(occupancy) AS BIGINT) AS total, count(*) AS places
      FROM clean WHERE occupancy IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY site_id, CAST(ts AS DATE) ORDER BY total DESC, ts) AS rn FROM t)
SELECT site_id, CAST(ts AS DATE) AS date, total AS peak_total, ts AS peak_ts, places FROM r WHERE rn = 1"""

VISITS_REPORT_SQL = "WITH" + CLEAN + """,
d AS (SELECT site_id, place, date, max(entries) AS i, max(exits) AS o FROM clean
      WHERE entries IS NOT NULL AND exits IS NOT NULL GROUP BY ALL),
g AS (SELECT *, 'day' AS grouping, date AS period_start FROM d
      UNION ALL SELECT *, 'week', CAST(date_trunc('week', date) AS DATE) FROM d
      UNION ALL SELECT *, 'month', CAST(date_trunc('month', date) AS DATE) FROM d)
SELECT site_id, place, grouping, period_start, count(*) AS days, CAST(sum(i) AS BIGINT) AS visits,
       CAST(sum(o) AS BIGINT) AS departures, CAST(sum(i) - sum(o) AS BIGINT) AS balance
FROM g GROUP BY site_id, place, grouping, period_start"""

# Every opening slot of every site with whether it was recorded; runs of missed ones share a count.
COLLECTION_OUTAGES_SQL = """WITH seen AS (SELECT DISTINCT site_id, ts FROM readings),
span AS (SELECT site_id, min(ts) AS lo, max(ts) AS hi FROM seen GROUP BY site_id),
dates AS (SELECT site_id, lo, hi, unnest(generate_series(date_trunc('day', lo), date_trunc('day', hi), INTERVAL 1 DAY)) AS d FROM span),
hours AS (SELECT DISTINCT site_id, weekday, open_slot, close_slot FROM opening_hours),
opened AS (SELECT dates.site_id, lo, hi, d, unnest(range(open_slot, close_slot + 1, 30)) AS slot
           FROM dates JOIN hours ON hours.site_id = dates.site_id AND hours.weekday = isodow(d) - 1),
grid AS (SELECT site_id, CAST(d + to_minutes(slot) AS TIMESTAMP) AS ts, lo, hi FROM opened),
marked AS (SELECT grid.site_id, grid.ts, seen.ts IS NULL AS missed,
                  count(seen.ts) OVER (PARTITION BY grid.site_id ORDER BY grid.ts) AS run
           FROM grid LEFT JOIN seen ON seen.site_id = grid.site_id AND seen.ts = grid.ts
           WHERE grid.ts BETWEEN lo AND hi)
SELECT site_id, min(ts) AS first_missed, max(ts) AS last_missed, count(*) AS missed_slots,
       count(DISTINCT CAST(ts AS DATE)) AS days
FROM marked WHERE missed GROUP BY site_id, run"""

ALL = {
    "visits_report": VISITS_REPORT_SQL,
    "collection_outages": COLLECTION_OUTAGES_SQL,
    "site_daily_peak": SITE_DAILY_PEAK_SQL,
    "place_capacity_changes": PLACE_CAPACITY_CHANGES_SQL,
    "dedup_keep_last": DEDUP_KEEP_LAST_SQL,
    "clean_readings": CLEAN_READINGS_SQL,
    "slot_fences": SLOT_FENCES_SQL,
    "remove_outliers": REMOVE_OUTLIERS_SQL,
    "remove_outliers_tukey": REMOVE_OUTLIERS_TUKEY_SQL,
    "dead_days": DEAD_DAYS_SQL,
    "opening_hours_filter": OPENING_HOURS_FILTER_SQL,
    "capacity_breaches": CAPACITY_BREACHES_SQL,
    "hourly_profile": HOURLY_PROFILE_SQL,
    "daily_max_mean": DAILY_MAX_MEAN_SQL,
    "daily_series_long": DAILY_SERIES_LONG_SQL,
    "year_markers": YEAR_MARKERS_SQL,
    "slot_mean_median": SLOT_MEAN_MEDIAN_SQL,
    "robust_ceiling": ROBUST_CEILING_SQL,
    "site_slot_totals": SITE_SLOT_TOTALS_SQL,
    "temporal_report": TEMPORAL_REPORT_SQL,
    "season_report": SEASON_REPORT_SQL,
    "calendar_report": CALENDAR_REPORT_SQL,
    "annual_report": ANNUAL_REPORT_SQL,
    "busiest_days_vs_mean": BUSIEST_DAYS_VS_MEAN_SQL,
    "available_dimensions": AVAILABLE_DIMENSIONS_SQL,
    "slot_calendar": SLOT_CALENDAR_SQL,
    "missing_slots": MISSING_SLOTS_SQL,
    "place_lifetimes": PLACE_LIFETIMES_SQL,
    "occupancy_rate_profile": OCCUPANCY_RATE_PROFILE_SQL,
}

# ---------------------------------------------------------------- weekly log lines



def _lit(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


_WEEKDAYS = "['monday', 'tuesday', 'wednesday', 'thursday', 'friday', 'saturday', 'sunday']"

# Log lines with year, week, reason (first failing check) and ts (when file, day and time are valid).
PARSED_LINES = f"""
lp AS (
  SELECT *, string_split(split_part(regexp_extract(file_name, '([^/]*)$', 1), '.', 1), '_') AS _f
  FROM log_lines
),
lq AS (
  SELECT *,
    (len(_f) = 4 AND regexp_full_match(_f[2], '[0-9]+') AND regexp_full_match(_f[4], '[0-9]+')
     AND coalesce(TRY_CAST(_f[2] AS INTEGER) BETWEEN 1 AND 9998, false)
     AND TRY_CAST(_f[4] AS INTEGER) IS NOT NULL) AS _file_ok,
    list_position({_WEEKDAYS}, day) - 1 AS _wd,
    coalesce(regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]'), false) AS _time_ok,
    coalesce(regexp_full_match(payload, {_lit(_PAYLOAD)}), false) AS _payload_ok
  FROM lp
),
parsed AS (
  SELECT line_id, site_id, file_name, line_no, day, time, payload, _payload_ok,
    CASE WHEN _file_ok THEN CAST(_f[2] AS INTEGER) END AS year,
    CASE WHEN _file_ok THEN CAST(_f[4] AS INTEGER) END AS week,
    CASE WHEN NOT _file_ok THEN 'bad_file_name'
         WHEN _wd IS NULL THEN 'bad_day'
         WHEN NOT _time_ok THEN 'bad_time'
         WHEN payload IS NULL THEN 'null_payload'
         WHEN NOT _payload_ok THEN 'bad_payload' END AS reason,
    CASE WHEN _file_ok AND _wd IS NOT NULL AND _time_ok THEN
      CAST(date_trunc('week', make_date(CAST(_f[2] AS INTEGER), 1, 4)) AS TIMESTAMP)
      + to_days(7 * (CAST(_f[4] AS INTEGER) - 1) + _wd)
      + to_minutes(CAST(substr(time, 1, 2) AS INTEGER) * 60 + CAST(substr(time, 4, 2) AS INTEGER))
    END AS ts
  FROM lq
)"""

# Entries of the winning line per (site_id, file_name, ts), then one row per (site_id, place, ts).
LOADED = PARSED_LINES + f""",
winners AS (
  SELECT * FROM parsed WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY site_id, file_name, ts ORDER BY line_no DESC, line_id DESC) = 1
),
entries AS (
  SELECT site_id, ts, line_id,
         unnest(regexp_extract_all(payload, {_lit(_ENTRY_GROUPS)}, 1)) AS _q,
         unnest(regexp_extract_all(payload, {_lit(_ENTRY_GROUPS)}, 2)) AS _t,
         unnest(range(len(regexp_extract_all(payload, {_lit(_ENTRY_GROUPS)}, 1)))) AS _pos
  FROM winners
),
vals AS (
  SELECT site_id, ts, line_id, _pos, _q[2:len(_q) - 1] AS place,
         list_filter(string_split(_t, ','), lambda x: trim(x) <> '') AS _v
  FROM entries
),
loaded AS (
  SELECT site_id, place, ts,
         CASE WHEN TRY_CAST(trim(_v[1]) AS INTEGER) < 0 THEN 0 ELSE TRY_CAST(trim(_v[1]) AS INTEGER) END AS occupancy,
         TRY_CAST(trim(_v[2]) AS INTEGER) AS capacity,
         TRY_CAST(trim(_v[3]) AS INTEGER) AS entries,
         TRY_CAST(trim(_v[4]) AS INTEGER) AS exits,
         line_id AS seq, len(_v) AS _size
  FROM vals
  QUALIFY row_number() OVER (PARTITION BY site_id, place, ts ORDER BY line_id DESC, _pos DESC) = 1
)"""

_CALENDAR = """CAST(ts AS DATE) AS date, CAST(isoyear(ts) AS INTEGER) AS iso_year,
       CAST(week(ts) AS INTEGER) AS iso_week, CAST(isodow(ts) - 1 AS INTEGER) AS weekday,
       CAST(hour(ts) * 60 + minute(ts) AS INTEGER) AS slot,
       CASE WHEN hour(ts) >= 15 THEN 'Tarde' ELSE 'Mañana' END AS period"""

VALIDATE_LOG_LINES_SQL = "WITH" + PARSED_LINES + """
SELECT line_id, site_id, file_name, line_no, reason FROM parsed WHERE reason IS NOT NULL"""

LOAD_WEEKLY_LOGS_SQL = "WITH" + LOADED + f"""
SELECT site_id, place, ts, occupancy, capacity, entries, exits, seq, {_CALENDAR} FROM loaded"""

LOG_FILE_INVENTORY_SQL = "WITH" + PARSED_LINES + f""",
ent AS (
  SELECT site_id, file_name,
         unnest(regexp_extract_all(payload, {_lit(_ENTRY_GROUPS)}, 1)) AS _q,
         unnest(regexp_extract_all(payload, {_lit(_ENTRY_GROUPS)}, 2)) AS _t
  FROM parsed WHERE _payload_ok
),
ent2 AS (
  SELECT site_id, file_name, _q[2:len(_q) - 1] AS place,
         CAST(len(list_filter(string_split(_t, ','), lambda x: trim(x) <> '')) AS INTEGER) AS size
  FROM ent
),
per_file AS (
  SELECT site_id, file_name, max(year) AS year, max(week) AS week, count(*) AS lines,
         count(*) FILTER (WHERE reason IS NOT NULL) AS bad_lines,
         min(ts) AS first_slot, max(ts) AS last_slot
  FROM parsed GROUP BY ALL
),
rep AS (
  SELECT site_id, file_name, count(*) AS repeated_slots FROM (
    SELECT site_id, file_name, day, time FROM parsed GROUP BY ALL HAVING count(*) > 1) GROUP BY ALL
),
lists AS (
  SELECT site_id, file_name, list_sort(list_distinct(list(size))) AS tuple_sizes,
         list_sort(list_distinct(list(place))) AS places
  FROM ent2 GROUP BY ALL
)
SELECT p.site_id, p.file_name, p.year, p.week, p.lines, p.bad_lines,
       coalesce(r.repeated_slots, 0) AS repeated_slots, p.first_slot, p.last_slot,
       coalesce(l.tuple_sizes, []) AS tuple_sizes, coalesce(l.places, []) AS places
FROM per_file p LEFT JOIN rep r USING (site_id, file_name) LEFT JOIN lists l USING (site_id, file_name)"""

REBUILD_TIMESTAMP_SQL = "WITH" + PARSED_LINES + """
SELECT DISTINCT file_name, day, time, year, week, ts AS ts_iso,
       CAST(make_date(year - 1, 12, 31) + to_days(7 - ((isodow(make_date(year - 1, 12, 31)) - 1) % 7)) AS TIMESTAMP)
       + to_days(7 * (week - 1) + list_position(['monday', 'tuesday', 'wednesday', 'thursday', 'friday',
                                                 'saturday', 'sunday'], day) - 1)
       + to_minutes(CAST(substr(time, 1, 2) AS INTEGER) * 60 + CAST(substr(time, 4, 2) AS INTEGER)) AS ts_monday_first
FROM parsed WHERE ts IS NOT NULL"""

# ---------------------------------------------------------------- snapshots

_BODY = ('[{"IdRecinto":"INTEGER","Ocupacion":"INTEGER","Aforo":"INTEGER",'
         '"Entradas":"INTEGER","Salidas":"INTEGER"}]')

SNAPSHOT_ROWS = f"""
snaps AS (
  SELECT * FROM snapshots QUALIFY row_number() OVER (PARTITION BY seq ORDER BY fetched_at) = 1
),
decoded AS (
  SELECT seq, site_id, ts, fetched_at,
         CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' THEN json_transform(body, {_lit(_BODY)}) END AS arr
  FROM snaps
),
valid AS (
  SELECT *, arr IS NOT NULL AND NOT list_contains(list_transform(arr, lambda x: x IS NULL), true) AS ok FROM decoded
),
first_entries AS (
  SELECT seq, site_id, ts, fetched_at, e, pos FROM (
    SELECT seq, site_id, ts, fetched_at, unnest(arr) AS e, unnest(range(len(arr))) AS pos FROM valid WHERE ok)
  WHERE e.IdRecinto IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY seq, e.IdRecinto ORDER BY pos) = 1
),
normalized AS (
  SELECT f.seq, f.site_id, p.place, p.place_id, f.ts, f.fetched_at,
         f.e.Ocupacion AS occupancy, f.e.Aforo AS capacity, f.e.Entradas AS entries, f.e.Salidas AS exits
  FROM first_entries f JOIN places p ON p.site_id = f.site_id AND p.api_id = f.e.IdRecinto AND p.active_from <= f.ts
),
gate AS (
  SELECT v.seq, v.site_id, v.ts,
         CAST((SELECT count(*) FROM places p WHERE p.site_id = v.site_id AND p.active_from <= v.ts) AS INTEGER) AS configured,
         CAST(CASE WHEN v.ok THEN (SELECT count(*) FROM normalized n WHERE n.seq = v.seq) ELSE 0 END AS INTEGER) AS found,
         v.ok
  FROM valid v
),
complete_rows AS (
  SELECT n.* FROM normalized n SEMI JOIN gate g ON g.seq = n.seq AND g.ok AND g.found = g.configured
)"""

NORMALIZE_SNAPSHOTS_SQL = "WITH" + SNAPSHOT_ROWS + """
SELECT seq, site_id, place, ts, occupancy, capacity, entries, exits FROM normalized"""

COMPLETE_SNAPSHOTS_SQL = "WITH" + SNAPSHOT_ROWS + """
SELECT seq, site_id, ts, configured, found, ok AND found = configured AS complete FROM gate"""


def _py_name(col: str) -> str:
    return (f"CASE WHEN contains({col}, '''') AND NOT contains({col}, '\"') THEN '\"' || {col} || '\"' "
            f"ELSE '''' || replace(replace({col}, '\\', '\\\\'), '''', '\\''') || '''' END")


def _py_tuple(*cols: str) -> str:
    return "'(' || " + " || ', ' || ".join(f"coalesce(CAST({c} AS VARCHAR), 'None')" for c in cols) + " || ')'"


COLLECT_SNAPSHOTS_SQL = "WITH" + SNAPSHOT_ROWS + f"""
SELECT seq, site_id, CAST(isoyear(ts) AS INTEGER) AS iso_year, CAST(week(ts) AS INTEGER) AS iso_week,
       lower(dayname(ts)) AS day, strftime(ts, '%H:%M') AS time,
       '{{' || string_agg({_py_name('place')} || ': ' || {_py_tuple('occupancy', 'capacity', 'entries', 'exits')},
                         ', ' ORDER BY place_id) || '}}' AS payload
FROM complete_rows GROUP BY seq, site_id, ts"""

STREAM_INGEST_SQL = "WITH" + SNAPSHOT_ROWS + """
SELECT site_id, place, ts, CASE WHEN occupancy < 0 THEN 0 ELSE occupancy END AS occupancy,
       capacity, entries, exits, seq
FROM complete_rows
QUALIFY row_number() OVER (PARTITION BY site_id, place, ts ORDER BY seq DESC) = 1"""

STREAM_DAILY_MAX_MEAN_SQL = "WITH" + SNAPSHOT_ROWS + """,
latest AS (
  SELECT site_id, place, ts, CASE WHEN occupancy < 0 THEN 0 ELSE occupancy END AS occupancy
  FROM complete_rows
  QUALIFY row_number() OVER (PARTITION BY site_id, place, ts ORDER BY seq DESC) = 1
)
SELECT site_id, place, CAST(ts AS DATE) AS date, count(*) AS slots, max(occupancy) AS daily_max,
       CAST(round_even(avg(occupancy), 0) AS BIGINT) AS daily_mean
FROM latest WHERE occupancy IS NOT NULL GROUP BY ALL"""

UPSERT_READINGS_SQL = "WITH" + SNAPSHOT_ROWS + """,
both_ AS (
  SELECT site_id, place, ts, occupancy, capacity, entries, exits, seq, received_at FROM readings
  UNION ALL
  SELECT site_id, place, ts, occupancy, capacity, entries, exits, seq, fetched_at FROM complete_rows
)
SELECT * FROM both_ QUALIFY row_number() OVER (PARTITION BY site_id, place, ts ORDER BY seq DESC) = 1"""

EXPORT_WEEKLY_LOGS_SQL = "WITH" + LATEST + f""",
j AS (SELECT l.*, p.place_id FROM latest l LEFT JOIN places p USING (site_id, place))
SELECT site_id, ts, CAST(isoyear(ts) AS INTEGER) AS iso_year, CAST(week(ts) AS INTEGER) AS iso_week,
       lower(dayname(ts)) AS day, strftime(ts, '%H:%M') AS time,
       '{{' || string_agg({_py_name('place')} || ': ' ||
         CASE WHEN entries IS NOT NULL AND exits IS NOT NULL
              THEN {_py_tuple('occupancy', 'capacity', 'entries', 'exits')}
              ELSE {_py_tuple('occupancy', 'capacity')} END,
         ', ' ORDER BY place_id IS NULL, place_id, place) || '}}' AS payload
FROM j GROUP BY site_id, ts"""

READINGS_QUALITY_REPORT_SQL = "WITH" + FENCED + """,
raw AS (
  SELECT site_id, place, count(*) AS raw_rows, count(*) - count(DISTINCT seq) AS exact_duplicates
  FROM readings GROUP BY ALL
),
sup AS (
  SELECT site_id, place, sum(n - 1) AS superseded FROM (
    SELECT site_id, place, ts, count(DISTINCT seq) AS n FROM readings GROUP BY ALL) GROUP BY ALL
),
neg AS (
  SELECT site_id, place, count(*) FILTER (WHERE occupancy < 0) AS negatives FROM latest GROUP BY ALL
),
oh AS (SELECT DISTINCT site_id, weekday, open_slot, close_slot FROM opening_hours),
cl AS (
  SELECT c.site_id, c.place, count(*) AS clean_rows,
         count(*) FILTER (WHERE c.occupancy IS NULL) AS null_occupancy,
         count(*) FILTER (WHERE o.open_slot IS NULL OR c.slot NOT BETWEEN o.open_slot AND o.close_slot) AS out_of_hours
  FROM clean c LEFT JOIN oh o ON o.site_id = c.site_id AND o.weekday = c.weekday GROUP BY ALL
),
nn AS (SELECT site_id, place, count(*) AS nonnull FROM clean WHERE occupancy IS NOT NULL GROUP BY ALL),
ins AS (SELECT site_id, place, count(*) AS inside FROM inside GROUP BY ALL),
fen AS (SELECT site_id, place, count(*) AS fenced FROM fenced GROUP BY ALL)
SELECT raw.site_id, raw.place, raw.raw_rows, raw.exact_duplicates, CAST(sup.superseded AS BIGINT) AS superseded,
       cl.clean_rows, neg.negatives, cl.null_occupancy, cl.out_of_hours,
       coalesce(nn.nonnull, 0) - coalesce(ins.inside, 0) AS outliers,
       coalesce(ins.inside, 0) - coalesce(fen.fenced, 0) AS dead_day_rows
FROM raw JOIN sup USING (site_id, place) JOIN neg USING (site_id, place) JOIN cl USING (site_id, place)
LEFT JOIN nn USING (site_id, place) LEFT JOIN ins USING (site_id, place) LEFT JOIN fen USING (site_id, place)"""

UNCONFIGURED_PLACES_SQL = "WITH" + LOADED + "," + SNAPSHOT_ROWS + f""",
line_names AS (
  SELECT DISTINCT site_id, line_id, ts, _q[2:len(_q) - 1] AS name FROM (
    SELECT site_id, line_id, ts, unnest(regexp_extract_all(payload, {_lit(_ENTRY_GROUPS)}, 1)) AS _q
    FROM parsed WHERE reason IS NULL)
),
snap_ids AS (
  SELECT DISTINCT site_id, seq, ts, id FROM (
    SELECT site_id, seq, ts, unnest(list_transform(arr, lambda x: x.IdRecinto)) AS id FROM valid WHERE ok)
  WHERE id IS NOT NULL
)
SELECT site_id, 'readings' AS source, place AS name, NULL::INTEGER AS api_id, count(*) AS rows,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM readings r WHERE NOT EXISTS (SELECT 1 FROM places p WHERE p.site_id = r.site_id AND p.place = r.place)
GROUP BY site_id, place
UNION ALL
SELECT site_id, 'log_lines', name, NULL, count(*), min(ts), max(ts)
FROM line_names l WHERE NOT EXISTS (SELECT 1 FROM places p WHERE p.site_id = l.site_id AND p.place = l.name)
GROUP BY site_id, name
UNION ALL
SELECT site_id, 'snapshots', NULL, id, count(*), min(ts), max(ts)
FROM snap_ids s WHERE NOT EXISTS (SELECT 1 FROM places p WHERE p.site_id = s.site_id AND p.api_id = s.id)
GROUP BY site_id, id"""

ALL.update({
    "validate_log_lines": VALIDATE_LOG_LINES_SQL,
    "load_weekly_logs": LOAD_WEEKLY_LOGS_SQL,
    "log_file_inventory": LOG_FILE_INVENTORY_SQL,
    "rebuild_timestamp": REBUILD_TIMESTAMP_SQL,
    "normalize_snapshots": NORMALIZE_SNAPSHOTS_SQL,
    "complete_snapshots": COMPLETE_SNAPSHOTS_SQL,
    "collect_snapshots": COLLECT_SNAPSHOTS_SQL,
    "upsert_readings": UPSERT_READINGS_SQL,
    "export_weekly_logs": EXPORT_WEEKLY_LOGS_SQL,
    "readings_quality_report": READINGS_QUALITY_REPORT_SQL,
    "unconfigured_places": UNCONFIGURED_PLACES_SQL,
})

# Jobs that run as streams or refreshes; their final table equals a batch statement.
STREAM_SQL = {
    "stream_ingest": STREAM_INGEST_SQL,
    "stream_daily_max_mean": STREAM_DAILY_MAX_MEAN_SQL,
    "stream_log_ingest": LOAD_WEEKLY_LOGS_SQL,
}

# ---------------------------------------------------------------- parameters at their defaults


def _body(sql: str, prefix: str) -> str:
    assert sql.startswith(prefix)
    return sql[len(prefix):]


_TEMPORAL_BODY = _body(TEMPORAL_REPORT_SQL, "WITH" + FENCED)
_SEASON_BODY = _body(SEASON_REPORT_SQL, "WITH" + FENCED)
_ANNUAL_BODY = _body(ANNUAL_REPORT_SQL, "WITH" + FENCED)

# The latest two calendar years of the readings.
_RECENT_YEARS = "SELECT * FROM clean WHERE year(ts) >= (SELECT year(max(ts)) - 1 FROM readings)"

TEMPORAL_REPORT_SELECTED_YEARS_SQL = "WITH" + _fenced_on(_RECENT_YEARS) + _TEMPORAL_BODY

SEASON_REPORT_SELECTED_YEARS_SQL = "WITH" + _fenced_on(_RECENT_YEARS) + _SEASON_BODY

ANNUAL_REPORT_FILTERED_SQL = "WITH" + _fenced_on(_RECENT_YEARS) + _ANNUAL_BODY.replace(
    "\nSELECT site_id, place, iso_year, iso_week, week_date, days, weekly_level,",
    """,
ceil_ AS (SELECT site_id, place, max(occupancy) * 1.2 AS ceiling FROM base GROUP BY ALL)
SELECT site_id, place, iso_year, iso_week, week_date, days, weekly_level, ceil_.ceiling,""", 1).replace(
    "\nFROM f", "\nFROM f LEFT JOIN ceil_ USING (site_id, place)")

CROSSFILTER_PROFILES_SQL = "WITH" + CLEAN + """,
r AS (SELECT *, CAST(year(ts) AS INTEGER) AS year FROM clean
      WHERE occupancy IS NOT NULL AND month(ts) IN (1, 2)
        AND year(ts) >= (SELECT year(max(ts)) - 1 FROM readings))
SELECT site_id, place, 'weekday' AS grouping, year, weekday, NULL::VARCHAR AS period, NULL::INTEGER AS slot,
       CAST(round_even(avg(occupancy), 0) AS BIGINT) AS mean_occupancy
FROM r GROUP BY site_id, place, weekday, year
UNION ALL
SELECT site_id, place, 'period', year, NULL, period, NULL, CAST(round_even(avg(occupancy), 0) AS BIGINT)
FROM r GROUP BY site_id, place, year, period
UNION ALL
SELECT site_id, place, 'hour', NULL, weekday, NULL, slot, CAST(round_even(avg(occupancy), 0) AS BIGINT)
FROM r WHERE minute(ts) NOT IN (15, 45) GROUP BY site_id, place, weekday, slot"""

MONTHLY_TREND_SQL = "WITH" + _fenced_on("""
  SELECT * FROM clean WHERE date BETWEEN
    (SELECT CAST(date_trunc('month', max(ts)) - INTERVAL 23 MONTH AS DATE) FROM readings)
    AND (SELECT CAST(max(ts) AS DATE) FROM readings)""") + """,
m AS (SELECT site_id, place, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
             CAST(round_even(avg(occupancy), 0) AS BIGINT) AS mean_occupancy
      FROM fenced GROUP BY ALL),
x AS (SELECT *, year * 12 + month - 1
               - (SELECT year(max(ts)) * 12 + month(max(ts)) - 1 - 23 FROM readings) AS x FROM m),
f AS (SELECT *, """ + _fit("mean_occupancy") + """ FROM x)
SELECT site_id, place, year, month, mean_occupancy,
       """ + _trend("mean_occupancy") + """ AS trend,
       """ + _SLOPE + """ AS slope
FROM f"""

# The live page at its defaults: a 4-week look-back; as_of is the last slot of the latest day
# whose same weekday 4 weeks earlier has readings of the same place; the weekday is as_of's.
_LIVE_PARAMS = """
days AS (SELECT DISTINCT site_id, place, date FROM clean),
lday AS (SELECT max(d.date) AS day FROM days d
         SEMI JOIN days e ON e.site_id = d.site_id AND e.place = d.place AND e.date = d.date - 28),
params AS (
  SELECT t AS as_of, CAST(isodow(t) - 1 AS INTEGER) AS wd,
         CAST(date_trunc('week', t) AS TIMESTAMP) AS monday,
         CAST(date_trunc('week', t) AS TIMESTAMP) - INTERVAL 28 DAY AS start
  FROM (SELECT max(c.ts) AS t FROM clean c, lday WHERE c.date = lday.day)
)"""

_LIVE = CLEAN + "," + _LIVE_PARAMS + _fenced_on(
    "SELECT c.* FROM clean c, params p WHERE c.weekday = p.wd AND c.ts >= p.start AND c.ts < p.monday"
)[len(CLEAN):] + """,
means AS (SELECT site_id, place, slot, CAST(round_even(avg(occupancy), 0) AS BIGINT) AS m FROM fenced GROUP BY ALL),
first_week AS (
  SELECT c.site_id, c.place, c.slot, c.occupancy AS raw FROM clean c, params p
  WHERE c.weekday = p.wd AND c.ts >= p.start AND c.ts < p.start + INTERVAL 7 DAY
),
baseline AS (
  SELECT fw.site_id, fw.place, fw.slot, coalesce(means.m, CAST(fw.raw AS BIGINT)) AS baseline,
         means.m IS NOT NULL AS from_mean
  FROM first_week fw LEFT JOIN means USING (site_id, place, slot)
)"""

LOOKBACK_BASELINE_SQL = "WITH" + _LIVE + "\nSELECT * FROM baseline"

NOW_COMPARISON_SQL = "WITH" + _LIVE + """,
cur AS (
  SELECT c.site_id, c.place, c.slot, CAST(c.occupancy AS BIGINT) AS occupancy FROM clean c, params p
  WHERE c.weekday = p.wd AND c.ts >= p.monday AND c.ts <= p.as_of
)
SELECT site_id, place, slot, 'baseline' AS series, baseline AS occupancy FROM baseline
UNION ALL
SELECT b.site_id, b.place, b.slot, 'current', cur.occupancy
FROM baseline b LEFT JOIN cur USING (site_id, place, slot)"""

STREAM_LIVE_COMPARISON_SQL = "WITH" + _LIVE + "," + SNAPSHOT_ROWS + """,
streamed AS (
  SELECT site_id, place, ts, CASE WHEN occupancy < 0 THEN 0 ELSE occupancy END AS occupancy FROM complete_rows
  QUALIFY row_number() OVER (PARTITION BY site_id, place, ts ORDER BY seq DESC) = 1
),
cur AS (
  SELECT s.site_id, s.place, CAST(hour(s.ts) * 60 + minute(s.ts) AS INTEGER) AS slot,
         CAST(s.occupancy AS BIGINT) AS occupancy
  FROM streamed s, params p
  WHERE s.ts >= p.monday + to_days(p.wd) AND s.ts < p.monday + to_days(p.wd + 1) AND s.ts <= p.as_of
)
SELECT site_id, place, slot, 'baseline' AS series, baseline AS occupancy FROM baseline
UNION ALL
SELECT b.site_id, b.place, b.slot, 'current', cur.occupancy
FROM baseline b LEFT JOIN cur USING (site_id, place, slot)"""

_FILES = """
files AS (
  SELECT site_id, file_name, row_number() OVER (PARTITION BY site_id ORDER BY file_name {order}) - 1 AS pos
  FROM (SELECT DISTINCT site_id, file_name FROM log_lines)
)"""

SCAN_WEEK_RANGE_SQL = "WITH" + _FILES.format(order="ASC") + """
SELECT l.* FROM log_lines l SEMI JOIN files f ON f.site_id = l.site_id AND f.file_name = l.file_name
                                              AND f.pos >= 1 AND f.pos < 4"""

SCAN_LATEST_WEEKS_SQL = "WITH" + _FILES.format(order="DESC") + """
SELECT l.* FROM log_lines l SEMI JOIN files f ON f.site_id = l.site_id AND f.file_name = l.file_name
                                              AND f.pos < 2"""

CADENCE_PERIODS_SQL = "WITH" + CLEAN + """,
fq AS (SELECT site_id, place, min(ts) FILTER (WHERE minute(ts) IN (15, 45)) AS first_quarter_ts
       FROM clean GROUP BY ALL)
SELECT site_id, place, any_value(first_quarter_ts) AS first_quarter_ts,
       count(*) FILTER (WHERE minute(ts) IN (0, 30) AND (first_quarter_ts IS NULL OR ts < first_quarter_ts))
         AS half_hour_rows,
       count(*) FILTER (WHERE minute(ts) IN (15, 45)) AS quarter_hour_rows
FROM clean JOIN fq USING (site_id, place) GROUP BY site_id, place"""

READINGS_WIDE_SQL = "WITH" + CLEAN + """
SELECT site_id, ts, map_from_entries(list(struct_pack(key := place, value := occupancy))) AS occupancy_by_place
FROM clean GROUP BY ALL"""

WEEKDAY_HOUR_MATRIX_SQL = HOURLY_PROFILE_SQL.replace(
    "\nSELECT site_id, place, weekday, slot, count(*) AS rows,",
    ",\nhourly AS (SELECT site_id, place, weekday, slot, count(*) AS rows,", 1) \
    .replace("FROM fenced WHERE minute(ts) NOT IN (15, 45) GROUP BY ALL",
             "FROM fenced WHERE minute(ts) NOT IN (15, 45) GROUP BY ALL)", 1) + """,
wd AS (SELECT DISTINCT site_id, place, weekday FROM hourly),
sl AS (SELECT DISTINCT site_id, place, slot FROM hourly),
grid AS (SELECT wd.site_id, wd.place, wd.weekday, sl.slot, coalesce(h.mean_occupancy, 0) AS v
         FROM wd JOIN sl USING (site_id, place)
         LEFT JOIN hourly h ON h.site_id = wd.site_id AND h.place = wd.place AND h.weekday = wd.weekday AND h.slot = sl.slot)
SELECT site_id, place, weekday,
       ['Lunes', 'Martes', 'Miércoles', 'Jueves', 'Viernes', 'Sábado', 'Domingo'][weekday + 1] AS weekday_name,
       map_from_entries(list(struct_pack(key := slot, value := v))) AS cells
FROM grid GROUP BY site_id, place, weekday"""

MONTH_DAY_MATRIX_SQL = CALENDAR_REPORT_SQL.replace(
    "\nSELECT *, max(abs(difference)) OVER (PARTITION BY site_id, place) AS max_abs_difference FROM d", "") + """,
lg AS (SELECT site_id, place, month, day, 'mean' AS measure, day_mean AS v FROM d
       UNION ALL SELECT site_id, place, month, day, 'difference', difference FROM d),
mo AS (SELECT DISTINCT site_id, place, month, measure FROM lg),
dy AS (SELECT DISTINCT site_id, place, day FROM lg),
grid AS (SELECT mo.site_id, mo.place, mo.month, mo.measure, dy.day, coalesce(lg.v, 0) AS v
         FROM mo JOIN dy USING (site_id, place)
         LEFT JOIN lg ON lg.site_id = mo.site_id AND lg.place = mo.place AND lg.month = mo.month
                     AND lg.measure = mo.measure AND lg.day = dy.day)
SELECT site_id, place, month,
       ['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto', 'Septiembre',
        'Octubre', 'Noviembre', 'Diciembre'][month] AS month_name, measure,
       map_from_entries(list(struct_pack(key := day, value := v))) AS cells
FROM grid GROUP BY site_id, place, month, measure"""

ALL.update({
    "temporal_report_selected_years": TEMPORAL_REPORT_SELECTED_YEARS_SQL,
    "season_report_selected_years": SEASON_REPORT_SELECTED_YEARS_SQL,
    "annual_report_filtered": ANNUAL_REPORT_FILTERED_SQL,
    "crossfilter_profiles": CROSSFILTER_PROFILES_SQL,
    "monthly_trend": MONTHLY_TREND_SQL,
    "lookback_baseline": LOOKBACK_BASELINE_SQL,
    "now_comparison": NOW_COMPARISON_SQL,
    "scan_week_range": SCAN_WEEK_RANGE_SQL,
    "scan_latest_weeks": SCAN_LATEST_WEEKS_SQL,
    "cadence_periods": CADENCE_PERIODS_SQL,
    "readings_wide": READINGS_WIDE_SQL,
    "weekday_hour_matrix": WEEKDAY_HOUR_MATRIX_SQL,
    "month_day_matrix": MONTH_DAY_MATRIX_SQL,
})
STREAM_SQL["stream_live_comparison"] = STREAM_LIVE_COMPARISON_SQL

# ---------------------------------------------------------------- 15-minute grid

GRID = CLEAN + """,
obs AS (SELECT site_id, place, ts, occupancy FROM clean WHERE occupancy IS NOT NULL),
bounds AS (SELECT site_id, place, min(ts) AS t0, max(ts) AS t1 FROM obs GROUP BY ALL),
grid AS (
  SELECT g.site_id, g.place, g.ts, o.occupancy
  FROM (SELECT site_id, place, unnest(generate_series(t0, t1, INTERVAL 15 MINUTE)) AS ts FROM bounds) g
  LEFT JOIN obs o USING (site_id, place, ts)
)"""

RESAMPLE_GRID_SQL = "WITH" + GRID + "\nSELECT * FROM grid"

BACKFILL_SQL = "WITH" + GRID + """
SELECT site_id, place, ts,
       coalesce(occupancy, first_value(occupancy IGNORE NULLS) OVER (
         PARTITION BY site_id, place ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS occupancy,
       occupancy IS NULL AS filled
FROM grid"""

INTERPOLATE_GAPS_SQL = "WITH" + GRID + """,
w AS (
  SELECT *,
    last_value(CASE WHEN occupancy IS NOT NULL THEN ts END IGNORE NULLS) OVER prev AS t0,
    last_value(occupancy IGNORE NULLS) OVER prev AS v0,
    first_value(CASE WHEN occupancy IS NOT NULL THEN ts END IGNORE NULLS) OVER next AS t1,
    first_value(occupancy IGNORE NULLS) OVER next AS v1
  FROM grid
  WINDOW prev AS (PARTITION BY site_id, place ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         next AS (PARTITION BY site_id, place ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
filled AS (
  SELECT site_id, place, ts,
    CASE WHEN occupancy IS NOT NULL THEN CAST(occupancy AS BIGINT)
         ELSE CAST(round_even(
           (CAST(v0 AS DOUBLE) * date_diff('minute', t0, t1) + (v1 - v0) * date_diff('minute', t0, ts))
           / date_diff('minute', t0, t1), 0) AS BIGINT) END AS occupancy,
    occupancy IS NULL AS interpolated
  FROM w
),
oh AS (SELECT DISTINCT site_id, weekday, open_slot, close_slot FROM opening_hours)
SELECT f.* FROM filled f JOIN oh o ON o.site_id = f.site_id AND o.weekday = isodow(f.ts) - 1
WHERE hour(f.ts) * 60 + minute(f.ts) BETWEEN o.open_slot AND o.close_slot"""

# The grid jobs return one row per 15-minute point over each place's whole history.
GRID_SQL = {
    "resample_grid": RESAMPLE_GRID_SQL,
    "backfill": BACKFILL_SQL,
    "interpolate_gaps": INTERPOLATE_GAPS_SQL,
}
ALL.update(GRID_SQL)
