"""Fixed labels and defaults of the occupancy model.

Values here define metrics and labels shown to users; they are configuration, not data.
"""

from __future__ import annotations

# Lower-case English weekday names as written in weekly log lines, Monday first (Monday = 0).
WEEKDAY_NAMES = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]

# Spanish weekday labels shown on the statistics pages, Monday first.
WEEKDAY_LABELS = ["Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado", "Domingo"]

# Spanish month labels, January first.
MONTH_LABELS = [
    "Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio",
    "Julio", "Agosto", "Septiembre", "Octubre", "Noviembre", "Diciembre",
]

# Season cut-offs as (month, day, label): a timestamp at or before midnight of the cut-off
# belongs to the season ending there; anything after the last cut-off is LATE_SEASON.
SEASON_CUTOFFS = [(3, 20, "Invierno"), (6, 21, "Primavera"), (9, 23, "Verano"), (12, 21, "Otoño")]
LATE_SEASON = "Invierno"

# Day periods: from AFTERNOON_FROM_HOUR on it is the afternoon.
MORNING = "Mañana"
AFTERNOON = "Tarde"
AFTERNOON_FROM_HOUR = 15

# Grid step of the quarter-hour cadence and of the half-hour cadence, in minutes.
QUARTER_HOUR = 15
HALF_HOUR = 30

# Outlier fence rules: the project's own spread of 1.5 * q1, or Tukey's 1.5 * (q3 - q1).
FENCE_PROJECT = "project"
FENCE_TUKEY = "tukey"

# Look-back lengths of the live page, in weeks (a month is 4 weeks, a quarter 12).
LOOKBACK_WEEKS = (1, 4, 12, 52)

# Quantile of the robust chart ceiling and the factor of the max-based ceiling.
CEILING_QUANTILE = 0.992
CEILING_MAX_FACTOR = 1.2

# Axis step of the command-line summary.
AXIS_STEP = 20
