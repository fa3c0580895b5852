"""How well each look-back of the live page would have predicted the days that followed it.

The baseline of a week is cleaned on its look-back alone, so every week has fences and closed days of its own.
Weeks are therefore laid out as a table of weeks by slots, one for each place and weekday, over which
the look-back slides.  Such a table grows with the length of the history only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headcount import config

#: Weeks whose look-backs are laid out at once.
BLOCK_WEEKS = 64


def _quantile(ordered: np.ndarray, n: np.ndarray, q: float) -> np.ndarray:
    """The quantile of the first ``n`` of ascending values on axis 1, interpolated linearly; NaN if there are none."""
    at = q * np.maximum(n - 1, 0)
    low, high = np.floor(at), np.ceil(at)
    a, b = (np.take_along_axis(ordered, k.astype(int)[:, None], 1)[:, 0] for k in (low, high))
    return np.where(a == b, a, (high - at) * a + (at - low) * b) if ordered.shape[1] > 1 else a


def baselines(values: np.ndarray, weeks: np.ndarray, n: int) -> np.ndarray:
    """Look-back baselines (weeks x slots) of ``weeks``, each from the ``n`` rows of ``values`` before it.

    ``values`` has a row for every calendar week, with NaN where nothing was counted.
    """
    past = values[weeks[:, None] - n + np.arange(n)]  # week, week of its look-back, slot
    count = (~np.isnan(past)).sum(1)
    ordered = np.sort(past, axis=1)  # NaN comes last
    q1, q3 = _quantile(ordered, count, 0.25), _quantile(ordered, count, 0.75)
    spread = 1.5 * q1
    inside = (past >= (q1 - spread)[:, None]) & (past <= (q3 + spread)[:, None])
    kept = np.where(inside, past, 0)
    open_ = kept.sum(2) > 0
    kept, n_kept = kept * open_[:, :, None], (inside & open_[:, :, None]).sum(1)
    return np.where(n_kept > 0, np.rint(kept.sum(1) / np.maximum(n_kept, 1)), past[:, 0])


def _place_errors(rows: pd.DataFrame) -> Iterator[tuple[int, int, int, int]]:
    """(look-back, pairs, sum of absolute errors, sum of errors) of one place and weekday."""
    slots, slot = np.unique(rows["slot"], return_inverse=True)
    order = np.argsort(rows["week"].to_numpy(), kind="stable")
    week, slot, value = rows["week"].to_numpy()[order], slot[order], rows["occupancy"].to_numpy(float)[order]
    # Rows on either side of a pause longer than the longest look-back never meet.
    for part in np.split(np.arange(len(week)), np.flatnonzero(np.diff(week) > max(config.LOOKBACK_WEEKS)) + 1):
        at = week[part] - week[part[0]]
        values = np.full((at[-1] + 1, len(slots)), np.nan)
        known = np.zeros(values.shape, bool)
        values[at, slot[part]], known[at, slot[part]] = value[part], True
        days = np.flatnonzero(known.any(1))
        for n in config.LOOKBACK_WEEKS:
            weeks = days[days >= n]
            weeks = weeks[known[weeks - n].any(1)]
            for k in range(0, len(weeks), BLOCK_WEEKS):
                some = weeks[k:k + BLOCK_WEEKS]
                # Only slots of the look-back's first week have a baseline.
                error = np.where(known[some - n], baselines(values, some, n) - values[some], np.nan)
                error = error[~np.isnan(error)]
                yield n, len(error), int(np.abs(error).sum()), int(error.sum())


def lookback_backtest(clean: DataFrame) -> DataFrame:
    """Per place and look-back: the number of readings with a baseline, and the baseline's mean absolute error and bias.

    Every week is predicted from the weeks before it, as the live page does.  Readings lie on whole minutes.
    """

    def errors(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([(key[0], key[1], *e) for e in _place_errors(rows)], columns=["site_id", "place", "n", "pairs", "absolute", "signed"])

    week = (F.date_diff(F.trunc("date", "week"), F.lit("1970-01-05").cast("date")) / 7).cast("int")
    found = (clean.select("site_id", "place", "weekday", week.alias("week"), "slot", "occupancy")
             .groupBy("site_id", "place", "weekday")
             .applyInPandas(errors, "site_id bigint, place string, n int, pairs bigint, absolute bigint, signed bigint"))
    total = found.groupBy("site_id", "place", "n").agg(*[F.sum(c).alias(c) for c in ("pairs", "absolute", "signed")]).where("pairs > 0")
    return total.select("site_id", "place", "n", "pairs", (F.col("absolute") / F.col("pairs")).alias("mean_abs_error"), (F.col("signed") / F.col("pairs")).alias("bias"))
