"""Helpers to compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable

import numpy as np
import pandas as pd

TABLE_NAMES = ["sites", "opening_hours", "places", "log_lines", "snapshots", "readings", "events", "orders"]


def duckdb_connection(tables_dir: str, names: Iterable[str] = TABLE_NAMES):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for n in names:
        con.execute(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{tables_dir}/{n}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) or isinstance(v, np.floating):
        if math.isnan(v):
            return None
        if float(v).is_integer() and abs(v) < 2 ** 53:
            return int(v)
        return round(float(v), 6)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().isoformat()
    if isinstance(v, np.datetime64):
        return pd.Timestamp(v).to_pydatetime().isoformat()
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return dt.datetime.combine(v, dt.time()).isoformat()
    if isinstance(v, dict):
        return tuple(sorted((_norm(k), _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if v is pd.NaT:
        return None
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def compare(spark_df, con, sql: str) -> tuple[bool, str]:
    """(equal, message): the Spark rows and the SQL rows as multisets over the SQL's columns."""
    expected = con.execute(sql).df()
    cols = list(expected.columns)
    missing = [c for c in cols if c not in spark_df.columns]
    if missing:
        return False, f"columns missing from the Spark result: {missing}"
    got = spark_df.select(*cols).toPandas()
    a, b = rows_of(got, cols), rows_of(expected, cols)
    if a == b:
        return True, f"{len(a)} rows equal"
    sa, sb = set(a), set(b)
    only_spark = [r for r in a if r not in sb][:5]
    only_sql = [r for r in b if r not in sa][:5]
    return False, (f"spark {len(a)} rows, sql {len(b)} rows; columns {cols}\n"
                   f"only in spark: {only_spark}\nonly in sql: {only_sql}")
