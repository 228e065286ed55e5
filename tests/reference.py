"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = [
    "playback_events",
    "video_catalog",
    "course_videos",
    "viewer_sessions",
    "experiment_assignments",
    "portal_events",
    "portal_resources", "portal_searches",
]


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cursor = con.execute(sql)
    columns = [d[0] for d in cursor.description]
    return pd.DataFrame.from_records(cursor.fetchall(), columns=columns, coerce_float=False)


def _norm_value(v):
    """Comparable form: instants as UTC epoch microseconds, dates as ISO text, numbers as floats."""
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        ts = ts.tz_convert("UTC") if ts.tzinfo else ts.tz_localize("UTC")
        return ("ts", int(ts.value // 1000))
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, dict):
        return tuple(_norm_value(x) for x in v.values())
    if isinstance(v, (list, tuple)) or type(v).__name__ == "ndarray":
        return tuple(_norm_value(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm_value(x) for x in v.asDict().values())
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm_value(v.item())
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        return float(v)
    if type(v).__name__ == "Decimal":
        return float(v)
    return v


def normalise(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = []
    for rec in df[columns].itertuples(index=False, name=None):
        rows.append(tuple(_norm_value(x) for x in rec))
    return rows


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def values_equal(a, b, rel: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(values_equal(x, y, rel) for x, y in zip(a, b))
    return a == b


def compare(spark_df, sql: str, data_dir: str, ordered: bool = False) -> list[str]:
    """Differences between the Spark result and the reference SQL (empty when they agree)."""
    ref = duckdb_frame(sql, data_dir)
    got = pd.DataFrame.from_records([tuple(r) for r in spark_df.collect()], columns=spark_df.columns)
    problems = []
    if list(got.columns) != list(ref.columns):
        problems.append(f"columns differ: {list(got.columns)} vs {list(ref.columns)}")
        common = [c for c in got.columns if c in ref.columns]
    else:
        common = list(got.columns)
    a, b = normalise(got, common), normalise(ref, common)
    if len(a) != len(b):
        problems.append(f"row counts differ: spark {len(a)} vs reference {len(b)}")
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    for i, (x, y) in enumerate(zip(a, b)):
        if not values_equal(x, y):
            problems.append(f"row {i}: spark {x} vs reference {y}")
            if len(problems) > 5:
                break
    return problems
