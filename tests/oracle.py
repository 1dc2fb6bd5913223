"""Compare a Spark result with SQL stating it, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb
import numpy as np
import pandas as pd


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, np.datetime64):
        return _norm(pd.Timestamp(v)) if not np.isnat(v) else None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, np.generic):
        return _norm(v.item())
    if isinstance(v, decimal.Decimal):
        return int(v) if v == int(v) else float(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, float) and v.is_integer():
        return int(v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(v) for v in row) for row in rel.fetchall()]


def compare(df, con, sql: str, ordered: bool = False) -> tuple[bool, str]:
    """(equal, message): same columns and the same rows (as a bag unless ``ordered``)."""
    cols, expected = rows_of_sql(con, sql)
    got = rows_of_spark(df)
    if list(df.columns) != list(cols):
        return False, f"columns differ: spark {df.columns} vs sql {cols}"
    if ordered:
        ok = got == expected
    else:
        ok = Counter(got) == Counter(expected)
    if ok:
        return True, f"{len(got)} rows equal"
    g, e = Counter(got), Counter(expected)
    extra = list((g - e).elements())[:5]
    missing = list((e - g).elements())[:5]
    return False, f"spark {len(got)} rows, sql {len(expected)} rows; extra {extra}; missing {missing}"
