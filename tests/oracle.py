"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
import pandas as pd

import spendlens.plans as plans_pkg

SQL_DIR = os.path.dirname(plans_pkg.__file__)


def sql_files() -> dict[str, str]:
    """Query name -> SQL text for every .sql file beside the jobs."""
    out = {}
    for path in sorted(glob.glob(os.path.join(SQL_DIR, "*.sql"))):
        with open(path, encoding="utf-8") as fh:
            out[os.path.splitext(os.path.basename(path))[0]] = fh.read()
    return out


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
        return v.date() if v == datetime.datetime.combine(v.date(), datetime.time()) else v
    if isinstance(v, datetime.datetime) and v == datetime.datetime.combine(v.date(),
                                                                           datetime.time()):
        return v.date()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _close(a, b, rtol: float, atol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(a - b) <= atol + rtol * max(abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rtol, atol) for x, y in zip(a, b))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:26] == str(b)[:26] or pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df[columns].itertuples(index=False)]


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x))
                 for x in row)


def assert_same(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, rtol: float = 1e-6,
                atol: float = 1e-6) -> None:
    cols = list(spark_pdf.columns)
    assert list(duck_pdf.columns) == cols, (list(duck_pdf.columns), cols)
    assert len(spark_pdf) == len(duck_pdf), (len(spark_pdf), len(duck_pdf))
    # Sort on the non-float columns first so float noise cannot reorder rows.
    key_idx = [i for i, c in enumerate(cols)
               if not pd.api.types.is_float_dtype(duck_pdf[c])]
    a = rows_of(spark_pdf, cols)
    b = rows_of(duck_pdf, cols)

    def sk(row):
        return _sort_key([row[i] for i in key_idx] + [round(x, 6) if isinstance(x, float) else x
                                                      for x in row])
    a.sort(key=sk)
    b.sort(key=sk)
    bad = [(x, y) for x, y in zip(a, b)
           if not all(_close(p, q, rtol, atol) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
