"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import duckdb
import pandas as pd

TABLES = ["quote_files", "quote_lines", "bronze_quotes", "topic_records", "offset_commits"]


def duck(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Columns and rows (Python values, NULL as None) of DuckDB SQL over the table folder."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        return v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime.combine(v, dt.time())
    if hasattr(v, "item"):
        return _norm(v.item())
    if v is pd.NA:
        return None
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in rec) for rec in pdf[columns].astype(object).itertuples(index=False, name=None)]


def _sort_key(row: tuple):
    key = []
    for v in row:
        if isinstance(v, JsonValue):
            key.append((2, v.key))
        elif isinstance(v, float):
            key.append((1, "nan" if math.isnan(v) else f"{v:.6e}"))
        else:
            key.append((0, repr(v)))
    return key


def _same(a, b, rel: float) -> bool:
    if isinstance(a, JsonValue) and isinstance(b, JsonValue):
        return a.same(b, rel)
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, float) or isinstance(b, float):
        return a == b or (a is not None and b is not None and math.isclose(float(a), float(b), rel_tol=rel))
    return a == b


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def compare_rows(got: list[tuple], want: list[tuple], ordered: bool = False, rel: float = 1e-9) -> None:
    assert len(got) == len(want), (len(got), len(want))
    if not ordered:
        got = sorted(got, key=_sort_key)
        want = sorted(want, key=_sort_key)
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_same(x, y, rel) for x, y in zip(g, w)), (g, w)


def _canon(x):
    if isinstance(x, bool) or x is None or isinstance(x, str):
        return x
    if isinstance(x, (int, float)):
        return float(f"{float(x):.12g}")
    if isinstance(x, dict):
        return {k: _canon(v) for k, v in x.items()}
    if isinstance(x, list):
        return [_canon(v) for v in x]
    return x


class JsonValue:
    """Parsed JSON text: sorts by a coarse canonical form, compares numbers with a tolerance."""

    def __init__(self, text: str):
        try:
            self.obj = json.loads(text)
        except ValueError:
            self.obj = "invalid:" + text
        self.key = json.dumps(_canon6(self.obj), sort_keys=True)

    def same(self, other: "JsonValue", rel: float) -> bool:
        return _json_same(self.obj, other.obj, rel)

    def __repr__(self) -> str:
        return self.key


def _canon6(x):
    if isinstance(x, bool) or x is None or isinstance(x, str):
        return x
    if isinstance(x, int):
        return x
    if isinstance(x, float):
        return int(x) if x.is_integer() and abs(x) < 2**53 else float(f"{x:.8g}")
    if isinstance(x, dict):
        return {k: _canon6(v) for k, v in x.items()}
    if isinstance(x, list):
        return [_canon6(v) for v in x]
    return x


def _json_same(a, b, rel: float) -> bool:
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_json_same(a[k], b[k], rel) for k in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_json_same(x, y, rel) for x, y in zip(a, b))
    num = (int, float)
    if isinstance(a, num) and isinstance(b, num) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def canonical_json(v):
    return None if v is None else JsonValue(v)


def _parse_json_cols(rows: list[tuple], cols: list[str], json_cols: set[str]) -> list[tuple]:
    idx = [i for i, c in enumerate(cols) if c in json_cols]
    return [tuple(canonical_json(v) if i in idx else v for i, v in enumerate(r)) for r in rows]


def assert_same(df, tables_dir: str, sql: str, ordered: bool = False, rel: float = 1e-9,
                json_cols: set[str] | None = None) -> None:
    """Equal as multisets (or lists when ``ordered``); floats within a relative tolerance.

    Columns in ``json_cols`` hold JSON text and are compared as parsed objects.
    """
    cols, got = spark_rows(df)
    want_cols, want = duck(tables_dir, sql)
    assert want_cols == cols, (want_cols, cols)
    if json_cols:
        got = _parse_json_cols(got, cols, json_cols)
        want = _parse_json_cols(want, cols, json_cols)
    compare_rows(got, want, ordered, rel)
