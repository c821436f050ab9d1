"""Comparing a Spark result with the same query run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("sales_facts", "model_versions", "model_params", "run_metrics", "score_requests", "score_responses")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) if abs(v) < 1e6 else float(f"{v:.{digits}e}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalise(rows, digits: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same(spark_df, data_dir: str, sql: str, digits: int = 6) -> None:
    cols, expected = duckdb_rows(data_dir, sql)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(expected), (len(got), len(expected))
    g = normalise(got, digits)
    e = normalise(expected, digits)
    for a, b in zip(g, e):
        assert a == b, (a, b)


def assert_close(spark_df, data_dir: str, sql: str, n_keys: int) -> None:
    """The same rows by their first ``n_keys`` columns; numbers may differ by rounding."""
    cols, expected = duckdb_rows(data_dir, sql)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = {tuple(r)[:n_keys]: tuple(r)[n_keys:] for r in spark_df.collect()}
    wanted = {tuple(r)[:n_keys]: tuple(r)[n_keys:] for r in expected}
    assert len(wanted) == len(expected) and got.keys() == wanted.keys()
    for key, row in wanted.items():
        for a, b in zip(got[key], row):
            assert a == b or (isinstance(b, float) and a is not None and math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-7)), (key, got[key], row)


def stored_parts(row: dict, ds: dt.date) -> dict[str, float]:
    """Trend and each seasonality of a stored model row on a day, term by term."""
    day, first, last = ((d - dt.date(1970, 1, 1)).days for d in (ds, row["first_ds"], row["last_ds"]))
    t = (day - first) / (last - first)
    parts = {"trend": row["m"] + row["k"] * t + sum(d * max(t - c, 0) for c, d in zip(row["changepoints"], row["deltas"]))}
    for season in row["seasonalities"]:
        waves = (math.sin, math.cos)
        terms = (b * waves[i % 2](2 * math.pi * (i // 2 + 1) * day / season["period"]) for i, b in enumerate(season["beta"]))
        parts[season["name"]] = sum(terms)
    return {name: row["y_scale"] * value for name, value in parts.items()}


def stored_forecast(row: dict, ds: dt.date) -> float:
    return sum(stored_parts(row, ds).values())
