"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime
import math

import duckdb

TABLES = ("survey_responses", "intake_forms", "model_scores", "survey_sites", "home_areas", "postcode_areas", "area_population")


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        r = round(v, places)
        return 0.0 if r == 0 else r
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, float):
        return _norm(float(v), places)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalise(rows, places: int = 6):
    return sorted((tuple(_norm(v, places) for v in r) for r in rows), key=_key)


def spark_rows(df, columns):
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def duck_rows(con, sql: str, columns):
    rel = con.sql(sql)
    names = [c.lower() for c in rel.columns]
    idx = [names.index(c.lower()) for c in columns]
    return [tuple(r[i] for i in idx) for r in rel.fetchall()]


def differences(spark_df, con, sql: str, places: int = 6, limit: int = 5) -> list[str]:
    """Rows found on one side only (empty when the results agree)."""
    cols = spark_df.columns
    a = normalise(spark_rows(spark_df, cols), places)
    b = normalise(duck_rows(con, sql, cols), places)
    if a == b:
        return []
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return [f"rows spark={len(a)} duckdb={len(b)}"] + [f"spark only: {r}" for r in only_a] + [
        f"duckdb only: {r}" for r in only_b]
