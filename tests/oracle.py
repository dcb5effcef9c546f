"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "raw_users",
    "raw_products",
    "raw_carts",
    "api_responses",
    "roster_responses",
    "fallback_crew",
    "customer",
    "nation",
    "part",
    "orders",
    "lineitem",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = f"{folder}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (2, f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return (2, f"{float(v):.9g}")
    if isinstance(v, int):
        return (2, f"{float(v):.9g}")
    if isinstance(v, (dt.datetime, dt.date)):
        return (3, v.isoformat())
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, dict):
        return (4, repr(sorted((k, _norm(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        return (5, repr([_norm(x) for x in v]))
    return (6, str(v))


def rows_of_spark(df) -> list:
    return sorted(tuple(_norm(x) for x in r) for r in df.collect())


def rows_of_duck(con, sql: str) -> list:
    return sorted(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())


def diff(spark_rows: list, duck_rows: list, limit: int = 5) -> str:
    from collections import Counter

    a, b = Counter(spark_rows), Counter(duck_rows)
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark={len(spark_rows)} duck={len(duck_rows)} only_spark={only_a} only_duck={only_b}"
