"""Row comparison between Spark results and DuckDB oracle results."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal


def _norm(v):
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, float):
        return Decimal(repr(v)).normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def same_rows(got: list[tuple], want: list[tuple], ordered: bool = False) -> bool:
    if ordered:
        return got == want
    return sorted(got, key=_key) == sorted(want, key=_key)


def diff(got: list[tuple], want: list[tuple], n: int = 5) -> str:
    g, w = set(got), set(want)
    return f"only in result: {sorted(g - w, key=_key)[:n]}\nonly in oracle: {sorted(w - g, key=_key)[:n]}"
