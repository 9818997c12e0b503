"""Build a small request log for tests."""

from __future__ import annotations

import datetime as dt
import json

from hornero.sources.tables import schema

T0 = dt.datetime(2025, 1, 1, 12, 0, 0)


def log(spark, rows):
    """rows: (request_id, method, path, actor_email, body) with body a dict, a raw string or None."""
    out = []
    for rid, method, path, actor, body in rows:
        text = body if (body is None or isinstance(body, str)) else json.dumps(body, ensure_ascii=False)
        out.append((rid, T0 + dt.timedelta(minutes=rid), method, path, actor, text))
    return spark.createDataFrame(out, schema("api_requests"))
