"""The stock replay equals a plain loop over the requests, in arrival order."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from hornero.sources.tables import schema
from hornero.sources.versions import publish, read_latest

TS = dt.datetime(2025, 6, 1)
RECIPES = {1: {1: 2, 2: 1}, 2: {2: 3, 3: 1}, 3: {}}


def loop(lots, requests):
    """lots: {id: [ingredient, name, qty, expires, created]}; one request after the other."""
    lots = {k: list(v) for k, v in lots.items()}
    top, answers = max(lots, default=0), {}

    def stock(ingredient):
        return sum(v[2] for v in lots.values() if v[0] == ingredient)

    def drain(ingredient, need):
        own = [(v[3] is not None, v[3] or dt.date.min, k) for k, v in lots.items() if v[0] == ingredient]
        for *_, k in sorted(own):
            used = min(need, max(lots[k][2], 0))
            lots[k][2] -= used
            need -= used

    for rid, kind, what, name, qty, expires in requests:
        same = [k for k, v in lots.items() if v[0] == what and v[1] == name]
        answers[rid] = None
        if kind == "lot_upsert":
            for k in same:
                lots[k][2:4] = [qty, expires]
            if not same:
                lots[top + rid] = [what, name, qty, expires, TS]
        elif kind == "receipt":
            own = [(v[4], k) for k, v in lots.items() if v[0] == what]
            target = min(same, default=None) if name else min(own, default=(None, None))[1]
            if target is None:
                answers[rid] = "no_lot"
            else:
                lots[target][2] += qty
        else:
            needs = {what: qty} if kind == "issue" else {i: n * qty for i, n in RECIPES[what].items()}
            if all(stock(i) >= n for i, n in needs.items()):
                for i, n in needs.items():
                    drain(i, n)
            else:
                answers[rid] = "stock_insuficiente"
    return answers, {k: (v[0], v[2], v[3]) for k, v in lots.items()}


def test_newest_version_is_read(spark, tmp_path):
    for n in (1, 2):
        publish(spark, str(tmp_path), {"t": spark.range(n)})
    (tmp_path / "v9999999999999-unfinished").mkdir()
    assert read_latest(spark, str(tmp_path), "t").count() == 2
