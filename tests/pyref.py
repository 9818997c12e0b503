"""Plain-Python restatements of the request rules, used as brute-force references in tests."""

from __future__ import annotations

import json
import re
import unicodedata
from decimal import Decimal, InvalidOperation

ABSENT = object()


def parse(body):
    if body is None:
        return None
    try:
        v = json.loads(body)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def get(obj, key):
    return obj.get(key, ABSENT) if isinstance(obj, dict) else ABSENT


def missing(v):
    return v is ABSENT or v is None


def is_text(v):
    return isinstance(v, str)


def strip(s):
    return s.strip(" \t\n\r\x0b\x0c ﻿  ")


def number(v):
    if isinstance(v, bool) or v is ABSENT or v is None:
        return None
    if isinstance(v, (int, float)):
        return Decimal(str(v))
    if isinstance(v, str):
        s = v.strip()
        if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", s):
            return None
        try:
            return Decimal(s)
        except InvalidOperation:
            return None
    return None


def text_rule(obj, key, required=True, max_len=None, enum=None, lower_enum=False, pattern=None):
    v = get(obj, key)
    if missing(v) or (is_text(v) and len(strip(v)) == 0):
        return f"{key}:required" if required else None
    if not is_text(v):
        return f"{key}:type"
    t = strip(v)
    if max_len is not None and len(t) > max_len:
        return f"{key}:length"
    if enum is not None and ((t.lower() if lower_enum else v) not in enum):
        return f"{key}:enum"
    if pattern is not None and not re.search(pattern, t):
        return f"{key}:format"
    return None


def number_rule(obj, key, required=True, integer=False, positive=False, minimum=None, between=None, missing_code="required"):
    v = get(obj, key)
    if missing(v):
        return (f"{key}:{missing_code}" if missing_code != "required" else f"{key}:required") if required else None
    n = number(v)
    if n is None:
        return f"{key}:type"
    if integer and n != n.to_integral_value():
        return f"{key}:integer"
    if positive and n <= 0:
        return f"{key}:positive"
    if minimum is not None and n < minimum:
        return f"{key}:min"
    if between is not None and not (between[0] <= n <= between[1]):
        return f"{key}:range"
    return None


def iso_date_rule(obj, key):
    import datetime as dt

    v = get(obj, key)
    if missing(v) or (is_text(v) and len(strip(v)) == 0):
        return f"{key}:required"
    if not is_text(v):
        return f"{key}:type"
    t = strip(v)
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}([T ].*)?", t, flags=re.S):
        return f"{key}:format"
    try:
        dt.date(int(t[0:4]), int(t[5:7]), int(t[8:10]))
    except ValueError:
        return f"{key}:format"
    return None


def errors(obj, rules):
    if obj is None:
        return ["body:json"]
    return [e for e in (r(obj) for r in rules) if e]


def fold(s):
    return s.lower().translate(str.maketrans("áéíóúüñ", "aeiouun")) if s is not None else None


def nfc(s):
    return unicodedata.normalize("NFC", s)
