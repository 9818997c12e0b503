"""Field rules for JSON request bodies, reported as 'key:rule' codes.

Each field yields at most one code, its first failing rule; a body's errors are the codes of its
fields in rule order. A key is missing when absent or null, or, for text, empty after trimming.
Numbers may be JSON numbers or numeric strings; other values fail with ':type'.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from hornero.functions import json_body as J
from hornero.functions.text import strip

#: A date, with or without a time of day (seconds, fractions and zone optional).
ISO_SHAPE = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9]([.,][0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?$"
)


def _code(key: str, rule: str) -> Column:
    return F.lit(f"{key}:{rule}")


def text_rule(
    v: Column,
    key: str,
    required: bool = True,
    max_len: int | None = None,
    enum: Sequence[str] | None = None,
    lower_enum: bool = False,
    pattern: str | None = None,
    when: Column | None = None,
) -> Column:
    """A text field: required, type, length (characters after trimming), enum, format."""
    k = J.kind(v, key)
    raw = F.when(k == "STRING", F.try_variant_get(v, "$." + key, "string"))
    trimmed = strip(raw)
    missing = k.isNull() | (k == "VOID") | ((k == "STRING") & (F.length(trimmed) == 0))
    expr = F.when(missing, _code(key, "required") if required else F.lit(None).cast("string"))
    expr = expr.when(k != "STRING", _code(key, "type"))
    if max_len is not None:
        expr = expr.when(F.length(trimmed) > max_len, _code(key, "length"))
    if enum is not None:
        probe = F.lower(raw) if lower_enum else raw
        expr = expr.when(~probe.isin(*enum), _code(key, "enum"))
    if pattern is not None:
        expr = expr.when(~trimmed.rlike(pattern), _code(key, "format"))
    if when is not None:
        expr = F.when(when, expr)
    return expr


def number_rule(
    v: Column,
    key: str,
    required: bool = True,
    integer: bool = False,
    positive: bool = False,
    minimum: float | None = None,
    between: tuple[float, float] | None = None,
    positive_when_missing: bool = False,
) -> Column:
    """A numeric field: required, type, integer, positive (> 0), min (>= bound), range."""
    k = J.kind(v, key)
    n = J.number(v, key)
    missing = k.isNull() | (k == "VOID")
    if positive_when_missing:
        expr = F.when(missing, _code(key, "positive"))
    else:
        expr = F.when(missing, _code(key, "required") if required else F.lit(None).cast("string"))
    expr = expr.when(n.isNull(), _code(key, "type"))
    if integer:
        expr = expr.when(n != F.floor(n), _code(key, "integer"))
    if positive:
        expr = expr.when(n <= 0, _code(key, "positive"))
    if minimum is not None:
        expr = expr.when(n < minimum, _code(key, "min"))
    if between is not None:
        expr = expr.when((n < between[0]) | (n > between[1]), _code(key, "range"))
    return expr


def iso_date_rule(v: Column, key: str) -> Column:
    """Required ISO calendar date yyyy-MM-dd, optionally followed by a time part; it must exist."""
    k = J.kind(v, key)
    raw = F.when(k == "STRING", F.try_variant_get(v, "$." + key, "string"))
    trimmed = strip(raw)
    missing = k.isNull() | (k == "VOID") | ((k == "STRING") & (F.length(trimmed) == 0))
    day = F.try_to_timestamp(F.substring(trimmed, 1, 10), F.lit("yyyy-MM-dd"))
    shape = trimmed.rlike(ISO_SHAPE)
    return (
        F.when(missing, _code(key, "required"))
        .when(k != "STRING", _code(key, "type"))
        .when(~shape | day.isNull(), _code(key, "format"))
    )


def errors(v: Column, is_obj: Column, field_codes: Sequence[Column]) -> Column:
    """All field codes in order; a body that is not a JSON object gives only 'body:json'."""
    return F.when(~is_obj, F.array(F.lit("body:json"))).otherwise(F.array_compact(F.array(*field_codes)))
