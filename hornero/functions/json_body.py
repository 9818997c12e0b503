"""Typed access to JSON request bodies through Spark's VARIANT type.

A body is parsed once with ``try_parse_json`` (NULL when unreadable). Each field can then be
inspected for its JSON type, so a rule can tell a missing key from a null, a number from a numeric
string and a string from anything else, without a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hornero.functions.text import strip

NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def parse(body: Column | str = "body") -> Column:
    c = F.col(body) if isinstance(body, str) else body
    return F.try_parse_json(c)


def _path(key: str) -> str:
    return "$." + key if key.replace("_", "").isalnum() and key.isascii() else "$['" + key + "']"


def field(v: Column, key: str) -> Column:
    """The field as a VARIANT (NULL when absent)."""
    return F.try_variant_get(v, _path(key), "variant")


def kind(v: Column, key: str) -> Column:
    """JSON type of a field: BIGINT, DECIMAL(p,s), DOUBLE, STRING, BOOLEAN, VOID (null),
    OBJECT<...>, ARRAY<...>, or NULL when the key is absent."""
    return F.schema_of_variant(field(v, key))


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def is_number_kind(k: Column) -> Column:
    return k.isin(*NUMERIC_TYPES) | k.startswith("DECIMAL")


def absent(v: Column, key: str) -> Column:
    """Absent or JSON null."""
    k = kind(v, key)
    return k.isNull() | (k == "VOID")


def text(v: Column, key: str) -> Column:
    """The field when it is a JSON string, else NULL."""
    return F.when(kind(v, key) == "STRING", F.try_variant_get(v, _path(key), "string"))


def any_text(v: Column, key: str) -> Column:
    """The field rendered as text whatever its JSON type (numbers as written, NULL for null)."""
    return F.when(~absent(v, key), F.try_variant_get(v, _path(key), "string"))


def number(v: Column, key: str, dtype: str = "decimal(38,10)") -> Column:
    """A JSON number, or a string holding one; NULL for anything else."""
    k = kind(v, key)
    raw = F.when(k == "STRING", F.trim(F.try_variant_get(v, _path(key), "string")))
    return F.when(is_number_kind(k), F.try_variant_get(v, _path(key), dtype)).when(
        k == "STRING", raw.try_cast(dtype)
    )


def integer(v: Column, key: str) -> Column:
    """A number (or numeric string) with no fractional part, as bigint; NULL otherwise."""
    n = number(v, key)
    return F.when(n == F.floor(n), n.try_cast("bigint"))


def is_blank_text(v: Column, key: str) -> Column:
    """A JSON string that is empty after trimming white space."""
    t = text(v, key)
    return t.isNotNull() & (F.length(strip(t)) == 0)


def array_of(v: Column, key: str, element_type: str) -> Column:
    """A JSON array field as a typed Spark array (elements that do not fit become NULL)."""
    return F.when(kind(v, key).startswith("ARRAY"), F.try_variant_get(v, _path(key), f"array<{element_type}>"))
