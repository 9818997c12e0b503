"""Text normalisation used for keys, search and name ordering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spanish accented letters and the plain letters they fold to (after lower-casing).
ACCENTED = "áéíóúüñ"
PLAIN = "aeiouun"

# White space as JavaScript's trim() sees it: ASCII white space, no-break space and BOM.
_EDGE_SPACE = r"^[\s\u00a0\ufeff\u2028\u2029]+|[\s\u00a0\ufeff\u2028\u2029]+$"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold(c: Column | str) -> Column:
    """Lower case with the Spanish accents removed: the comparison and ordering key for names."""
    return F.translate(F.lower(col_(c)), ACCENTED, PLAIN)


def strip(c: Column | str) -> Column:
    """Remove surrounding white space (tabs and line breaks too, unlike Spark's ``trim``)."""
    return F.regexp_replace(col_(c), _EDGE_SPACE, "")


def email_key(c: Column | str) -> Column:
    """Emails compare trimmed and lower-cased."""
    return F.lower(strip(c))


def blank_to_null(c: Column | str) -> Column:
    """Empty (after trimming) optional text becomes NULL; other text is kept as sent."""
    return F.when(F.length(strip(c)) > 0, col_(c))


def trimmed_or_null(c: Column | str) -> Column:
    """Text trimmed, with empty text as NULL."""
    s = strip(c)
    return F.when(F.length(s) > 0, s)
