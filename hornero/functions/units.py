"""Display precision by unit of measure."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def unit_places(unit: Column) -> Column:
    """Decimal places for a unit, first rule wins: 'kg' or 'lt' inside gives 3; 'und' inside, or
    exactly 'unidad' or 'unid', gives 0; 'g' or 'ml' inside gives 0; anything else 3."""
    u = F.lower(F.coalesce(unit, F.lit("")))
    return (
        F.when(u.contains("kg") | u.contains("lt"), 3)
        .when(u.contains("und") | u.isin("unidad", "unid"), 0)
        .when(u.contains("g") | u.contains("ml"), 0)
        .otherwise(3)
    )


def round_places(x: Column, places: Column, dtype: str = "decimal(13,3)") -> Column:
    """Round half-up to 0 or 3 places chosen per row."""
    return F.when(places == 0, F.round(x, 0)).otherwise(F.round(x, 3)).cast(dtype)


def divide_half_up(amount: Column, by: Column, scale: int) -> Column:
    """``amount / by`` rounded half-up (away from zero) once, to two places, from whole numbers.

    Both sides have at most ``scale`` decimals. Spark's own division rounds its result before a
    second rounding could see the exact value. NULL when ``by`` is 0.
    """
    whole = [F.round(side * 10**scale, 0).cast("decimal(38,0)") for side in (amount, by)]
    top, bottom = F.abs(whole[0]) * 100, F.abs(whole[1])
    parts = F.call_function("div", top * 2 + bottom, F.nullif(bottom * 2, F.lit(0).cast("decimal(38,0)")))
    return (parts * F.signum(amount).cast("int") * F.signum(by).cast("int")).cast("decimal(38,0)") / 100
