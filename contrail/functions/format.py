"""Rounding and rendering of values as text."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from contrail.functions.parse import _col
from contrail.schema import MISSING


def _half_unit_threshold(scale: int) -> float:
    """Smallest double whose exact value lies above half a unit of the last place."""
    half = Decimal(1).scaleb(-scale) / 2
    d = float(half)
    if Decimal(d) <= half:
        d = math.nextafter(d, math.inf)
    return d


def fixed_decimals_text(c, scale: int) -> Column:
    """Text of a double rounded to `scale` places from its exact binary value, halves to even.

    `format_number` with a plain pattern rounds the exact binary value half-even, as
    printf-style formatting of binary doubles does, except for magnitudes below one
    unit of the last place; those are decided by an exact threshold.
    """
    c = _col(c)
    pattern = "0." + "0" * scale
    unit = "0." + "0" * (scale - 1) + "1"
    small = F.abs(c) < float(Decimal(1).scaleb(-scale))
    # Negative values that round to zero keep their sign, as printf-style formatting does.
    near = F.when(F.abs(c) >= _half_unit_threshold(scale),
                  F.when(c < 0, F.lit("-" + unit)).otherwise(F.lit(unit))) \
        .otherwise(F.when(c < 0, F.lit("-" + pattern)).otherwise(F.lit(pattern)))
    return F.when(c.isNull(), F.lit(None).cast("string")) \
        .when(small, near) \
        .otherwise(F.call_function("format_number", c, F.lit(pattern)))


def round_half_even_decimal(c, scale: int = 4, precision: int = 18) -> Column:
    """DECIMAL(precision, scale) rounded from the exact binary value, halves to even."""
    return fixed_decimals_text(c, scale).try_cast(f"decimal({precision},{scale})")


def clock_text(c) -> Column:
    """HHMM clock value as text zero-padded to at least four digits (`0705`)."""
    c = _col(c)
    return F.when(c.isNotNull(), F.format_string("%04d", c))


def quoted_csv_value(c) -> Column:
    """Text enclosed in double quotes, inner quotes doubled, when it holds a comma or a quote."""
    c = _col(c)
    return F.when(c.contains(",") | c.contains('"'),
                  F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))) \
        .otherwise(c)


def or_missing(c) -> Column:
    """Text of a value, or the missing-value marker for NULL."""
    return F.coalesce(_col(c), F.lit(MISSING))
