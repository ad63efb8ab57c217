"""Strict text-to-value parsing as Column expressions.

All parsers return NULL for text that is not a valid value of the type, never an
error, so one bad field cannot fail a job (ANSI mode makes plain casts throw).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from contrail.schema import LINE_FIELDS, MISSING

# Integer text: optional sign and digits; leading zeros are allowed (`0700`).
INT_PATTERN = r"^[+-]?[0-9]+$"
# Decimal number: sign, fraction and exponent allowed, surrounding spaces ignored.
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# Calendar date written YYYY-MM-DD.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_int_text(c) -> Column:
    """Integer text that fits an INT."""
    c = _col(c)
    return c.rlike(INT_PATTERN) & c.try_cast("int").isNotNull()


def is_decimal_text(c) -> Column:
    return _col(c).rlike(DECIMAL_PATTERN)


def is_date_text(c) -> Column:
    c = _col(c)
    return c.rlike(DATE_PATTERN) & c.try_cast("date").isNotNull()


def parse_int(c) -> Column:
    """Integer text to INT; NULL when not an integer or out of range."""
    c = _col(c)
    return F.when(c.rlike(INT_PATTERN), c.try_cast("int"))


def parse_decimal(c) -> Column:
    """Decimal-number text to DOUBLE; NULL otherwise (`NA`, `12.5.0`, empty)."""
    c = _col(c)
    return F.when(is_decimal_text(c), F.trim(c).try_cast("double"))


def parse_date(c) -> Column:
    """YYYY-MM-DD text to DATE; NULL for other layouts and impossible dates."""
    c = _col(c)
    return F.when(c.rlike(DATE_PATTERN), c.try_cast("date"))


def parse_code(c) -> Column:
    """Code text kept exactly; empty text is NULL."""
    c = _col(c)
    return F.when(c != "", c)


PARSERS = {"int": parse_int, "decimal": parse_decimal, "date": parse_date, "code": parse_code}
CHECKS = {"int": is_int_text, "decimal": is_decimal_text, "date": is_date_text,
          "code": lambda c: _col(c) != ""}


def split_line(line) -> Column:
    """Split a flight line at every comma, keeping empty fields."""
    return F.split(_col(line), ",", -1)


def computed_once(*values: Column) -> Column:
    """Named values as columns of a generated row.

    Filters on generated columns stay above the generator, so a filter on parsed fields does not
    split and parse the line again for every condition.
    """
    return F.inline(F.array(F.struct(*values)))


def field(fields: Column, i: int) -> Column:
    """0-based field of a split line; NULL when the line is shorter."""
    return F.get(fields, i)


def usable_field(fields: Column, i: int) -> Column:
    """Field i when present, non-empty and not the missing-value marker, else NULL."""
    f = field(fields, i)
    return F.when((f != MISSING) & (f != ""), f)


def decoded_fields(fields: Column) -> list[Column]:
    """The ten typed fields of a split line; a missing, `false` or unparseable field is NULL."""
    out = []
    for i, (name, kind) in enumerate(LINE_FIELDS):
        out.append(PARSERS[kind](usable_field(fields, i)).alias(name))
    return out


def accepted_line(fields: Column) -> Column:
    """True when the line has exactly ten fields, each `false` or a valid value of its type."""
    cond = F.size(fields) == len(LINE_FIELDS)
    for i, (_, kind) in enumerate(LINE_FIELDS):
        f = field(fields, i)
        cond = cond & ((f == MISSING) | F.coalesce(CHECKS[kind](f), F.lit(False)))
    return cond


def complete_line(line, fields: Column) -> Column:
    """True when the text has no `false` and its first ten fields parse.

    Codes only need to be present; integers, the date and both delays must parse.
    """
    cond = (~_col(line).contains(MISSING)) & (F.size(fields) >= len(LINE_FIELDS))
    for i, (_, kind) in enumerate(LINE_FIELDS):
        if kind != "code":
            cond = cond & F.coalesce(CHECKS[kind](field(fields, i)), F.lit(False))
    return F.coalesce(cond, F.lit(False))


def file_name(path) -> Column:
    """The part of a path after its last `/`."""
    return F.substring_index(_col(path), "/", -1)
