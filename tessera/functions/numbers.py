"""Number parsing expressions for integer codes and Brazilian amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.text import WHITESPACE_CLASS, stripped_text

# Number text with an integral value: digits with an optional all-zero
# fraction ('3', '03', '3.0', '3.'), or a zero fraction alone ('.0').
_INTEGRAL = r"^[+-]?([0-9]+(\.0*)?|\.0+)$"
_PADDED_INTEGRAL = rf"^{WHITESPACE_CLASS}*[+-]?([0-9]+(\.0*)?|\.0+){WHITESPACE_CLASS}*$"
# A Brazilian amount once every '.' is removed: optional '-', digits and at
# most one ',' as the decimal mark.
_LOCALE_AMOUNT = r"^-?([0-9]+,?[0-9]*|,[0-9]+)$"

MONEY = "decimal(15,2)"


def parse_integer(c: Column | str, stripped: bool = False) -> Column:
    """Integer value of number text with an integral value, else NULL.

    '3', '03', '3.0' and ' 3' give 3; '3.5', 'x' and blank give NULL; values
    beyond the 64-bit range give NULL.
    """
    s = stripped_text(c, stripped)
    whole = F.substring_index(s, ".", 1)
    value = F.when(whole.isin("", "+", "-"), F.lit(0).cast("bigint")).otherwise(whole.try_cast("bigint"))
    return F.when(s.rlike(_INTEGRAL), value)


def is_integer(c: Column | str) -> Column:
    """Whether ``parse_integer`` gives a value; only long text needs the parse, for its range."""
    text = F.col(c) if isinstance(c, str) else c
    return F.coalesce(
        text.rlike(_PADDED_INTEGRAL) & F.when(F.length(text) <= 18, F.lit(True)).otherwise(parse_integer(text).isNotNull()),
        F.lit(False))


def _amount_parts(c: Column | str, stripped: bool) -> tuple[Column, Column]:
    s = F.translate(stripped_text(c, stripped), ".", "")
    return s.rlike(_LOCALE_AMOUNT), F.translate(s, ",", ".")


def parse_locale_amount(c: Column | str, stripped: bool = False) -> Column:
    """Parse '1.234,56' style text to decimal(15,2).

    Every '.' is a thousands mark and is removed ('12.5' is 125.00); the ','
    is the decimal mark. Rounds half away from zero to 2 places. Text that is
    not a number, or has more than 13 integer digits, is NULL.
    """
    valid, text = _amount_parts(c, stripped)
    return F.when(valid, text.try_cast(MONEY))


def amount_out_of_bounds(c: Column | str) -> Column:
    """True for amount text that is a number too large for decimal(15,2); 13 characters always fit."""
    valid, text = _amount_parts(c, False)
    raw = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.when(F.length(raw) > 13, valid & text.try_cast(MONEY).isNull()), F.lit(False))


def in_range(c: Column | str, bounds: tuple[int, int]) -> Column:
    """True when an integer value lies within ``bounds``; NULL passes."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNull() | c.between(bounds[0], bounds[1])
