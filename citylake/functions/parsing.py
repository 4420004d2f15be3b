"""Validation and parsing of raw feed text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that CSV readers conventionally treat as missing values (the default
# NA set of the pandas CSV reader), matched exactly, case-sensitively and
# without trimming.
NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Optional sign, digits, optional fraction: no exponent, no spaces, no NaN.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# Optional minus sign, then digits only.
INTEGER_TEXT = r"^-?[0-9]+\z"
# Decimal with optional exponent, used when profiling feed columns.
DECIMAL_WITH_EXPONENT = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def na_to_null(c) -> Column:
    """NULL for the NA tokens, the value otherwise."""
    c = _col(c)
    return F.when(~c.isin(*NA_TOKENS), c)


def is_plain_decimal(c, trim: bool = True) -> Column:
    """True when the (space-trimmed) text is a plain decimal; NULL stays NULL."""
    c = _col(c)
    return (F.trim(c) if trim else c).rlike(PLAIN_DECIMAL)


def plain_decimal(c, trim: bool = True) -> Column:
    """The text as a double when it is a plain decimal, else NULL."""
    c = _col(c)
    t = F.trim(c) if trim else c
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def is_integer_text(c, bits: int = 64) -> Column:
    """True when the text is an optional minus and digits within the signed
    ``bits`` range. Leading zeros are fine; spaces, signs like ``+`` and
    fractions are not."""
    c = _col(c)
    typ = "bigint" if bits == 64 else "int"
    return F.coalesce(c.rlike(INTEGER_TEXT) & c.try_cast(typ).isNotNull(), F.lit(False))


def integer_text(c, bits: int = 64, trim: bool = False) -> Column:
    """The text as an integer when it is integer text, else NULL."""
    c = _col(c)
    t = F.trim(c) if trim else c
    typ = "bigint" if bits == 64 else "int"
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast(typ))


def parse_price(c) -> Column:
    """Nightly price: trim, drop one leading ``$`` and every ``,``, then read a
    plain decimal; anything else is NULL."""
    t = F.regexp_replace(F.regexp_replace(F.trim(_col(c)), r"^\$", ""), ",", "")
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def whole_date(c) -> Column:
    """Date when the whole text is a valid yyyy-MM-dd, else NULL."""
    return F.when(F.char_length(_col(c)) == 10, yyyy_mm_dd(c))


def yyyy_mm_dd(c) -> Column:
    """Date from the first 10 characters when they are a valid yyyy-MM-dd."""
    d = F.substring(_col(c), 1, 10)
    return F.when(d.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(d, "yyyy-MM-dd"))


def valid_point(lat, lon) -> tuple[Column, Column]:
    """(latitude, longitude) as doubles when both trimmed texts are plain
    decimals within [-90, 90] and [-180, 180]; both NULL otherwise."""
    la, lo = plain_decimal(lat), plain_decimal(lon)
    ok = la.between(-90.0, 90.0) & lo.between(-180.0, 180.0)
    return F.when(ok, la), F.when(ok, lo)
