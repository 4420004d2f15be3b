"""Column expressions. Every function takes and returns ``Column``s built from
``pyspark.sql.functions`` only, so they stay inside whole-stage codegen, and
they never raise on bad input (``try_*`` casts), whatever the ANSI setting."""

from citylake.functions.parsing import (
    NA_TOKENS,
    integer_text,
    is_integer_text,
    is_plain_decimal,
    na_to_null,
    parse_price,
    plain_decimal,
    valid_point,
    yyyy_mm_dd,
)
from citylake.functions.occurrence import legacy_occurrence_time, occurrence_time
from citylake.functions.address import extract_zip, format_address

__all__ = [
    "NA_TOKENS", "integer_text", "is_integer_text", "is_plain_decimal", "na_to_null",
    "parse_price", "plain_decimal", "valid_point", "yyyy_mm_dd",
    "legacy_occurrence_time", "occurrence_time", "extract_zip", "format_address",
]
