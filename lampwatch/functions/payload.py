"""Column expressions that decode sensor message text ``{timestamp;intensity;voltage}``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lampwatch.functions.rules import col

# Unicode white space, as stripped from both ends of every field: the ASCII
# controls tab..carriage return, the separators 0x1C..0x1F, space, NEL, NBSP,
# ogham space, the en quad..hair space block, line and paragraph separators,
# narrow NBSP, medium math space and ideographic space.
WHITESPACE = "".join(map(chr, [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                               0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))

# A decimal number: optional sign, digits (single underscores allowed between
# digits) with an optional fraction, or a bare fraction, then an optional
# exponent; or nan / inf / infinity in any case.
_DIGITS = "[0-9](?:_?[0-9])*"
NUMBER_PATTERN = (f"^[+-]?(?:{_DIGITS}(?:\\.(?:{_DIGITS})?)?|\\.{_DIGITS})"
                  f"(?:[eE][+-]?{_DIGITS})?$")
SPECIAL_PATTERN = "^(?i)[+-]?(?:nan|inf|infinity)$"

# 'year-month-day hour:minute:second': four-digit year, one or two digits for
# the other fields, one space, nothing else.
TIMESTAMP_PATTERN = "^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$"


def strip_ws(c: str | Column) -> Column:
    """Remove Unicode white space from both ends."""
    return F.btrim(col(c), F.lit(WHITESPACE))


def payload_fields(payload: str | Column) -> Column:
    """Strip any run of braces from both ends, then split on ';'."""
    return F.split(F.btrim(col(payload), F.lit("{}")), ";", -1)


def is_number(text: str | Column) -> Column:
    t = col(text)
    return F.coalesce(t.rlike(NUMBER_PATTERN) | t.rlike(SPECIAL_PATTERN), F.lit(False))


def parse_number(text: str | Column) -> Column:
    """The double of an accepted number text; nan gives NULL, inf stays infinite."""
    t = col(text)
    lower = F.lower(t)
    return (F.when(t.rlike(NUMBER_PATTERN), F.replace(t, F.lit("_"), F.lit("")).try_cast("double"))
            .when(lower.rlike("^-(inf|infinity)$"), F.lit(float("-inf")))
            .when(lower.rlike("^\\+?(inf|infinity)$"), F.lit(float("inf"))))


def parse_reading_time(text: str | Column) -> Column:
    """TIMESTAMP_NTZ of a valid 'yyyy-M-d H:m:s' text, else NULL."""
    t = col(text)
    return F.when(t.rlike(TIMESTAMP_PATTERN), t.try_cast("timestamp_ntz"))
