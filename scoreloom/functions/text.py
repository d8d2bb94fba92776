"""Splitting, trimming and number parsing for delimited log lines."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, regexp_replace, split, substring, when

# The 25 characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_REGEX_METACHARACTERS = r"[\\.^$|?*+()\[\]{}]"


def escape_regex(text: Column) -> Column:
    """Escape regex metacharacters so that `text` is matched literally."""
    return regexp_replace(text, _REGEX_METACHARACTERS, r"\\$0")


def split_fields(line: Column, sep: str) -> Column:
    """Split on every literal `sep`, even inside quotes, preserving empty fields."""
    return split(line, escape_regex(lit(sep)), -1)


def trim(field: Column) -> Column:
    """Strip leading and trailing Unicode whitespace.

    Trimming by a character set is the most expensive parsing step, so it is skipped in the common
    case where the field starts and ends with a visible ASCII character.
    """
    last_byte = substring(field.cast("binary"), -1, 1)
    is_trimmed = field.between("!", "~") & last_byte.between(lit(b"!"), lit(b"~"))
    return when(is_trimmed, field).otherwise(btrim(field, lit(WHITE_SPACE)))


def parse_int64(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a bigint, returning null for invalid or out-of-range input."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))
