"""Lenient and strict parsers for the text columns of the raw exports.

The exports keep every column as text. These expressions turn text into typed
values without ever failing a job (``try_cast``), except :func:`int_strict`,
which fails on purpose where a report must not silently drop a bad value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchstats.functions.text import _col, strip

# Integer text: optional sign and digits, optionally followed by a point and digits.
# The integer part is kept ("1.0" -> 1, "60.5" -> 60); "90+2", "NA", "1." are not numbers.
INT_PATTERN = r"^([+-]?[0-9]+)(?:[.][0-9]+)?\z"

# Strict integer text: optional sign and digits only.
STRICT_INT_PATTERN = r"^[+-]?[0-9]+\z"

# A calendar date written yyyy-MM-dd, alone or followed by 'T' or a space and a time part.
DATE_PATTERN = r"(?s)^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ].*)?\z"

# The yyyy-MM-dd part alone (ten characters).
DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Marker of an unplayed match in score columns.
UNPLAYED = "NA"


def _is_digit(ch: Column) -> Column:
    return (ch >= F.lit("0")) & (ch <= F.lit("9"))


def _plain_int(s: Column) -> Column:
    """``[+-]digits`` text as an int. The first and last characters are checked
    here; ``try_cast`` rejects any other character inside and out-of-range
    values. (The checks matter: a cast would also trim a DEL character.)"""
    first, last = F.substring(s, 1, 1), F.substring(s, -1, 1)
    shaped = _is_digit(last) & (_is_digit(first) | first.isin("+", "-")) & ~s.contains(".")
    return F.when(shaped, s.try_cast("int"))


def int_lenient(c: Column | str) -> Column:
    """Integer part of stripped text that reads ``[+-]digits[.digits]``, else NULL.

    Plain integers take a cheap cast; only text with a point goes through the
    regular expression, which costs far more per row."""
    s = strip(c)
    with_point = F.when(s.contains("."), F.regexp_extract(s, INT_PATTERN, 1).try_cast("int"))
    return F.coalesce(_plain_int(s), with_point)


def int_strict(c: Column | str, what: str = "score") -> Column:
    """Stripped ``[+-]digits`` as an int; anything else (NULL included) fails the query."""
    s = strip(c)
    value = _plain_int(s)
    return F.when(value.isNotNull(), value).otherwise(
        F.raise_error(F.concat(F.lit(f"malformed {what}: "), F.coalesce(s, F.lit("NULL"))))
    )


def is_strict_int(c: Column | str) -> Column:
    """True when stripped text is ``[+-]digits`` that fits an int; NULL text gives false."""
    return F.coalesce(_plain_int(strip(c)).isNotNull(), F.lit(False))


def is_na(c: Column | str) -> Column:
    """True when the stripped text is the unplayed marker ``NA``; NULL gives false."""
    return F.coalesce(strip(c) == F.lit(UNPLAYED), F.lit(False))


def parse_date(c: Column | str) -> Column:
    """The valid ``yyyy-MM-dd`` at the start of stripped text, alone or before 'T'
    or a space, as a DATE; every other text gives NULL.

    The first ten characters are checked with a short anchored pattern and
    cast; the rest of the text only needs its first character looked at."""
    s = strip(c)
    head = F.substring(s, 1, 10)
    after = F.substring(s, 11, 1)
    shaped = head.rlike(DAY_PATTERN) & ((F.length(s) == 10) | after.isin("T", " "))
    return F.when(shaped, head.try_cast("date"))


def parse_flag(c: Column | str, true_text: str = "TRUE", false_text: str = "FALSE") -> Column:
    """Exact-text boolean: ``TRUE`` -> true, ``FALSE`` -> false, anything else NULL."""
    col = _col(c)
    return F.when(col == true_text, F.lit(True)).when(col == false_text, F.lit(False))
