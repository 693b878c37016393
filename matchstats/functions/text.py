"""Text expressions: stripping, splitting raw lines and rendering report lines."""

from __future__ import annotations

import functools
import sys
import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: what "trim" removes from both ends of a field.
# This is the set a JVM String.trim() strips (space and all control characters),
# which the raw feeds were written against. Tabs, carriage returns and NUL are in it;
# the no-break space U+00A0 and the byte-order mark U+FEFF are not.
CONTROL_CHARS = "".join(chr(code) for code in range(0x21))

# The no-break space U+00A0, also stripped when names are normalised for comparison.
NO_BREAK_SPACE = "\u00a0"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove U+0000..U+0020 from both ends; NULL stays NULL.

    Most values have nothing to strip, so the trim only runs when the first or
    last character is at most U+0020 (a one-character comparison in UTF-8 byte
    order, where every longer character sorts above the space)."""
    col = _col(c)
    edge = (F.substring(col, 1, 1) <= F.lit(" ")) | (F.substring(col, -1, 1) <= F.lit(" "))
    return F.when(edge, F.btrim(col, F.lit(CONTROL_CHARS))).otherwise(col)


def strip_nbsp_lower(c: Column | str) -> Column:
    """Normalised spelling of a name: strip control characters, spaces and
    no-break spaces at both ends, then lower-case (Unicode aware)."""
    return F.lower(F.btrim(_col(c), F.lit(CONTROL_CHARS + NO_BREAK_SPACE)))


@functools.cache
def _accents() -> tuple[str, str]:
    """Every accented letter beside its plain letter, then all combining marks."""
    plain, marks = {}, []
    for char in map(chr, range(0x80, sys.maxunicode + 1)):
        if unicodedata.category(char).startswith("M"):
            marks.append(char)
        elif unicodedata.decomposition(char) and unicodedata.normalize("NFD", char) != char:
            base = [c for c in unicodedata.normalize("NFD", char) if not unicodedata.category(c).startswith("M")]
            if len(base) == 1:
                plain[char] = base[0]
    return "".join([*plain, *marks]), "".join(plain.values())


def without_accents(c: Column | str) -> Column:
    """The text with accented letters replaced by their plain letters and without
    combining marks. Letters of their own, such as ``ø`` and ``ß``, stay."""
    return F.translate(_col(c), *_accents())


def split_fields(line: Column | str) -> Column:
    """Split a raw CSV line on every comma (quotes carry no meaning), drop the
    trailing empty fields and strip each remaining field.

    Trailing fields are "empty" before stripping, exactly as a plain string split
    that discards trailing empty strings: ``a,b, `` keeps its last field. A line of
    commas only, or an empty line, yields an empty array.
    """
    raw = F.regexp_replace(_col(line), r",+\z", "")
    parts = F.when(raw == "", F.array().cast("array<string>")).otherwise(F.split(raw, ",", -1))
    return F.transform(parts, lambda p: strip(p))


def format_report_line(team: Column | str, matches: Column | str, *pcts: Column | str) -> Column:
    """Render a head-to-head row as ``Team,Matches,W.w,D.d,L.l``.

    Percentages get exactly one decimal with a point as separator whatever the
    JVM locale, because ``format_number``/``format_string`` are not used: the value
    is already a multiple of 0.1, so tenths are printed from integer arithmetic.
    """
    rendered = [_one_decimal(_col(p)) for p in pcts]
    return F.concat_ws(",", _col(team), _col(matches).cast("string"), *rendered)


def report_line(report: DataFrame) -> Column:
    """All columns of a report row joined by commas: dates as ``yyyy-MM-dd``, shares
    with one decimal, NULL as nothing."""
    values = (_one_decimal(F.col(c)) if kind == "double" else F.col(c).cast("string") for c, kind in report.dtypes)
    return F.concat_ws(",", *(F.coalesce(v, F.lit("")) for v in values))


def _one_decimal(p: Column) -> Column:
    tenths = F.round(p * 10).cast("long")
    sign = F.when(tenths < 0, F.lit("-")).otherwise(F.lit(""))
    mag = F.abs(tenths)
    return F.concat(sign, (mag / 10).cast("long").cast("string"), F.lit("."), (mag % 10).cast("string"))
