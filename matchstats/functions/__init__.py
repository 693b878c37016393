"""Scalar column expressions shared by every job.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never move rows into Python.
"""

from matchstats.functions.text import (
    CONTROL_CHARS,
    format_report_line,
    split_fields,
    strip,
    strip_nbsp_lower,
    without_accents,
)
from matchstats.functions.parse import (
    int_lenient,
    int_strict,
    is_na,
    is_strict_int,
    parse_date,
    parse_flag,
)

__all__ = [
    "CONTROL_CHARS",
    "format_report_line",
    "int_lenient",
    "int_strict",
    "is_na",
    "is_strict_int",
    "parse_date",
    "parse_flag",
    "split_fields",
    "strip",
    "strip_nbsp_lower",
    "without_accents",
]
