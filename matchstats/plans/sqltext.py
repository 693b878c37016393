"""SQL text for the reference queries that check the Spark jobs.

The reference queries run in DuckDB over the same Parquet tables, registered as
views under their table names. They restate each job's rules in plain SQL, by a
different route where possible, so that a mistake in a Spark plan does not
repeat itself in its check. These helpers render the shared parsing rules.
"""

from __future__ import annotations

# Both ends of a value, U+0000..U+0020 (RE2 syntax).
_EDGES = r"'^[\x00-\x20]+|[\x00-\x20]+$'"


def strip(x: str) -> str:
    """Remove U+0000..U+0020 from both ends."""
    return f"regexp_replace({x}, {_EDGES}, '', 'g')"


def int_(x: str) -> str:
    """Integer part of stripped ``[+-]digits[.digits]``, else NULL."""
    return f"TRY_CAST(NULLIF(regexp_extract({strip(x)}, '^([+-]?[0-9]+)([.][0-9]+)?$', 1), '') AS INTEGER)"


def date_(x: str) -> str:
    """Leading ``yyyy-MM-dd`` of stripped text, alone or before 'T' or a space, else NULL."""
    return (
        f"TRY_CAST(NULLIF(regexp_extract({strip(x)}, '(?s)^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})([T ].*)?$', 1), '')"
        " AS DATE)"
    )


def pct(part: str, total: str) -> str:
    """Percentage rounded half up to one decimal, in integer arithmetic."""
    return (
        f"CASE WHEN ({total}) > 0 THEN CAST((2000 * CAST({part} AS BIGINT) + ({total})) // (2 * ({total})) AS DOUBLE)"
        " / 10.0 ELSE 0.0 END"
    )


def in_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)
