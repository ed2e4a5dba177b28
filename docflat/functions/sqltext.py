"""SQL text of the shared column rules, for queries written as SQL.

Each helper returns a Spark SQL expression over the expression text it is
given; they mirror :mod:`docflat.functions.columns` one for one.
"""

from __future__ import annotations

OUTER_SPACE = r"'^\\s+|\\s+$'"


def strip(x: str) -> str:
    """Text trimmed of leading and trailing white space."""
    return f"regexp_replace({x}, {OUTER_SPACE}, '')"


def norm(x: str) -> str:
    """Trimmed, upper-cased text."""
    return f"upper({strip(x)})"


def blank(x: str) -> str:
    """Null, empty or white space only."""
    return f"({x} IS NULL OR {strip(x)} = '')"


def score_value(x: str) -> str:
    """Plain-number text as decimal(10,2), else null."""
    return (f"CASE WHEN {strip(x)} RLIKE '^[+-]?[0-9]+(\\\\.[0-9]+)?$' "
            f"THEN try_cast({strip(x)} AS DECIMAL(10,2)) END")


def parse_time(x: str) -> str:
    """``yyyy-MM-dd HH:mm:ss`` text as timestamp_ntz, else null."""
    parts = ", ".join(
        f"int(substring({x}, {start}, {length}))" for start, length in ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2))
    )
    return (f"CASE WHEN {x} RLIKE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-5][0-9]\\\\z' "
            f"THEN try_make_timestamp_ntz({parts}, CAST(substring({x}, 18, 2) AS DECIMAL(8,6))) END")


def parse_date(x: str) -> str:
    """``yyyy-MM-dd`` text as a date, else null."""
    return f"CASE WHEN {x} RLIKE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}\\\\z' THEN try_to_date({x}, 'yyyy-MM-dd') END"
