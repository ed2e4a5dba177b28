"""Why a file text is not one JSON document.

Spark decides validity on the JVM (see :mod:`docflat.sources.landing`);
this helper only names the reason for the few texts found invalid, which
needs to know where the first JSON value ends.  It runs as an
Arrow-batched pandas UDF over those texts alone.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_SPACE = re.compile(r"[ \t\r\n]*")


def _no_constants(name: str):
    raise ValueError(f"{name} is not JSON")


_DECODER = json.JSONDecoder(strict=True, parse_constant=_no_constants)


def _values(text: str):
    """Yield successive top-level JSON values; raises ValueError at the first malformed one."""
    pos = _SPACE.match(text, 0).end()
    while pos < len(text):
        value, pos = _DECODER.raw_decode(text, pos)
        yield value
        pos = _SPACE.match(text, pos).end()


def problem(text: str | None) -> str:
    """'multiple_roots', 'not_object' or 'malformed' for a non-blank UTF-8 text that is not valid."""
    if text is None:
        return "malformed"
    roots = []
    try:
        for value in _values(text):
            roots.append(value)
            if len(roots) > 1:
                return "multiple_roots"
    except (ValueError, RecursionError):
        # A failure after one complete root leaves no second complete value.
        return "malformed"
    if len(roots) == 1:
        root = roots[0]
        is_doc = isinstance(root, dict) or (isinstance(root, list) and all(isinstance(x, dict) for x in root))
        return "malformed" if is_doc else "not_object"
    return "malformed"


@F.pandas_udf(StringType())
def json_problem(texts: pd.Series) -> pd.Series:
    return texts.map(problem)


def problem_of(text: Column) -> Column:
    return json_problem(text)
