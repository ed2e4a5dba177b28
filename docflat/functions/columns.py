"""Column expressions shared by the case queries.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layout of every time text in the documents and the feed.
TIME_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d\z"
DATE_TEXT = r"^\d{4}-\d{2}-\d{2}\z"
# A plain decimal number: optional sign, digits, optional fraction.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# Leading or trailing white space.
OUTER_SPACE = r"^\s+|\s+$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Text with leading and trailing white space removed."""
    return F.regexp_replace(col_of(c), OUTER_SPACE, "")


def norm(c: Column | str) -> Column:
    """Trimmed and upper-cased text; null stays null."""
    return F.upper(strip(c))


def blank(c: Column | str) -> Column:
    """True when the text is null, empty or only white space."""
    c = col_of(c)
    return c.isNull() | (strip(c) == F.lit(""))


def parse_time(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as a zone-less timestamp, else null.

    The fields are assembled with ``try_make_timestamp_ntz`` so the result
    does not depend on the session time zone and impossible dates give null.
    """
    c = col_of(c)

    def part(start: int, length: int) -> Column:
        return F.substring(c, start, length).cast("int")

    made = F.call_function(
        "try_make_timestamp_ntz",
        part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2).cast("decimal(8,6)"),
    )
    return F.when(c.rlike(TIME_TEXT), made)


def parse_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` text as a date, else null."""
    c = col_of(c)
    return F.when(c.rlike(DATE_TEXT), F.call_function("try_to_date", c, F.lit("yyyy-MM-dd")))


def decimal_text(c: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """Trimmed text read as a decimal when it is a plain number, rounded half up."""
    t = strip(c)
    return F.when(t.rlike(PLAIN_NUMBER), t.try_cast(f"decimal({precision},{scale})"))


def score_value(c: Column | str) -> Column:
    """A risk score as decimal(10,2): numbers and numeric text, never codes like ``7d``."""
    return decimal_text(c, 10, 2)


def first_present(array_of_values: Column) -> Column:
    """First non-null element of an array, in array order."""
    return F.get(F.filter(array_of_values, lambda x: x.isNotNull()), 0)


def case_reference(data: Column | str = "data") -> Column:
    """Case reference of a document: first non-null risk reference, else individual reference."""
    d = col_of(data)
    return F.coalesce(
        first_present(d.getField("risks").getField("caseReferenceNumber")),
        first_present(d.getField("kyc").getField("individuals").getField("caseReferenceNumber")),
    )


def count_elements(array: Column) -> Column:
    """Number of elements, 0 when the array is null or absent."""
    return F.when(array.isNull(), 0).otherwise(F.size(array)).cast("int")


def collapse_spaces(c: Column | str) -> Column:
    """Trimmed text with inner runs of white space made one space."""
    return F.regexp_replace(strip(c), r"\s+", " ")
