"""Reading numbers out of staged text columns without ever failing a task."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from revlens.functions.text import strip_whitespace

# ASCII digits with an optional fraction. Arabic-Indic digits, signs and
# exponents are not accepted.
_DECIMAL = r"^[0-9]+(\.[0-9]+)?$"
_WHOLE = r"^[0-9]+(\.0+)?$"


def parse_whole_number(col: Column) -> Column:
    """BIGINT from text such as '5', ' 5 ' or '5.0'; NULL for anything else
    ('', '5.5', '٥', overflow)."""
    t = strip_whitespace(col)
    digits = F.regexp_extract(t, r"^[0-9]+", 0)
    return F.when(t.rlike(_WHOLE), digits.try_cast("bigint"))


def parse_decimal(col: Column) -> Column:
    """DOUBLE from text with ASCII digits and an optional fraction; else NULL."""
    t = strip_whitespace(col)
    return F.when(t.rlike(_DECIMAL), t.try_cast("double"))


def is_blank(col: Column) -> Column:
    return col.isNull() | (strip_whitespace(col) == "")
