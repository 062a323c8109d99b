"""Text column functions: white-space cleaning, Arabic folding, match keys."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Unicode White_Space plus the information separators U+001C-U+001F, which
# Python's str.split() and str.strip() also treat as white space. Java's \s
# misses U+00A0 and U+0085 without the (?U) flag.
WS_CLASS = r"[\s\x1c-\x1f]"
WS_RUN = r"(?U)" + WS_CLASS + "+"
WS_EDGES = r"(?U)^" + WS_CLASS + "+|" + WS_CLASS + "+$"

# Arabic letter folds used for review storage: hamza-carrying alefs to bare
# alef, alef maqsura to ya, ta marbuta to ha.
ARABIC_FOLD_FROM = "إأآىة"
ARABIC_FOLD_TO = "ااايه"


def clean_whitespace(col: Column) -> Column:
    """Collapse every white-space run to one space and trim. NULL stays NULL."""
    return F.trim(F.regexp_replace(col, WS_RUN, " "))


def strip_whitespace(col: Column) -> Column:
    """Remove leading and trailing Unicode white space only."""
    return F.regexp_replace(col, WS_EDGES, "")


def normalize_arabic(col: Column) -> Column:
    """Fold the five Arabic letter variants; NULL becomes ''. Length is unchanged."""
    return F.translate(F.coalesce(col, F.lit("")), ARABIC_FOLD_FROM, ARABIC_FOLD_TO)


# Letters that matching keys write alike, and marks that they write as a space.
_SAME_LETTER = {"أ": "ا", "إ": "ا", "آ": "ا", "ى": "ي", "ؤ": "و", "ئ": "ي", "ـ": ""}
_SPACE_MARKS = "_-/\\|(),:;"


class _KeyLetters(dict):
    """What each character becomes in a matching key, worked out on first use."""

    def __missing__(self, code: int) -> str:
        char = chr(code)
        if char in _SPACE_MARKS:
            key = " "
        elif char in _SAME_LETTER:
            key = _SAME_LETTER[char]
        else:
            base = [c for c in unicodedata.normalize("NFKD", char) if not unicodedata.combining(c)]
            key = "".join(base).casefold()
            if key != char:  # what a character falls into is folded in turn
                key = key.translate(self)
        self[code] = key
        return key


_key_letters = _KeyLetters()


def match_text(text: str | None) -> str:
    """The matching key of one text: compatibility forms, marks and case are
    folded, separators and white space become single spaces; '' for None."""
    return " ".join((text or "").translate(_key_letters).split())


@pandas_udf(StringType())
def match_key(texts: pd.Series) -> pd.Series:
    """Matching keys of a column. Spark has no expression for compatibility
    forms and full case folding."""
    return texts.map(lambda text: match_text(text if isinstance(text, str) else None))
