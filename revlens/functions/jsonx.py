"""Strict JSON parsing into VARIANT, and the model-output repair chain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions.text import WS_CLASS, WS_EDGES

# try_parse_json accepts trailing text after the first value. Parsing the
# text as the first element of a two-element array with this end marker and
# requiring exactly that shape rejects anything after the value.
_END_MARK = "revlens-end"


def with_strict_json(df: DataFrame, src: str, dst: str) -> DataFrame:
    """Add ``dst``: the VARIANT of column ``src`` when it is exactly one strict
    JSON value, else NULL.

    Strict means: no single quotes, NaN, trailing commas, repeated keys or
    trailing text. The wrapped parse is its own projected column, so it is
    evaluated once per row even though the check reads it three times.
    """
    tmp = f"_{dst}_wrapped"
    wrapped = F.try_parse_json(F.concat(F.lit("["), F.col(src), F.lit(f',"{_END_MARK}"]')))
    out = df.withColumn(tmp, F.try_variant_get(wrapped, "$", "array<variant>"))
    parts = F.col(tmp)
    ok = (F.size(parts) == 2) & (F.try_variant_get(F.get(parts, 1), "$", "string") == F.lit(_END_MARK))
    return out.withColumn(dst, F.when(ok, F.get(parts, 0))).drop(tmp)


def as_array(v: Column) -> Column:
    """ARRAY<VARIANT> when the variant is a JSON array, else NULL."""
    return F.try_variant_get(v, "$", "array<variant>")


def field(v: Column, name: str) -> Column:
    """The raw member ``name`` of a JSON object as VARIANT; SQL NULL when absent
    or when ``v`` is not an object (a JSON null member stays a variant null)."""
    quoted = name.replace("\\", "\\\\").replace('"', '\\"')
    return F.try_variant_get(v, f'$["{quoted}"]', "variant")


def scalar_text(v: Column) -> Column:
    """Text of a JSON scalar (strings unquoted, numbers and booleans as JSON
    text); NULL for SQL NULL, JSON null, objects and arrays."""
    kind = F.schema_of_variant(v)
    is_scalar = ~(kind.startswith("OBJECT") | kind.startswith("ARRAY") | (kind == "VOID"))
    return F.when(is_scalar, F.try_variant_get(v, "$", "string"))


def is_string(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v) == "STRING", F.lit(False))


# Fence and edge patterns of the repair chain. (?d) makes only a line feed end
# a line; (?U) makes \s cover Unicode white space.
_FENCE_JSON_AT_LINE_START = r"(?mdiU)^```json" + WS_CLASS + "*"
_FENCE_AT_LINE_START = r"(?mdU)^```" + WS_CLASS + "*"
_FENCE_AT_LINE_END = r"(?mdU)" + WS_CLASS + "*```" + WS_CLASS + "*$"
_BRACKETED_SPAN = r"(?s)\[.*\]"


def with_repaired_json(df: DataFrame, src: str, dst: str) -> DataFrame:
    """Add ``dst``: model text of column ``src`` turned into candidate JSON.

    Steps, in order: strip; drop ```json and ``` fences at line starts and
    ``` at line ends; drop one pair of enclosing double quotes; unescape \\",
    then \\n, then \\\\; keep the span from the first [ to the last ] when
    there is one; strip. The steps can break valid JSON holding escaped
    quotes; that is the defined behaviour. Steps that read their input more
    than once get their own projected column, so each runs once per row.
    """
    a, b = f"_{dst}_a", f"_{dst}_b"
    s = F.regexp_replace(F.col(src), WS_EDGES, "")
    s = F.regexp_replace(s, _FENCE_JSON_AT_LINE_START, "")
    s = F.regexp_replace(s, _FENCE_AT_LINE_START, "")
    s = F.regexp_replace(s, _FENCE_AT_LINE_END, "")
    out = df.withColumn(a, s)
    x = F.col(a)
    inner = F.when(F.length(x) >= 2, x.substr(F.lit(2), F.length(x) - F.lit(2))).otherwise(F.lit(""))
    s = F.when(x.startswith('"') & x.endswith('"'), inner).otherwise(x)
    s = F.replace(s, F.lit('\\"'), F.lit('"'))
    s = F.replace(s, F.lit("\\n"), F.lit("\n"))
    s = F.replace(s, F.lit("\\\\"), F.lit("\\"))
    out = out.withColumn(b, s)
    y = F.col(b)
    span = F.regexp_extract(y, _BRACKETED_SPAN, 0)
    cut = F.when(y.rlike(_BRACKETED_SPAN), span).otherwise(y)
    return out.withColumn(dst, F.regexp_replace(cut, WS_EDGES, "")).drop(a, b)
