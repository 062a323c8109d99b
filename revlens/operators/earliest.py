"""Keep one row per key: the earliest copy by an ordering, NULLs last.

Implemented as a ``min`` over a struct whose leading fields are the sort key,
which Spark aggregates partially on the map side. A key repeated across many
batches (a third of all rows, say) is reduced inside each task before the
shuffle, unlike a ``row_number`` window, which would send every copy of the
hot key to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def earliest_per_key(df: DataFrame, key: str, order: list[Column], count_as: str | None = None,
                     extra: dict[str, Column] | None = None) -> DataFrame:
    """One row per ``key`` value: the row minimal under ``order`` (each order
    column ascending, NULLs last), with optional copy count ``count_as`` and
    ``extra`` aggregate columns over all of the key's rows."""
    sort_fields = []
    for i, col in enumerate(order):
        sort_fields.append(col.isNull().alias(f"_n{i}"))
        sort_fields.append(col.alias(f"_v{i}"))
    payload = [c for c in df.columns if c != key]
    packed = F.struct(*sort_fields, F.struct(*payload).alias("_row"))
    aggs = [F.min(packed).alias("_best")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    extra = extra or {}
    out = df.groupBy(key).agg(*aggs, *[agg.alias(name) for name, agg in extra.items()])
    cols = [key] + [F.col("_best._row")[c].alias(c) for c in payload]
    if count_as:
        cols.append(count_as)
    return out.select(*cols, *extra.keys())
