"""Deterministic review ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def review_id(data_source: Column, raw_review: Column, author_name: Column, time_key: Column) -> Column:
    """Lower-case hex MD5 of the compact JSON array of the four key texts.

    ``to_json`` writes no spaces, leaves non-ASCII characters unescaped and
    writes NULL as ``null``, so rows that differ only by a NULL do not collide
    (``concat_ws`` would skip NULLs). The id depends on the values alone, never
    on partitioning or order.
    """
    return F.md5(F.to_json(F.array(data_source.cast("string"), raw_review.cast("string"),
                                   author_name.cast("string"), time_key.cast("string"))))
