"""Time parsing for stored text stamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STORE_STAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"


def parse_processed_at(col: Column) -> Column:
    """TIMESTAMP from the first 19 characters of a stored stamp, read as
    'yyyy-MM-dd HH:mm:ss' (UTC session). Fractions and offsets after them are
    ignored; a 'T' separator, a short or unreadable text gives NULL."""
    head = F.substring(col, 1, 19)
    return F.when(F.length(col) >= 19, F.try_to_timestamp(head, F.lit("yyyy-MM-dd HH:mm:ss")))


def format_store_stamp(ts: Column) -> Column:
    """A timestamp as the store's text form, with milliseconds and no zone."""
    return F.date_format(ts, STORE_STAMP_FORMAT)
