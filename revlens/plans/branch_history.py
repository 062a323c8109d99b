"""Each branch's reviews in order of time, as few long model requests.

Which request a line belongs to depends on all lines before it, so that step runs through
a place's lines one after the other. It reads only their sizes; the texts are put together
afterwards, request by request.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.text import clean_whitespace
from revlens.session import materialize

MAX_BYTES = 200_000


def _fill_requests(max_bytes: int):
    """Number the requests of sorted (place_name, line, size) rows."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, request, used = None, 0, 0
        for batch in batches:
            numbers = []
            for name, size in zip(batch["place_name"].to_pylist(), batch["size"].to_pylist()):
                if name != place:
                    place, request, used = name, 1, size
                elif used + 1 + size <= max_bytes:  # one more for the line feed
                    used += 1 + size
                else:
                    request, used = request + 1, size
                numbers.append(request)
            yield pa.record_batch([batch["line"], pa.array(numbers, pa.int32())], ["line", "request_no"])

    return fill


def build_branch_histories(store: DataFrame, max_bytes: int = MAX_BYTES) -> DataFrame:
    """One row for each request: ``history`` holds lines of date, tab and review text in
    order of time. A request has at most ``max_bytes`` UTF-8 bytes, unless a single line has
    more. Reviews without a place or text are left out, and repeated ones come once."""
    rows = store.select("place_name", "review_id", "time", clean_whitespace(F.col("raw_review")).alias("text"))
    rows = rows.where("place_name is not null and text <> ''").distinct()
    day = F.to_date(F.timestamp_seconds("time"))
    text = F.concat(F.coalesce(F.date_format(day, "yyyy-MM-dd"), F.lit("")), F.lit("\t"), F.col("text"))
    # Rows of one review at one time are few; their order is that of their texts.
    tie = F.row_number().over(Window.partitionBy("place_name", "review_id", "time").orderBy("text"))
    lines = rows.select("place_name", F.struct(F.col("time").isNull().alias("undated"), "time", "review_id", tie.alias("tie")).alias("at"),
                        day.alias("day"), text.alias("text"), F.monotonically_increasing_id().alias("line"))
    lines = materialize(lines, "history-lines")
    sizes = lines.select("place_name", "at", "line", F.octet_length("text").alias("size"))
    sizes = sizes.repartition("place_name").sortWithinPartitions("place_name", "at").select("place_name", "line", "size")
    requests = sizes.mapInArrow(_fill_requests(max_bytes), "line bigint, request_no int")
    found = lines.join(requests, "line").groupBy("place_name", "request_no").agg(
        F.count(F.lit(1)).alias("lines"), F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.sort_array(F.collect_list(F.struct("at", "text"))).alias("parts"))
    return found.select("place_name", "request_no", "lines", "first_day", "last_day",
                        F.array_join(F.transform("parts", lambda p: p["text"]), "\n").alias("history"))
