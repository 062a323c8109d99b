"""Files that hold one JSON array each, read by many tasks.

Spark's text reader cuts a file at its commas and deals out byte ranges. Whether a comma
separates two elements depends on all that comes before it, so a first pass sums up what
each range does to quotes and brackets, for a range that starts inside a text and for one
that does not. These sums, one row a range, tell where every range stands; the second pass
cuts out the elements. Only elements that cross ranges are put together after a shuffle.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_ESCAPED = re.compile(r"\\.", re.DOTALL)
_PARTS = "source string, element_no bigint, place bigint, text string, whole boolean"


def _steps(piece: str) -> tuple[int, int, int]:
    """What a piece of JSON does: whether it turns a text on or off, and the change in
    depth if it starts outside and if it starts inside a text."""
    parts = _ESCAPED.sub("", piece).split('"')
    change = [0, 0]
    for i, part in enumerate(parts):
        change[i % 2] += part.count("[") + part.count("{") - part.count("]") - part.count("}")
    return 1 - len(parts) % 2, change[0], change[1]


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, Iterator[str]]]:
    """Runs of pieces of one byte range within a batch."""
    for batch in batches:
        sources, places, pieces = (batch.column(i).to_pylist() for i in range(3))
        first = 0
        for i in range(1, len(pieces) + 1):
            if i == len(pieces) or (sources[i], places[i]) != (sources[first], places[first]):
                yield sources[first], places[first], pieces[first:i]
                first = i


def _sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per byte range and start (0 outside, 1 inside a text): how it ends, the change in
    depth, and how many pieces end outside texts at each depth."""
    ends: dict[tuple[str, int], list] = {}
    for source, place, pieces in _ranges(batches):
        both = ends.setdefault((source, place), [[0, 0, Counter()], [1, 0, Counter()]])
        for piece in pieces:
            flips, *changes = _steps(piece)
            for state in both:
                state[1] += changes[state[0]]
                state[0] ^= flips
                if not state[0]:
                    state[2][state[1]] += 1
    rows = [{"source": s, "place": p, "start": start, "inside": inside, "depth": depth, "ends": list(counts.items())}
            for (s, p), both in ends.items() for start, (inside, depth, counts) in enumerate(both)]
    if rows:
        yield pa.RecordBatch.from_pylist(rows, pa.schema([
            ("source", pa.string()), ("place", pa.int64()), ("start", pa.int32()), ("inside", pa.int32()),
            ("depth", pa.int64()), ("ends", pa.map_(pa.int64(), pa.int64()))]))


def _range_starts(sums: list) -> dict[tuple[str, int], tuple[int, int, int]]:
    """Where each range starts: inside a text or not, its depth, and its first element."""
    found = {(r.source, r.place, r.start): r for r in sums}
    starts, source, now = {}, None, (0, 0, 0)
    for name, place in sorted({(r.source, r.place) for r in sums}):
        now = now if name == source else (0, 0, 0)
        source = name
        starts[name, place] = now
        inside, depth, element = now
        row = found[name, place, inside]
        now = row.inside, depth + row.depth, element + row.ends.get(1 - depth, 0)
    return starts


def _cut(starts: dict[tuple[str, int], tuple[int, int, int]]):
    """Pieces to elements: whole ones, and parts of those that cross byte ranges."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, inside, depth, element, held, is_first = None, 0, 0, 0, [], True
        schema = pa.schema([("source", pa.string()), ("element_no", pa.int64()), ("place", pa.int64()),
                            ("text", pa.string()), ("whole", pa.bool_())])
        for source, place, pieces in _ranges(batches):
            rows = []
            if (source, place) != now:
                if held:
                    rows.append((now[0], element, now[1], ",".join(held), False))
                now, held, is_first = (source, place), [], True
                inside, depth, element = starts[now]
            for piece in pieces:
                flips, *changes = _steps(piece)
                depth += changes[inside]
                inside ^= flips
                held.append(piece)
                if not inside and depth == 1:
                    # What a range begins with may belong to an element of the range before.
                    rows.append((source, element, place, ",".join(held), not is_first))
                    element, held, is_first = element + 1, [], False
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
        if held:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (now[0], element, now[1], ",".join(held), False)))], schema)

    return cut


def _is_json(text: Column) -> Column:
    def no_constant(name: str):
        raise ValueError(f"{name} is not JSON")

    def check(texts: pa.Array) -> pa.Array:
        def valid(text: str) -> bool:
            try:
                json.loads(text, parse_constant=no_constant)
                return True
            except RecursionError:  # too deep to be checked, not wrong
                return True
            except ValueError:
                return False
        return pa.array(map(valid, texts.to_pylist()), pa.bool_())

    return F.arrow_udf(check, "boolean")(text)


def _file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files, empty ones included, which Spark's readers leave out."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/*.json")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return [status.getPath().getName().removesuffix(".json") for status in found or []]


def read_json_arrays(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(elements, failed) of the files ``<source>.json`` in ``folder``.

    ``elements`` has one row (source, element_no, record_json) for each element of each
    file that is one valid JSON array: its place in the array, from 0, and its text.
    Elements of any kind and repeated ones stay. ``failed`` has one row (source) for each
    other file; they give no elements. A file may be larger than the memory of a task, a
    single element may not.
    """
    name = lambda path: F.regexp_extract(path, r"([^/]*)\.json$", 1)
    pieces = spark.read.option("pathGlobFilter", "*.json").option("lineSep", ",").text(folder).select(
        name(F.col("_metadata.file_path")).alias("source"), F.col("_metadata.file_block_start").alias("place"), "value")
    sums = pieces.mapInArrow(_sum_up, "source string, place bigint, start int, inside int, depth bigint, ends map<bigint, bigint>")
    # Two rows for each byte range.
    parts = pieces.mapInArrow(_cut(_range_starts(sums.collect())), _PARTS)
    crossing = parts.where("not whole").groupBy("source", "element_no").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "text"))), lambda p: p["text"]), ",").alias("text"))
    found = parts.where("whole").select("source", "element_no", "text").unionByName(crossing)

    last = found.groupBy("source").agg(F.max("element_no").alias("last"))
    found = found.join(F.broadcast(last), "source")  # one row a file
    opens, closes = F.col("element_no") == 0, F.col("element_no") == F.col("last")
    bare = F.when(opens, F.regexp_replace("text", r"^\s*\[", "")).otherwise(F.col("text"))
    bare = F.trim(F.when(closes, F.regexp_replace(bare, r"\]\s*$", "")).otherwise(bare), F.lit(" \t\r\n"))
    framed = (~opens | F.col("text").rlike(r"^\s*\[")) & (~closes | F.col("text").rlike(r"\]\s*$"))
    found = found.select("source", "element_no", bare.alias("record_json"), framed.alias("framed"), (opens & closes).alias("only"))
    is_empty = F.col("only") & (F.col("record_json") == "")
    checked = found.withColumn("valid", F.col("framed") & (is_empty | _is_json(F.col("record_json"))))
    bad = checked.where("not valid").select("source").distinct()
    files = spark.createDataFrame([(n,) for n in _file_names(spark, folder)], "source string")
    failed = files.join(last, "source", "left_anti").unionByName(bad)
    return found.where(~is_empty).join(bad, "source", "left_anti").select("source", "element_no", "record_json"), failed
