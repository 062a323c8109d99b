"""Input files that are not tables: the branch list, and tender feeds as JSON Lines
(:mod:`revlens.sources.json_arrays` reads those that are JSON arrays)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_branches(spark: SparkSession, path: str) -> DataFrame:
    """The branch list from a JSON file: an object whose member ``branches`` is
    an array of objects with id, name, query and optional city and district, or
    that array alone. The list is small, and one task reads it whole."""
    branches = "array<struct<id: bigint, name: string, query: string, city: string, district: string>>"
    text = spark.read.option("wholetext", "true").text(path)
    found = F.coalesce(F.from_json("value", f"branches {branches}")["branches"], F.from_json("value", branches))
    return text.select(F.inline(found)).withColumnRenamed("id", "branch_id")


def read_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Tender feeds as JSON Lines (``<feed>.jsonl``, one record per line),
    split across tasks like any text file.

    ``pos`` is the line's position within its file, computed without
    gathering a file into one task: rows are counted per (file, input split),
    those few counts are prefix-summed per file, and each row adds its index
    within its split (splits of a file are read in offset order).
    """
    from pyspark.sql import Window

    from revlens.operators.joins import broadcast_if_small

    lines = (spark.read.option("pathGlobFilter", "*.jsonl").text(folder)
             .select(F.regexp_extract(F.col("_metadata.file_name"), r"^(.*)\.jsonl$", 1).alias("source"),
                     F.col("_metadata.file_path").alias("_path"), F.col("value").alias("record_json"),
                     F.monotonically_increasing_id().alias("_row"), F.spark_partition_id().alias("_split")))
    segments = lines.groupBy("_path", "_split").agg(F.min("_row").alias("_start"), F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("_path").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = segments.select("_path", "_split", "_start",
                              F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    # One row per input split: broadcast after a size check, else shuffled.
    out = lines.join(broadcast_if_small(offsets), ["_path", "_split"])
    pos = (F.col("_offset") + F.col("_row") - F.col("_start")).cast("bigint")
    return out.select("source", pos.alias("pos"), "record_json")
