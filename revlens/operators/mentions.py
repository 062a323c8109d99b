"""The mention fact table: one row per usable aspect object of a stored review."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions.jsonx import as_array, field, scalar_text, with_strict_json
from revlens.functions.times import parse_processed_at
from revlens.taxonomy import SYSTEM_ASPECTS

# A number that stands as a label. VARIANT would write 1e3 and 1.50 in its own way.
_NUMBER_LABEL = (r'("(?:aspect|polarity)"\s*:\s*)(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)(?=\s*[,}])')

MENTION_COLUMNS = ("review_id", "data_source", "place_name", "raw_review", "normalized_text",
                   "rating", "processed_at", "aspect", "polarity")


def explode_mentions(store: DataFrame, keep: tuple[str, ...] = ("review_id", "data_source", "place_name",
                                                                 "raw_review", "normalized_text", "rating")) -> DataFrame:
    """Explode ``absa_result_json`` into mentions.

    Every element of a strict JSON array yields a row (repeated rows of the
    store each count); NULL, invalid and non-array values yield none. aspect
    and polarity are the element's scalar members as text, NULL for absent,
    null, nested or non-object elements. Elements without an aspect and the
    failure markers (System, Error) are dropped; NULL polarity is kept.
    ``processed_at`` becomes the parsed timestamp.
    """
    parsed = _with_parsed_labels(store.select(*keep, "processed_at", "absa_result_json"))
    # Both labels are read before the explode, which keeps the filter on them above it.
    labels = _labels(F.col("_v"))
    mentions = parsed.select(*keep, parse_processed_at(F.col("processed_at")).alias("processed_at"), F.inline(labels))
    return mentions.where(_is_mention(F.col("aspect")))


def with_mentions(store: DataFrame, dst: str) -> DataFrame:
    """Add ``dst``: the mentions of each stored row as an array of (aspect,
    polarity), empty where :func:`explode_mentions` yields none."""
    found = _with_parsed_labels(store).withColumn("_labels", _labels(F.col("_v")))
    kept = F.filter("_labels", lambda m: _is_mention(m["aspect"]))
    return found.withColumn(dst, F.coalesce(kept, F.array().cast("array<struct<aspect: string, polarity: string>>"))
                            ).drop("_v", "_labels", "_quoted")


def _with_parsed_labels(store: DataFrame) -> DataFrame:
    """Add ``_v``, the parsed aspect list with number labels as their JSON text."""
    quoted = store.withColumn("_quoted", F.regexp_replace("absa_result_json", _NUMBER_LABEL, '$1"$2"'))
    return with_strict_json(quoted, "_quoted", "_v")


def _labels(parsed: Column) -> Column:
    return F.transform(as_array(parsed), lambda e: F.struct(
        scalar_text(field(e, "aspect")).alias("aspect"), scalar_text(field(e, "polarity")).alias("polarity")))


def _is_mention(aspect: Column) -> Column:
    return aspect.isNotNull() & ~aspect.isin(*SYSTEM_ASPECTS)
