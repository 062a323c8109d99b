"""URL filter: given rules first, then association rules mined from labels.

URLs that a given rule decides are the labelled ones. FP-growth finds token
combinations that are frequent among them together with a verdict, and keeps
those that are confident enough. An undecided URL gets the verdict of the most
confident combination that it holds; combinations are found through an index
from their rarest token.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.columns import spare_names


class Rule(NamedTuple):
    """Holds for ``host`` and its subdomains, if the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, with A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_tokens(url: Column) -> Column:
    """Distinct tokens of a URL: each label of the host, each part of the path
    and each name in the query, marked by where they stand; digits count as one."""
    marked = lambda mark, parts: F.transform(F.filter(parts, lambda x: x != ""), lambda x: F.concat(F.lit(mark), x))
    path = F.regexp_replace(F.lower(path_of(url)), "[0-9]+", "0")
    query = F.regexp_extract(url, r"(?s)\?([^#]*)", 1)
    names = F.transform(F.split(query, "&"), lambda x: F.substring_index(x, "=", 1))
    return F.array_distinct(F.concat(
        marked("host:", F.split(host_of(url), r"[.\-]")), marked("path:", F.split(path, r"[/.]")), marked("query:", names)))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest given rule that holds, as a struct (rule, verdict); else null."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: len(r.host) + len(r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
                       ).otherwise(found)
    return found


def mine(labelled: DataFrame, support: float = 0.01, confidence: float = 0.8) -> DataFrame:
    """(tokens, verdict, confidence, lift) of token combinations from rows with
    ``tokens`` and ``verdict``. A combination must occur with its verdict in
    the share ``support`` of all rows, have the verdict in the share
    ``confidence`` of its own, and more often than rows in general."""
    baskets = labelled.select(F.concat("tokens", F.array(F.concat(F.lit("verdict:"), "verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets)
    verdict = F.col("consequent")[0]
    return model.associationRules.where(verdict.startswith("verdict:") & (F.col("lift") > 1)).select(
        F.col("antecedent").alias("tokens"), F.substring(verdict, 9, 100).alias("verdict"), "confidence", "lift")


def judge_urls(pages: DataFrame, rules: list[Rule], url_col: str = "url", default: str = "allow",
               support: float = 0.01, confidence: float = 0.8) -> DataFrame:
    """``pages`` with the columns host, path, rule and verdict (existing ones of
    these names are replaced). ``rule`` is null where no given rule holds; the
    verdict then comes from the mined combinations, the most confident and
    then the longest first, and is ``default`` where none holds. A URL that is
    null or has no ``://`` has an empty host and path."""
    url = F.col(url_col)
    out = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    given, key, known = spare_names(pages, "given", "url_tokens", "known_tokens")
    tokens = F.array_sort(url_tokens(url)).alias("tokens")
    # The columns that are replaced are read before, in case that one of them holds the URLs.
    pages = pages.select("*", F.struct(host_of(url).alias("host"), path_of(url).alias("path")).alias(key))
    pages = pages.withColumn(given, matching_rule(F.col(key)["host"], F.col(key)["path"], rules))
    decided, undecided = pages.where(F.col(given).isNotNull()), pages.where(F.col(given).isNull())
    mined = mine(decided.select(tokens, F.col(given)["verdict"].alias("verdict")), support, confidence)
    # A verdict depends on the tokens only, so that each set of them is judged once.
    open_sets = undecided.select(tokens).distinct().select("tokens", F.explode("tokens").alias("token"))
    weight = open_sets.groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    index = mined.withColumn("combination", F.monotonically_increasing_id()).select(
        "*", F.explode("tokens").alias("token")).join(weight, "token")
    index = index.groupBy("combination").agg(
        F.min_by("token", F.struct("n", "token")).alias("token"), F.first("tokens").alias("needed"),
        F.first("verdict").alias("verdict"), F.first("confidence").alias("confidence"))
    found = open_sets.join(index, "token").where(F.size(F.array_except("needed", "tokens")) == 0)
    best = found.groupBy("tokens").agg(F.max(F.struct(
        "confidence", F.size("needed").alias("size"), "verdict")).alias("best")).select(
        F.col("tokens").alias(known), F.col("best.verdict").alias(given))
    judged = undecided.drop(given).join(best, F.array_sort(url_tokens(url)) == F.col(known), "left")
    # Pages that a given rule decides take no part in the join.
    columns = [*out, F.col(key)["host"].alias("host"), F.col(key)["path"].alias("path")]
    return decided.select(*columns, F.col(given)["rule"].alias("rule"), F.col(given)["verdict"].alias("verdict")).unionByName(
        judged.select(*columns, F.lit(None).cast("string").alias("rule"), F.coalesce(given, F.lit(default)).alias("verdict")))
