"""Shares of a total, rounded half up to two decimals from the exact ratio."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def percent_2dp(part: Column, total: Column) -> Column:
    """part * 100 / total rounded half up to 2 places, computed in integers
    ((20000 * part + total) div (2 * total)) so no floating error can move a
    half-way case; NULL when total is 0."""
    num = F.lit(20000) * part.cast("bigint") + total.cast("bigint")
    den = F.lit(2) * total.cast("bigint")
    hundredths = (num - F.pmod(num, den)).cast("decimal(38,0)") / den.cast("decimal(38,0)")
    return F.when(total > 0, hundredths.cast("bigint").cast("double") / F.lit(100.0))


def ratio(part: Column, total: Column) -> Column:
    return F.when(total > 0, part.cast("double") / total.cast("double"))


def share_of_total(counts: DataFrame, count_col: str, by: tuple[str, ...], out: str) -> DataFrame:
    """Add ``out`` = the row's count as a percentage of the sum over its
    ``by`` partition (or of everything when ``by`` is empty).

    The input is already aggregated, so a partition holds one row per group.
    The total over everything is one row, which is joined to all groups.
    """
    if by:
        total = F.sum(count_col).over(Window.partitionBy(*by))
        return counts.withColumn(out, percent_2dp(F.col(count_col), total))
    total = counts.agg(F.sum(count_col).alias("_total"))
    joined = counts.crossJoin(F.broadcast(total))
    return joined.withColumn(out, percent_2dp(F.col(count_col), F.col("_total"))).drop("_total")
