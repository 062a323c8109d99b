"""Connected components of ids that are tied together by links or shared keys.

``components_of_links`` takes pairs of linked ids and alternates two star
operations. The large star ties every larger neighbour of an id to the
smallest id around it, the small star ties the smaller neighbours to the
smallest of them. Chains fold onto themselves, so the number of rounds grows
with the logarithm of the longest chain, and the loop ends when a round
changes nothing; there is no limit on rounds.

Each round is a partially aggregated minimum and a join with it. A hot id (the
centre of a star that holds a third of all rows) is reduced before its shuffle
in the former and split by adaptive skew-join handling in the latter. The links
are written as a table in the shared checkpoint folder after every round, so a
lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.session import materialize


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("_b")).select("a", F.least("a", "_b").alias("least"))
    tied = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return tied.distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """``links`` point from a larger id ``a`` to a smaller id ``b``."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    tied = links.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return tied.unionByName(least.select("a", F.col("least").alias("b"))).distinct()


def _fingerprint(links: DataFrame):
    return links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()


def components_of_links(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """Return (id, component) for every id that has a link to another id;
    component is the smallest id reachable. Links are undirected; repeated
    links, links of an id to itself and links with a null end are ignored."""
    a, b = F.col(left), F.col(right)
    links = materialize(links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(),
                        "links")
    before, now = None, _fingerprint(links)
    while now != before and now[0]:
        links = materialize(_small_star(_large_star(links)), "links")
        before, now = now, _fingerprint(links)
    labels = links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return labels.unionByName(labels.select(F.col("component").alias("id"), "component").distinct())


def connected_components(edges: DataFrame, id_col: str = "id", key_col: str = "key") -> DataFrame:
    """Return (id, component) where component is the smallest id reachable
    through shared keys. Every id with an edge appears; ids are compared by
    code point (string ordering). A key ties its ids to the smallest of them,
    so no pairs of ids are produced, however many share the key."""
    edges = edges.select(F.col(id_col).alias("id"), F.col(key_col).alias("key")).where("id is not null").distinct()
    edges = materialize(edges, "components-edges")
    least = edges.groupBy("key").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least <> most")
    links = edges.join(least.drop("most"), "key").where("id <> least")
    labels = components_of_links(links, "id", "least")
    ids = edges.select("id").distinct()
    return ids.join(labels, "id", "left").select(
        F.col("id").alias(id_col), F.coalesce("component", "id").alias("component"))
