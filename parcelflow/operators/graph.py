"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.session import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node of ``edges`` (src, dst); a component is named by its least node.

    Alternates two rewirings that keep the components: every node links its
    greater neighbours, then its lesser ones, to the least node it knows. Paths
    shrink by a constant factor each time, so the number of rounds grows with
    the logarithm of the longest path, and a star remains of each component.
    Every round is a stored table, and the loop ends when a round changes
    nothing. A node with very many edges is a key that joins can split.
    """
    links = stored(_downward(edges.select("src", "dst")), "links")
    before = _mark(links)
    while True:
        links = stored(_link_lesser(_link_greater(links)), "links")
        after = _mark(links)
        if after == before:
            break
        before = after
    stars = links.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    centres = links.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()
    return stars.unionByName(centres)


def _downward(links: DataFrame) -> DataFrame:
    """Distinct links from the greater to the lesser node."""
    return (
        links.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .distinct()
    )


def _link_greater(links: DataFrame) -> DataFrame:
    """Each node's greater neighbours, linked to the least of the node and its neighbours."""
    both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.min("dst").alias("_least"))
    return _downward(
        both.where(F.col("dst") > F.col("src"))
        .join(least, "src")
        .select(F.col("dst").alias("src"), F.least("src", "_least").alias("dst"))
    )


def _link_lesser(links: DataFrame) -> DataFrame:
    """Each node and its lesser neighbours, linked to the least of them."""
    least = links.groupBy("src").agg(F.min("dst").alias("_least"))
    others = links.join(least, "src").select(F.col("dst").alias("src"), F.col("_least").alias("dst"))
    return _downward(others.unionByName(least.select("src", F.col("_least").alias("dst"))))


def _mark(links: DataFrame) -> tuple:
    """Number of links and a sum of their hashes; both stay when a round changes nothing."""
    hashes = F.xxhash64("src", "dst").cast("decimal(38,0)")
    return tuple(links.agg(F.count("*"), F.sum(hashes)).first())
