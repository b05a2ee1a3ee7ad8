"""Groups of near-equal texts from sketches: banding, verified links, connected groups.

A sketch table has one row per document: ``row`` (unique), ``text_key`` (equal
for equal texts only), ``bands`` (array<long>, bucket keys) and ``shingles``
(array<int>, the distinct shingles). Two texts are linked if they share a
bucket and their shingle sets' Jaccard similarity reaches the threshold; a
group is what links connect, together with exact copies.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelflow.llm.bloom import filtered, seen_filters
from parcelflow.operators.graph import connected_components
from parcelflow.session import stored


# Eight megabytes to tell texts with a partner from the others; a full filter only lets more texts pass.
FILTER_BITS = 1 << 26


def near_groups(sketches: DataFrame, threshold: float) -> DataFrame:
    """(row, group) of every sketch; a group is named by its least row.

    Copies of a text count once, and texts alone in all their buckets are done.
    Each bucket's texts are first compared with the one that meets the most
    texts in all its buckets, usually the original of a large group, which
    joins the group in time linear in its size. Then all pairs are compared
    that share a bucket but not yet a group and that could be similar enough,
    so no group that the links connect stays apart and no cap is needed.
    """
    texts = stored(
        sketches.groupBy("text_key").agg(F.min("row").alias("node"), F.min_by("bands", "row").alias("bands")), "texts"
    )
    members = texts.select("node", F.explode("bands").alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    shared = stored(members.join(sizes, "bucket"), "shared")
    sets = sketches.select(F.col("row").alias("node"), "shingles", F.size("shingles").alias("size"))
    shingles = stored(_of_nodes(sets, shared.select(F.array("node"))), "shingles")

    meetings = shared.groupBy("node").agg(F.sum("size").alias("meetings"))
    leaders = stored(
        shared.join(meetings, "node").groupBy("bucket").agg(F.max(F.struct("meetings", "node"))["node"].alias("leader")), "leaders"
    )
    first = stored(_with_leaders(shared, leaders, shingles, threshold), "first")
    ends = F.least("node", "leader").alias("src"), F.greatest("node", "leader").alias("dst")
    links = first.where("alike").select(*ends)
    rest = _pairs_apart(shared, leaders, connected_components(links), shingles, threshold, first)
    rest = stored(rest.join(first.select(*ends), ["src", "dst"], "left_anti"), "pairs")
    # Few texts are left in these pairs; the shingles of the others need not move again.
    more = stored(_verified(rest, _of_nodes(shingles, rest.select(F.array("src", "dst"))), threshold), "links")
    groups = connected_components(links.unionByName(more)).withColumnRenamed("component", "group")

    named = texts.join(groups, "node", "left").select("text_key", F.coalesce("group", "node").alias("group"))
    return sketches.select("row", "text_key").join(named, "text_key").select("row", "group")


def _of_nodes(shingles: DataFrame, nodes: DataFrame) -> DataFrame:
    """The shingles of the texts in ``nodes`` (one column, array<long>) and of few others, found without a shuffle."""
    wanted, _ = seen_filters(nodes.toDF("nodes"), FILTER_BITS)
    return filtered(shingles, "node", wanted)


def _pairs_apart(
    shared: DataFrame, leaders: DataFrame, groups: DataFrame, shingles: DataFrame, threshold: float, first: DataFrame | None = None
) -> DataFrame:
    """Pairs (src, dst) that share a bucket but no group, and that may reach the threshold.

    A shingle that no other text of these buckets has is in no common part.
    What is left of each text must be as large as the threshold asks.
    Two texts have in common at most what the one with less of their bucket's
    leader has of it, and what both have besides. This rules out nearly all
    pairs of texts that were each changed in their own way. ``first`` is what
    ``_with_leaders`` has found, if it was asked before.
    """
    placed = shared.join(groups, "node", "left").select("bucket", "node", F.coalesce("component", "node").alias("group"))
    ends = placed.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high"))
    mixed = stored(placed.join(ends.where("low < high").select("bucket"), "bucket"), "mixed")
    nodes = mixed.select("node").distinct()
    # A text more among these only makes fewer shingles lone.
    lone = _of_nodes(shingles, nodes.select(F.array("node"))).select("node", F.explode("shingles").alias("shingle"))
    lone = lone.groupBy("shingle").agg(F.count("*").alias("texts"), F.min("node").alias("node"))
    lone = lone.where("texts = 1").groupBy("node").agg(F.count("*").alias("lone"))
    # The stored sizes are read without the shingles, which need not move again.
    facts = nodes.join(shingles.select("node", "size"), "node").join(lone, "node", "left")
    facts = facts.join(mixed.groupBy("node").agg(F.collect_set("bucket").alias("buckets")), "node")
    facts = facts.select("node", "buckets", "size", (F.col("size") - F.coalesce("lone", F.lit(0))).alias("common"))
    # A text whose common part is too small even for the shortest partner has none.
    able = stored(mixed.join(facts.where(F.col("common") >= threshold * F.col("size")), "node").join(leaders, "bucket"), "able")
    # A leader has nothing besides itself.
    besides = F.coalesce("besides", F.array().cast("array<int>")).alias("besides")
    if first is None:
        first = _with_leaders(shared, leaders, shingles, threshold)
    able = able.join(first.select("node", "leader", "besides"), ["node", "leader"], "left").select(*able.columns, besides)
    able = stored(able, "able")
    one, other = able.alias("one"), able.alias("other")

    def fits(common: Column) -> Column:
        return common >= threshold * (F.col("one.size") + F.col("other.size") - common)

    led = F.least(F.col("one.size") - F.size("one.besides"), F.col("other.size") - F.size("other.besides"))
    likely = fits(F.least("one.common", "other.common")) & fits(led + F.size(F.array_intersect("one.besides", "other.besides")))
    apart = (F.col("one.node") < F.col("other.node")) & (F.col("one.group") != F.col("other.group"))
    # Of all buckets that a pair shares, the least one brings it up.
    once = F.array_min(F.array_intersect("one.buckets", "other.buckets")) == F.col("one.bucket")
    same = F.col("one.bucket") == F.col("other.bucket")
    return one.join(other, same & apart & likely & once).select(F.col("one.node").alias("src"), F.col("other.node").alias("dst"))


def _with_leaders(shared: DataFrame, leaders: DataFrame, shingles: DataFrame, threshold: float) -> DataFrame:
    """(node, leader, besides, alike) of each text and each other text that leads one of its buckets.

    ``besides`` are the shingles that the node has and the leader has not;
    ``alike`` tells whether the two reach the threshold.
    """
    pairs = shared.join(leaders, "bucket").where(F.col("node") != F.col("leader")).select("node", "leader").distinct()
    own = shingles.select("node", F.col("shingles").alias("own"))
    led = shingles.select(F.col("node").alias("leader"), F.col("shingles").alias("led"))
    both = pairs.join(own, "node").join(led, "leader")
    return both.select("node", "leader", F.array_except("own", "led").alias("besides"), _alike("own", "led", threshold).alias("alike"))


def _alike(one: str, other: str, threshold: float) -> Column:
    """Whether two columns of shingles reach the threshold."""
    common = F.size(F.array_intersect(one, other))
    return common >= threshold * (F.size(one) + F.size(other) - common)


def _verified(pairs: DataFrame, shingles: DataFrame, threshold: float) -> DataFrame:
    """The pairs (src, dst) whose shingle sets are at least ``threshold`` alike."""
    one = shingles.select(F.col("node").alias("src"), F.col("shingles").alias("one"))
    other = shingles.select(F.col("node").alias("dst"), F.col("shingles").alias("other"))
    return pairs.join(one, "src").join(other, "dst").where(_alike("one", "other", threshold)).select("src", "dst")
