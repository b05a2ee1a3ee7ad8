"""How far the sources of a language differ in the terms they use, and by which terms each stands out.

A term's share in a group of documents is ``1 + floor(10**9 * (count + 2) / (N + 2 * V))``,
where N is the group's count of all V kept terms of the language. Two shares p
and q of a term are ``floor((p - q)**2 / (p + q))`` apart; all sums are exact.

The counts of a group are the leaves of a segment tree over the term ids. Equal
subtrees of any groups are one node, so the many stretches of rare terms that
a group lacks are stored once. To compare two groups, their trees are walked
together from the root, and each pair of nodes is opened once with the number
of places where it stands. Terms are dealt over tasks by hash, each task
having the trees of all sources over its own terms.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.session import stored

LEAST_DOCS = 10
TOP_TERMS = 10
# Counts that a task holds at most, over all sources of a language, as long as one term has fewer sources.
CELLS = 1 << 18
# Distinct terms that a task gathers before it hands on their counts.
GATHERED = 300_000
ABSENT = -1  # count of leaves that stand for no term

# Terms are runs of letters and of characters beyond ASCII; only A-Z are lower-cased.
_TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))
_COUNTED = "lang string, source string, term string, n long, docs long"


def terms(text: str) -> list[bytes]:
    """The terms of a text in UTF-8."""
    return text.encode().translate(_TERM_BYTES).split()


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of terms and of documents that hold them, per group; the empty term marks the group itself."""
    counts, docs, held = defaultdict(Counter), defaultdict(Counter), 0

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, source), found in counts.items():
            size, holders = len(found), docs[lang, source]
            names = pa.array(found.keys(), pa.binary()).cast(pa.string())
            fields = [pa.array([lang] * size), pa.array([source] * size), names, pa.array(found.values(), pa.int64())]
            fields.append(pa.array([holders[name] for name in found], pa.int64()))
            yield pa.RecordBatch.from_arrays(fields, names=["lang", "source", "term", "n", "docs"])

    for batch in batches:
        for lang, source, text in zip(*(column.fill_null("").to_pylist() for column in batch.columns), strict=True):
            found = terms(text)
            group = counts[lang, source]
            held -= len(group)
            group.update(found)
            group.setdefault(b"", 0)
            held += len(group)
            docs[lang, source].update(set(found))
            if held > GATHERED:
                yield from rows()
                counts.clear()
                docs.clear()
                held = 0
    yield from rows()


def shares(counts: np.ndarray, total: int) -> np.ndarray:
    """1 + floor(10**9 * counts / total), in steps that no count below 10**15 makes overflow."""
    whole, rest = counts // total, counts % total
    for _ in range(3):
        whole, rest = whole * 1000 + rest * 1000 // total, rest * 1000 % total
    return whole + 1


def distances(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


class SharedTrees:
    """Segment trees over the rows of a matrix of counts; equal subtrees are one node."""

    def __init__(self, counts: np.ndarray):
        width = 1 << max(counts.shape[1] - 1, 0).bit_length()
        leaves = np.full((len(counts), width), ABSENT, np.int64)
        leaves[:, : counts.shape[1]] = counts
        self.values, nodes = np.unique(leaves, return_inverse=True)
        nodes = nodes.reshape(leaves.shape)
        self._children = []
        while nodes.shape[1] > 1:
            pairs = nodes[:, ::2] << 32 | nodes[:, 1::2]
            kinds, nodes = np.unique(pairs, return_inverse=True)
            nodes = nodes.reshape(pairs.shape)
            self._children.append((kinds >> 32, kinds & 0xFFFFFFFF))
        self._roots = nodes[:, 0]

    def leaf_pairs(self, a: int, b: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct pairs of counts that rows a and b have at the same place, and at how many places."""
        left, right, times = self._roots[[a]], self._roots[[b]], np.ones(1, np.int64)
        for first, second in reversed(self._children):
            # Both halves of each pair of nodes; equal pairs meet again as one.
            pairs = np.concatenate([first[left] << 32 | first[right], second[left] << 32 | second[right]])
            pairs, place = np.unique(pairs, return_inverse=True)
            sums = np.zeros(len(pairs), np.int64)
            np.add.at(sums, place, np.concatenate([times, times]))
            left, right, times = pairs >> 32, pairs & 0xFFFFFFFF, sums
        return self.values[left], self.values[right], times


def _compare_sources(counted: pa.Table, groups: pa.Table) -> pa.Table:
    """Distances of all sources of a language over some of its terms, and the terms by which each stands out most."""
    lang, sources = groups["lang"][0].as_py(), groups["source"].to_pylist()
    kept_terms, lang_total = groups["kept_terms"][0].as_py(), groups["lang_total"][0].as_py()
    totals = [n + 2 * kept_terms for n in groups["total"].to_pylist()] + [lang_total + 2 * kept_terms]
    coded = counted["term"].combine_chunks().dictionary_encode()
    names, codes = coded.dictionary.cast(pa.binary()).to_pylist(), coded.indices.to_numpy()
    rows = {source: k for k, source in enumerate(sources)}
    counts = np.zeros((len(sources) + 1, len(names)), np.int64)
    counts[[rows[s] for s in counted["source"].to_pylist()], codes] = counted["n"].to_numpy()
    counts[-1] = counts.sum(axis=0)
    # Rare terms side by side leave long stretches that many groups have in common.
    order = np.argsort(-counts[-1], kind="stable")
    counts, names = counts[:, order], [names[k] for k in order.tolist()]
    out: list[tuple[str, str, str, int]] = []
    trees = SharedTrees(counts) if names else None
    for a, source in enumerate(sources):
        for b in range(a):
            value = 0
            if trees:
                left, right, times = trees.leaf_pairs(a, b)
                real = left != ABSENT
                apart = distances(shares(left[real] + 2, totals[a]), shares(right[real] + 2, totals[b]))
                value = int((apart * times[real]).sum())
            out += [(source, "pair", sources[b], value), (sources[b], "pair", source, value)]
        if trees:
            own, all_sources = shares(counts[a] + 2, totals[a]), shares(counts[-1] + 2, totals[-1])
            above = np.flatnonzero((counts[a] > 0) & (own > all_sources))
            apart = distances(own[above], all_sources[above])
            if len(above) > TOP_TERMS:
                least = np.partition(apart, -TOP_TERMS)[-TOP_TERMS]
                above, apart = above[apart >= least], apart[apart >= least]
            best = sorted(zip((-apart).tolist(), (names[k] for k in above.tolist()), strict=True))[:TOP_TERMS]
            out += [(source, "term", name.decode(), -value) for value, name in best]
    columns = list(zip(*out, strict=True)) or [(), (), (), ()]
    fields = [pa.array(c, t) for c, t in zip(columns, [pa.string()] * 3 + [pa.int64()], strict=True)]
    return pa.Table.from_arrays([pa.array([lang] * len(out), pa.string()), *fields], ["lang", "source", "part", "item", "value"])


def source_divergence(docs: DataFrame) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language in ``docs`` (lang, source, text).

    Part ``pair`` has the distance to each other source of the language, summed
    over all kept terms; part ``term`` the ten terms whose share most exceeds
    the language's. Kept are the terms in at least ten documents of the
    language. Ranks go by falling value, then by item. NULLs count as empty
    strings; a source without terms is compared too, and without kept terms all
    distances are 0.
    """
    read = docs.select("lang", "source", "text").mapInArrow(_count_terms, _COUNTED)
    term = Window.partitionBy("lang", "term")
    # All rows of a term in one place serve the sums per source and those per language.
    counted = (
        read.repartition("lang", "term")
        .groupBy("lang", "term", "source")
        .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        .withColumn("all_docs", F.sum("docs").over(term))
        .withColumn("first", F.row_number().over(term.orderBy("source")) == 1)
        .where((F.col("all_docs") >= LEAST_DOCS) | (F.col("term") == ""))
        .select("lang", "source", "term", "n", (F.col("first") & (F.col("term") != "")).cast("long").alias("new_term"))
    )
    counted = stored(counted, "source_terms")
    language = Window.partitionBy("lang")
    groups = (
        counted.groupBy("lang", "source")
        .agg(F.sum("n").alias("total"), F.sum("new_term").alias("new_terms"))
        .withColumn("kept_terms", F.sum("new_terms").over(language))
        .withColumn("lang_total", F.sum("total").over(language))
    )
    sizes = groups.groupBy("lang").agg((F.first("kept_terms") * F.count("*")).alias("cells"))
    parts = (sizes.agg(F.max("cells")).first()[0] or 0) // CELLS + 1
    dealt = counted.where(F.col("term") != "").select(
        "lang", "source", "term", "n", F.pmod(F.xxhash64("term"), F.lit(parts)).alias("part")
    )
    # Every part has all sources of its language, also those that lack its terms.
    groups = groups.select(
        "lang", "source", "total", "kept_terms", "lang_total",
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part"),
    )
    compared = (
        dealt.groupBy("lang", "part")
        .cogroup(groups.groupBy("lang", "part"))
        .applyInArrow(_compare_sources, "lang string, source string, part string, item string, value long")
        .groupBy("lang", "source", "part", "item")
        .agg(F.sum("value").alias("value"))
    )
    place = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = compared.withColumn("rank", F.row_number().over(place))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= TOP_TERMS))
