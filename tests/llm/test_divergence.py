"""Distances between sources against a plain count over all documents."""

import os
import random
import re
from collections import Counter

import pyarrow as pa

from parcelflow.llm import divergence
from parcelflow.llm.divergence import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def plain_divergence(rows):
    rows = [tuple(value or "" for value in row) for row in rows]
    docs, groups = {}, {}
    for lang, source, text in rows:
        found = [t.translate(UPPER) for t in TERM.findall(text)]
        docs.setdefault(lang, Counter()).update(set(found))
        groups.setdefault(lang, {}).setdefault(source, Counter()).update(found)
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in docs[lang].items() if n >= 10]

        def shares(counts, kept=kept):
            total = sum(counts[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // total for t in kept}

        every = shares(sum(sources.values(), Counter()))
        own = {source: shares(counts) for source, counts in sources.items()}
        for source, p in own.items():
            pairs = [(sum((p[t] - q[t]) ** 2 // (p[t] + q[t]) for t in kept), other) for other, q in own.items() if other != source]
            above = [((p[t] - every[t]) ** 2 // (p[t] + every[t]), t) for t in kept if sources[source][t] and p[t] > every[t]]
            for part, found in (("pair", pairs), ("term", above)):
                order = sorted(found, key=lambda f: (-f[0], f[1].encode()))
                for rank, (value, item) in enumerate(order if part == "pair" else order[:10], start=1):
                    out.add((lang, source, part, item, value, rank))
    return out


COLUMNS = ["lang", "source", "part", "item", "value", "rank"]


def compare(spark, rows):
    docs = spark.createDataFrame([(*row, 0) for row in rows], "lang string, source string, text string, n int")
    found = source_divergence(docs).select(*COLUMNS).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == plain_divergence(rows)


def test_small_rows(spark, monkeypatch):
    rng = random.Random(7)
    vocabulary = ["The", "the", "É", "é", "don't", "x1y", "中文", *(f"{a}{b}" for a in "abcde" for b in "fghij")]
    # Made up for the test: uneven sources, one without text, one language without common terms.
    rows = [
        (rng.choice(["en", "de", None]), rng.choice(["web", "web", "web", "news", None, ""]), " ".join(rng.choices(vocabulary, k=rng.randint(0, 30))))
        for _ in range(150)
    ]
    rows += [("en", "silent", None), ("en", "digits", "12 34"), ("fr", "a", "rare"), ("fr", "b", "words"), ("it", "only", "one")]
    compare(spark, rows)
    # The same with many small parts.
    monkeypatch.setattr(divergence, "CELLS", 40)
    compare(spark, rows)


def test_counts_are_handed_on_in_parts(monkeypatch):
    monkeypatch.setattr(divergence, "GATHERED", 3)
    batch = pa.record_batch({"lang": ["en"] * 3, "source": ["a", None, "a"], "text": ["x y x", "y", "x z"]})
    parts = list(divergence._count_terms([batch, batch]))
    assert len(parts) > 2
    sums = Counter()
    for row in (row for part in parts for row in part.to_pylist()):
        sums[row["source"], row["term"]] += complex(row["n"], row["docs"])
    assert sums == {("a", ""): 0, ("", ""): 0, ("a", "x"): 6 + 4j, ("a", "y"): 2 + 2j, ("a", "z"): 2 + 2j, ("", "y"): 2 + 2j}


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], "lang string, source string, text string")).collect() == []


def test_whole_tables(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "odd", "documents.parquet")).select("lang", "source", "text")
    assert {tuple(r) for r in source_divergence(docs).select(*COLUMNS).collect()} == plain_divergence([tuple(r) for r in docs.collect()])
