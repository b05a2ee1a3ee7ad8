"""Periodic runs against a search of every period at every place."""

import hashlib
import random

import numpy as np

from parcelflow.llm.periodicity import find_runs, occurrences, periodic_runs, transform
from parcelflow.llm.queries import report_periodic_runs


def plain_runs(words):
    found, n = [], len(words)
    for period in range(1, n // 4 + 1):
        at = 0
        while at + period < n:
            end = at
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            shorter = (r for r in range(1, period) if period % r == 0)
            if length >= max(6, 4 * period) and not any(
                all(words[k] == words[k + r] for k in range(at, at + length - r)) for r in shorter
            ):
                found.append((at, length, period))
            at = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def kept_words(words, runs):
    dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
    return [w for k, w in enumerate(words) if k not in dropped]


def looping(rng, most=90):
    words = [rng.randint(0, rng.choice([1, 2, 5])) for _ in range(rng.randint(0, most))]
    for _ in range(rng.randint(0, 3) if words else 0):
        start, period = rng.randrange(len(words)), rng.randint(1, 12)
        for k in range(start + period, min(len(words), start + rng.randint(4, 60))):
            words[k] = words[k - period]
    return words


def test_runs_equal_a_plain_search():
    rng = random.Random(3)
    for _ in range(1500):
        words = looping(rng)
        assert [tuple(r) for r in find_runs(np.array(words, np.int64)).tolist()] == plain_runs(words)


def test_long_texts():
    assert find_runs(np.zeros(300_000, np.int64)).tolist() == [[0, 300_000, 1]]
    block = np.random.default_rng(1).permutation(30_000)
    assert find_runs(np.tile(block, 5)[:-7]).tolist() == [[0, 149_993, 30_000]]
    assert find_runs(block).tolist() == []


def test_transform_finds_every_occurrence():
    rng = np.random.default_rng(2)
    values = rng.integers(0, 2**31 - 1, (3, 16)).astype(np.uint64) % np.uint64(2_013_265_921)
    assert np.array_equal(transform(transform(values), inverse=True), values)
    words = rng.integers(0, 2, 400)
    padded, size = np.concatenate([words, 2 + np.arange(12)]), 4
    blocks = np.arange(0, 400, size)
    found = set(zip(*(part.tolist() for part in occurrences(padded, blocks, size)), strict=True))
    assert found == {
        (s, d) for s in blocks.tolist() for d in range(size, 2 * size) if padded[s : s + size].tolist() == padded[s + d : s + d + size].tolist()
    }


def test_column_and_report(spark, make_docs, odd_rows):
    rng = random.Random(4)
    texts = [" \n".join(f"w{k}" for k in looping(rng)) for _ in range(60)]
    docs = make_docs(odd_rows + list(enumerate(texts, start=100)))
    for row in docs.select("text", periodic_runs(docs["text"]).alias("found")).collect():
        words = (row["text"] or "").encode().split()
        runs = plain_runs(words)
        assert [tuple(run) for run in row["found"]["runs"]] == runs
        assert row["found"]["text"].encode() == b" ".join(kept_words(words, runs))
    rows = {r["doc_id"]: r for r in report_periodic_runs(docs).collect()}
    for doc_id, text in enumerate(texts, start=100):
        runs, row = plain_runs(text.split()), rows[doc_id]
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=(None, None, None))
        assert (row["start"], row["length"], row["period"], row["n_runs"]) == (*best, len(runs))
        assert row["exponent_milli"] == (best[1] * 1000 // best[2] if runs else None)
        listed = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
        assert row["runs_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
    assert report_periodic_runs(make_docs([])).collect() == []
