"""Near duplicates, fingerprints and repeated lines against brute-force versions."""

import random
import re
from collections import defaultdict

import numpy as np

from parcelflow.llm import fingerprints, neardup, neargroups
from parcelflow.llm.lines import drop_repeated_lines


def shingle_set(text):
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def made_up_copies():
    """A large group around one text, chains of edits, and unrelated texts; all words are made up."""
    rng = random.Random(3)
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    rows, base = [], words(120)
    for _ in range(80):
        text = list(base)
        for at in rng.sample(range(120), rng.choice([0, 1, 1, 2, 3, 6])):
            text[at] = words(1)[0]
        rows.append(" ".join(text))
    chain = words(100)
    for k in range(12):
        chain[k * 8] = words(1)[0]
        rows.append(" ".join(chain))
    rows += [" ".join(words(rng.randrange(1, 60))) for _ in range(60)]
    return list(enumerate(rows + rows[:10] + ["", None, "two words", "two words"]))


def brute_force_classes(rows):
    sets = [shingle_set(t) for _, t in rows]
    parent = list(range(len(rows)))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i in range(len(rows)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if (rows[i][1] or "") == (rows[j][1] or "") or common and common >= 0.8 * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                parent[b] = a
    return {rows[i][0]: rows[find(i)][0] for i in range(len(rows))}


def test_classes_equal_brute_force(make_docs):
    rows = made_up_copies()
    expected = brute_force_classes(rows)
    found = neardup.near_duplicates(make_docs(rows)).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == expected and len(found) == len(rows)
    assert sorted(r["doc_id"] for r in found if r["keep"]) == sorted(set(expected.values()))
    assert {r["doc_id"]: r["class_id"] for r in fingerprints.duplicate_groups(make_docs(rows)).collect()} == expected


def test_texts_changed_in_their_own_way_are_no_pairs(spark):
    # Two texts share each change to the leader, node 0; all are in one bucket, and none has a shingle of its own.
    sets = {0: set(range(100))}
    for k in range(6):
        sets[2 * k + 1] = sets[0] - set(range(14 * k, 14 * k + 14)) | set(range(1000 + 14 * k, 1014 + 14 * k))
        sets[2 * k + 2] = sets[2 * k + 1] - {99}
    shared = spark.createDataFrame([(7, node) for node in sets], "bucket long, node long")
    leaders = spark.createDataFrame([(7, 0)], "bucket long, leader long")
    groups = spark.createDataFrame([], "node long, component long")
    shingles = spark.createDataFrame([(n, sorted(s), len(s)) for n, s in sets.items()], "node long, shingles array<int>, size int")
    pairs = neargroups._pairs_apart(shared, leaders, groups, shingles, 0.8).collect()
    assert sorted(map(tuple, pairs)) == [(2 * k + 1, 2 * k + 2) for k in range(6)]


def test_whole_sets_move_only_to_meet_the_leaders(spark, make_docs, monkeypatch, capsys):
    plans, store = [], neargroups.stored

    def noted(df, name):
        df.explain()
        plans.append(capsys.readouterr().out)
        return store(df, name)

    monkeypatch.setattr(neargroups, "stored", noted)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        neardup.near_duplicates(make_docs(made_up_copies())).count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    # What each shuffle is fed by, down to the table read; a filter in Python lets only few texts pass.
    fed = [part.partition("FileScan") for plan in plans for part in re.split(r"Exchange hashpartitioning", plan)[1:]]
    whole = [scan for before, _, scan in fed if "shingles#" in scan.split("]")[0] and "Join" not in before and "ArrowEval" not in before]
    assert len(whole) == 2


def test_pages_that_repeat_a_passage_meet_their_copies(make_docs):
    rng, rows = random.Random(5), []
    for k in range(12):
        words = [f"w{rng.randrange(10**6)}" for _ in range(200)]
        changed = [*words[:70], *words[10:70] * 100, *words[70:]]
        for at in (-100, -60, -20):
            changed[at] = "other"
        rows += [(2 * k, " ".join(words)), (2 * k + 1, " ".join(changed))]
    found = {r["doc_id"]: r["class_id"] for r in neardup.near_duplicates(make_docs(rows)).collect()}
    assert found == {k: k - k % 2 for k in range(24)}


def test_classes_of_odd_rows(make_docs, odd_rows):
    found = neardup.near_duplicates(make_docs(odd_rows)).collect()
    assert len(found) == len(odd_rows)
    # Copies of (1, "one two"), and the NULL and empty text, are the only pairs.
    assert sum(r["keep"] for r in found) == len(odd_rows) - 2
    assert neardup.near_duplicates(make_docs([])).collect() == []


def test_registers_estimate_weighted_similarity():
    rng = np.random.default_rng(4)
    errors = []
    for share in (0.2, 0.5, 0.8):
        common, own = int(600 * share), 600 - int(600 * share)
        sets = [np.sort(np.concatenate([np.arange(common), 10**6 * k + np.arange(own)])).astype(np.uint64) for k in (1, 2)]
        weights = rng.integers(1, 4, 600).astype(float)
        found = neardup.registers(np.concatenate(sets), np.array([0, 600, 1200]), np.concatenate([weights, weights]), 2048)
        shared = weights[:common].sum()
        errors.append((found[0] == found[1]).mean() - shared / (2 * weights.sum() - shared))
    assert np.abs(errors).max() < 0.05


def test_fingerprint_likeness():
    words = [f"w{k}" for k in range(400)]
    texts = [" ".join(words), " ".join(words[:300] + ["x"] * 100), " ".join(words), "", ""]
    short = fingerprints.short_forms(fingerprints.signatures(texts)[0])
    near = fingerprints.likeness(short[[0, 0, 3]], short[[1, 2, 4]])
    exact = len(shingle_set(texts[0]) & shingle_set(texts[1])) / len(shingle_set(texts[0]) | shingle_set(texts[1]))
    assert abs(near[0] - exact) < 0.15 and near[1] == near[2] == 1


def test_every_row_meets_the_next(spark, make_docs):
    import pyarrow as pa

    rows = [(k * 7 % 1000, f"text {k}") for k in range(700)] + [(None, "last"), (5, None)]
    pair = lambda texts, following: {"text": pa.array(texts), "next": pa.array(following)}
    found = fingerprints.with_next(make_docs(rows), pair, "text string, next string").collect()
    order = sorted(((-(2**63) if i is None else i, t or "") for i, t in rows), key=lambda r: (-r[0], r[1]))
    texts = [t for _, t in order]
    assert sorted((r["text"], r["next"]) for r in found) == sorted(zip(texts, texts[1:] + texts[:1]))


def test_repeated_lines(make_docs, odd_rows):
    rng = random.Random(2)
    lines = [f"  Line number {k} " for k in range(40)] + ["short", "", "ÀÉ long line here", "line number 7\t"]
    rows = [(rng.randrange(60), "\n".join(rng.choices(lines, k=rng.randrange(8)))) for _ in range(120)] + odd_rows + [(None, lines[3])]
    holders = defaultdict(set)
    number = lambda i: 2**63 if i is None else i
    key = lambda line: line.strip(" \t\n\x0b\f\r").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    for i, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 10:
                holders[key(line)].add(number(i))
    expected = []
    for k, (i, text) in enumerate(rows):
        all_lines = (text or "").split("\n")
        kept = [x for x in all_lines if min(holders.get(key(x), {2**64})) >= number(i)]
        expected.append((f"row {k}", "\n".join(kept), len(all_lines), len(all_lines) - len(kept)))
    found = drop_repeated_lines(make_docs(rows)).select("row", "text", "n_lines", "n_dropped").collect()
    assert sorted(map(tuple, found)) == sorted(expected)
    assert drop_repeated_lines(make_docs([])).collect() == []
