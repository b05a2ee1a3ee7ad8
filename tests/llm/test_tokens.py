"""Encoders against the public libraries, and the token files' round trip."""

import base64
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from parcelflow.llm.bpe import RankTokenizer, codec
from parcelflow.llm.hashindex import HashIndex, occurrence_keys
from parcelflow.llm.pieces import SPLIT_PATTERN
from parcelflow.llm.templates import _window_lists
from parcelflow.llm.tokenfiles import look_up, read_token_files, write_token_files
from parcelflow.session import fresh_folder


def library_encoder(rank_file):
    rows = (line.split() for line in open(rank_file, "rb"))
    ranks = {base64.b64decode(a): int(b) for a, b in rows}
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_encoding_equals_the_library(rank_file):
    own, library = codec(open(rank_file, "rb").read()), library_encoder(rank_file)

    @settings(max_examples=300, deadline=None)
    @given(st.lists(st.text(alphabet="ab cIt's\n\t'relvmd!.9é中٣\u2009", max_size=60), max_size=5))
    def check(texts):
        ids, bounds = own.encode(texts)
        assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])] == [library.encode_ordinary(t) for t in texts]

    check()
    long = ["a" * 5000, "ab" * 3000 + "!" * 700, " " * 2000, "word " * 300_000]
    ids, bounds = own.encode(long)
    assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])] == [library.encode_ordinary(t) for t in long]


def test_words_that_polynomial_hashes_confuse(rank_file):
    """Words of two letters in the order of the Thue-Morse sequence and its opposite get their own ids."""
    own, library = codec(open(rank_file, "rb").read()), library_encoder(rank_file)
    word = "a"
    for _ in range(11):
        word += word.translate({97: "b", 98: "a"})
    texts = [word, word.translate({97: "b", 98: "a"})]
    ids, bounds = own.encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])] == [library.encode_ordinary(t) for t in texts]


def test_memory_follows_short_slices(rank_file):
    rng = np.random.default_rng(5)
    # Made-up words, in as many texts as one batch holds.
    texts = [" ".join(f"word{k}" for k in rng.integers(0, 500, 1000)) for _ in range(400)]
    encoder = codec(Path(rank_file).read_bytes())
    for work in (encoder.encode, lambda part: _window_lists(pa.array(part), [13], np.zeros(1 << 10, np.uint8))):
        work(texts[:40])
        tracemalloc.start()
        try:
            work(texts)
            assert tracemalloc.get_traced_memory()[1] < 30_000_000
        finally:
            tracemalloc.stop()


def test_columns_round_trip(spark, make_docs, odd_rows, rank_file):
    tokenizer = RankTokenizer(spark, rank_file)
    ids = tokenizer.encode(F.col("text"))
    rows = make_docs(odd_rows).select("text", ids.alias("ids")).withColumn("back", tokenizer.decode(F.col("ids"))).collect()
    assert len(rows) == len(odd_rows)
    library = library_encoder(rank_file)
    for row in rows:
        assert row["ids"] == library.encode_ordinary(row["text"] or "")
        assert bytes(row["back"]).decode() == (row["text"] or "")
    assert make_docs([]).select(tokenizer.decode(ids)).collect() == []


def test_hash_index_is_minimal_and_turns_strangers_away():
    ids = np.sort(np.random.default_rng(1).integers(-(10**6), 10**6, 20_000))
    keys = occurrence_keys(ids)
    index = HashIndex.load(*HashIndex.build(keys).dump())
    slots = index.slots(keys)
    assert sorted(slots.tolist()) == list(range(len(ids)))
    prints = np.zeros(len(ids), np.uint32)
    prints[slots] = HashIndex.fingerprints(keys)
    strangers = occurrence_keys(np.arange(2 * 10**6, 2 * 10**6 + 20_000))
    found = index.slots(strangers)
    assert ((found >= 0) & (prints[found] == HashIndex.fingerprints(strangers))).sum() <= 1


def test_token_files(spark, make_docs, odd_rows, tokenizer_file):
    library = Tokenizer.from_file(tokenizer_file)
    library.encode_special_tokens = True
    docs = odd_rows + [(k, f"text {k} " * (k % 7)) for k in range(10, 300)]
    path = fresh_folder(spark, "token_files")
    write_token_files(make_docs(docs), path, tokenizer_file, shard_ids=500)
    expected, start = [], 0
    for doc_id, text in sorted(docs, key=lambda d: (d[0] is not None, d[0] or 0, d[1] or "")):
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        expected.append((doc_id, start, ids))
        start += len(ids)
    rows = [(r["doc_id"], r["start"], np.frombuffer(r["ids"], "<u4").tolist()) for r in read_token_files(spark, path).collect()]
    assert sorted(rows, key=lambda r: r[1]) == expected
    found = [(r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist()) for r in look_up(spark, path, [1, 250, 10**9]).collect()]
    assert sorted(found) == sorted((i, ids) for i, _, ids in expected if i in (1, 250))


def test_token_files_of_no_documents(spark, make_docs, tokenizer_file):
    path = fresh_folder(spark, "token_files")
    write_token_files(make_docs([]), path, tokenizer_file)
    assert read_token_files(spark, path).collect() == []
