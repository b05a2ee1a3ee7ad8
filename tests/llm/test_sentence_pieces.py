"""SentencePiece ids and texts against the public library."""

import os

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from parcelflow.llm.queries import PIECE_FILE, encode_sentence_pieces
from parcelflow.llm.sentencebpe import SentenceTokenizer, codec


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE)


@pytest.fixture(scope="module")
def library(model_file):
    return sentencepiece.SentencePieceProcessor(model_file=model_file)


def test_ids_equal_the_library(model_file, library):
    own = codec(open(model_file, "rb").read())

    def check(texts):
        ids, bounds = own.encode(texts)
        rows = [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        assert [r.tolist() for r in rows] == [library.encode(t, add_eos=True) for t in texts]
        assert [own.decode(r) for r in rows] == [library.decode(r.tolist()) for r in rows]

    settings(max_examples=300, deadline=None)(given(st.lists(st.text(alphabet="the ingr▁\n\x00é🙂中<s>0", max_size=50), max_size=5))(check))()
    check(["a" * 5000, "abc" * 20_000, "xthe" * 20_000, " " * 5000 + "x", " " * 16 + "\t", " " * 17, "word " * 500_000])
    check(["one very long text " * 100_000])


def test_columns(spark, make_docs, odd_rows, model_file, library):
    tokenizer = SentenceTokenizer(spark, model_file)
    ids = tokenizer.encode(F.col("text"))
    rows = make_docs(odd_rows).select("text", ids.alias("ids")).withColumn("back", tokenizer.decode(F.col("ids"))).collect()
    assert len(rows) == len(odd_rows)
    for row in rows:
        assert row["ids"] == library.encode(row["text"] or "", add_eos=True)
        assert row["back"] == (row["text"] or "")
    assert make_docs([]).select(tokenizer.decode(ids)).collect() == []


def test_whole_tables(spark, data_root, library):
    import hashlib

    tables = os.path.join(data_root, "odd")
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    for row in encode_sentence_pieces(spark, tables).collect():
        ids = library.encode(texts[row["doc_id"]], add_eos=True)
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(library.decode(ids).encode()).hexdigest()
