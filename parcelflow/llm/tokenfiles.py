"""Token-id files: shards of raw ids in ascending document order, with a hash index to each document.

A dataset is a folder of Parquet files, so any store that Spark writes to can
hold it. One row is a shard: consecutive documents' ids as one raw
little-endian payload, and a minimal perfect hash index from document key to
(fingerprint, start, length) in that payload. Index and payload are separate
columns, so a lookup reads the payload only of shards that can hold the key,
chosen by the stored key range.
"""

import functools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelflow.llm import textarrays as ta
from parcelflow.llm.hashindex import HashIndex, key_of, occurrence_keys
from parcelflow.llm.pieces import PieceEncoder

# A document without an id sorts first and is kept under this key.
NO_ID = -(2**63)
SHARD_IDS = 2_000_000

SHARDS = (
    "part int, shard int, before long, first_key long, last_key long, documents int, ids long, id_bytes int, "
    "payload binary, doc_keys binary, index_bits binary, index_levels binary, fingerprints binary, "
    "starts binary, lengths binary"
)


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(0x100 + k) for k, b in enumerate(others)}


@functools.lru_cache(maxsize=2)
def _encoder(tokenizer_json: bytes) -> tuple[PieceEncoder, int]:
    """The worker's encoder for a tokenizer file, and the bytes that one of its ids needs."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    model, letters = tokenizer.model, _byte_letters()

    def encode_pieces(pieces: list[str]) -> list[np.ndarray]:
        spelt = (p.encode("utf-8", "surrogatepass").decode("latin-1").translate(letters) for p in pieces)
        return [np.array([token.id for token in model.tokenize(p)], np.int32) for p in spelt]

    return PieceEncoder(encode_pieces), 2 if tokenizer.get_vocab_size() <= 1 << 16 else 4


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0, shard_ids: int = SHARD_IDS) -> None:
    """Encode ``text`` of every row and write the ids in ascending ``doc_id`` order.

    The tokenizer must split texts as byte-level BPE does. Every document ends
    with ``end_id``; a NULL or empty text is that id alone. Rows with the same
    id stay apart, in the order of their texts; a NULL id comes first. Other
    columns are ignored. A shard holds about ``shard_ids`` ids, more only if
    one document is longer.
    """
    with open(tokenizer_file, "rb") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, id_bytes = _encoder(tokenizer.value)
        part, shard, before = TaskContext.get().partitionId(), 0, 0
        keys, ids, counts, held = [], [], [], 0

        def row() -> pa.RecordBatch:
            made = _shard(np.concatenate(keys), np.concatenate(ids), np.concatenate(counts), id_bytes)
            columns = {"part": part, "shard": shard, "before": before} | made
            return pa.RecordBatch.from_pylist([columns], schema=ARROW_SHARDS)

        for batch in batches:
            texts, batch_keys, done = batch.column("text").to_pylist(), batch.column("key").to_numpy(), 0
            for part_ids, bounds in encoder.encode(texts):
                n = len(bounds) - 1
                keys.append(batch_keys[done : done + n])
                ids.append(np.insert(part_ids, bounds[1:], end_id))
                counts.append(np.diff(bounds) + 1)
                done, held = done + n, held + len(ids[-1])
                if held >= shard_ids:
                    yield row()
                    shard, before = shard + 1, before + held
                    keys, ids, counts, held = [], [], [], 0
        if keys:
            yield row()

    rows = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("key").sortWithinPartitions("key", "text")
    ordered.mapInArrow(shards, SHARDS).write.option("compression", "zstd").parquet(path)


ARROW_SHARDS = pa.schema(
    [(n, {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}[t]) for n, t in (c.split() for c in SHARDS.split(", "))]
)


def _shard(keys: np.ndarray, ids: np.ndarray, counts: np.ndarray, id_bytes: int) -> dict:
    hashes = occurrence_keys(keys)
    index = HashIndex.build(hashes)
    order = np.argsort(index.slots(hashes))
    bits, levels = index.dump()
    return {
        "first_key": int(keys[0]), "last_key": int(keys[-1]), "documents": len(keys), "ids": len(ids), "id_bytes": id_bytes,
        "payload": ids.astype(f"<u{id_bytes}").tobytes(), "doc_keys": keys.astype("<i8").tobytes(),
        "index_bits": bits, "index_levels": levels,
        "fingerprints": HashIndex.fingerprints(hashes)[order].astype("<u4").tobytes(),
        "starts": ta.offsets(counts)[:-1][order].astype("<u4").tobytes(), "lengths": counts[order].astype("<u4").tobytes(),
    }


def _find(shard: dict, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whether each key is in the shard, and its start and length in the payload."""
    index = HashIndex.load(shard["index_bits"], shard["index_levels"])
    slots = index.slots(hashes)
    prints, starts, lengths = (np.frombuffer(shard[c], "<u4") for c in ("fingerprints", "starts", "lengths"))
    return (slots >= 0) & (prints[slots] == HashIndex.fingerprints(hashes)), starts[slots], lengths[slots]


DOCUMENT_IDS = "doc_id long, start long, ids binary"
_ARROW_DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])


def _documents(shard: dict, keys: np.ndarray, hashes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The found documents' ids as unsigned 32-bit integers, some thousand documents at a time."""
    found, starts, lengths = _find(shard, hashes)
    payload = np.frombuffer(shard["payload"], f"<u{shard['id_bytes']}")
    keys, starts, lengths = keys[found], starts[found].astype(np.int64), lengths[found].astype(np.int64)
    for first in range(0, len(keys), 2048):
        part = slice(first, first + 2048)
        ids = [payload[a : a + n].astype("<u4").tobytes() for a, n in zip(starts[part], lengths[part], strict=True)]
        doc_ids = pa.array(keys[part], pa.int64(), mask=keys[part] == NO_ID)
        yield pa.RecordBatch.from_arrays([doc_ids, pa.array(starts[part] + shard["before"]), pa.array(ids, pa.binary())], schema=_ARROW_DOCUMENTS)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids) of every document.

    ``start`` counts the ids of all documents before it; ``ids`` are
    little-endian unsigned 32-bit integers. The starts of the parts come from
    their totals, one row for each task that wrote the files.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                keys = np.frombuffer(shard["doc_keys"], "<i8")
                shard["before"] += shard["part_start"]
                yield from _documents(shard, keys, occurrence_keys(keys))

    shards = spark.read.parquet(path)
    totals = shards.groupBy("part").agg(F.sum("ids").alias("_ids"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("part", F.coalesce(F.sum("_ids").over(earlier), F.lit(0)).alias("part_start"))
    return shards.join(F.broadcast(starts), "part").mapInArrow(scan, DOCUMENT_IDS)


def look_up(spark: SparkSession, path: str, doc_ids: Sequence[int]) -> DataFrame:
    """(doc_id, start, ids) of the few given documents; ``start`` counts from the start of their part.

    Only shards whose key range holds one of the ids are read, and in them
    each id is found through the index, without a scan of the keys.
    """
    wanted = np.unique(np.asarray(doc_ids, np.int64))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                keys, occurrence = wanted, 0
                while len(keys):
                    hashes = key_of(keys, np.full(len(keys), occurrence))
                    yield from _documents(shard, keys, hashes)
                    keys, occurrence = keys[_find(shard, hashes)[0]], occurrence + 1

    near = F.lit(False)
    for key in wanted.tolist():
        near |= (F.col("first_key") <= key) & (F.col("last_key") >= key)
    return spark.read.parquet(path).where(near).drop("doc_keys").mapInArrow(find, DOCUMENT_IDS)
