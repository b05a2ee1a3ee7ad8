"""The jobs over whole tables: each takes the session and a folder of tables, and returns one row per document or page."""

import hashlib
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.llm import fingerprints, personal
from parcelflow.llm.bpe import RankTokenizer
from parcelflow.llm.divergence import source_divergence
from parcelflow.llm.lines import drop_repeated_lines
from parcelflow.llm.neardup import near_duplicates
from parcelflow.llm.pagetext import page_text
from parcelflow.llm.periodicity import periodic_runs
from parcelflow.llm.quality import quality_score, train_quality
from parcelflow.llm.sentencebpe import SentenceTokenizer
from parcelflow.llm.templates import benchmark_matches
from parcelflow.llm.tokenfiles import read_token_files, write_token_files
from parcelflow.llm.urls import Rule, judge_urls
from parcelflow.session import fresh_folder
from parcelflow.sources.landed import read_landed

TOKENIZER_FILE = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
PIECE_FILE = "piece_bpe_32k.model"
LOW_QUALITY_SCORE = 0.3
URL_RULES = [
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
]


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def find_personal_data(spark: SparkSession, d: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    field = spark.sparkContext.broadcast(personal.trained_field())

    @F.arrow_udf("struct<n_email: bigint, n_ip: bigint, n_card: bigint, n_phone: bigint, base: string, spans: string>")
    def found(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.fill_null("").to_pylist():
            fixed, spans = personal.personal_spans(text, field.value)
            kinds = [kind for _, _, kind in fixed]
            counts = {f"n_{k}": kinds.count(k) for k in ("email", "ip", "card", "phone")}
            joined = (",".join(f"{kind}:{a}:{b}" for a, b, kind in s) for s in (fixed, spans))
            rows.append(counts | dict(zip(("base", "spans"), joined, strict=True)))
        kinds = [(f"n_{k}", pa.int64()) for k in ("email", "ip", "card", "phone")]
        return pa.array(rows, pa.struct([*kinds, ("base", pa.string()), ("spans", pa.string())]))

    rows = read_landed(spark, d, "documents").select("doc_id", found("text").alias("found"))
    counts = [f"found.n_{k}" for k in ("email", "ip", "card", "phone")]
    return rows.select("doc_id", *counts, F.sha2("found.base", 256).alias("base_sha256"), "found.spans")


def write_token_ids(spark: SparkSession, d: str) -> DataFrame:
    """Every document's place, length and checksum in freshly written token-id files."""
    path = fresh_folder(spark, "token_files")
    write_token_files(read_landed(spark, d, "documents"), path, tokenizer_path(TOKENIZER_FILE))
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def fingerprint_documents(spark: SparkSession, d: str) -> DataFrame:
    """Every document's fingerprint, and how like it those of an edited copy and of the next document are.

    In the edited copy, the last third of the text gives way to as many
    characters from the start of the next document, in descending doc_id order.
    """

    def compare(texts: list[str], following: list[str]) -> dict[str, pa.Array]:
        edited = [t[: len(t) - len(t) // 3] + n[: len(t) // 3] for t, n in zip(texts, following, strict=True)]
        # Each text but the last is also the next of the one before, unless a range starts there.
        distinct = {t: k for k, t in enumerate(dict.fromkeys([*texts, *following]))}
        plain = fingerprints.short_forms(fingerprints.signatures(list(distinct))[0])
        own, after = (plain[[distinct[t] for t in part]] for part in (texts, following))
        changed = fingerprints.short_forms(fingerprints.signatures(edited)[0])
        return {
            "n_chars": pa.array([len(t) for t in texts], pa.int64()),
            "edited_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
            "fingerprint": pa.array([row.tobytes().hex() for row in own]),
            "edited_fingerprint": pa.array([row.tobytes().hex() for row in changed]),
            "near_edited": pa.array(fingerprints.likeness(own, changed)),
            "near_next": pa.array(fingerprints.likeness(own, after)),
        }

    columns = "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return fingerprints.with_next(read_landed(spark, d, "documents"), compare, columns)


def judge_page_urls(spark: SparkSession, d: str) -> DataFrame:
    """Whether to crawl each page, by host and path rules and else by the look of its URL."""
    return judge_urls(read_landed(spark, d, "pages"), URL_RULES)


def encode_documents(spark: SparkSession, d: str) -> DataFrame:
    """Checksums of every document's token ids, and of the bytes that they decode to."""
    tokenizer = RankTokenizer(spark, tokenizer_path(RANK_FILE))
    rows = read_landed(spark, d, "documents").select("doc_id", tokenizer.encode(F.col("text")).alias("ids"))
    return rows.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(tokenizer.decode(F.col("ids")), 256).alias("decoded_sha256"),
    )


def score_quality(spark: SparkSession, d: str) -> DataFrame:
    """Quality score of every document, from a model that has seen no label of the held-out fifth."""
    docs = read_landed(spark, d, "documents")
    labels = read_landed(spark, d, "labels").where(~held_out("doc_id"))
    score = quality_score(train_quality(docs, labels), F.col("text"), docs)
    return docs.select("doc_id", held_out("doc_id").alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= LOW_QUALITY_SCORE).cast("int")
    )


def held_out(doc_id: str):
    """True for the fifth of all ids that models are tested on; a NULL id is not among them."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def deduplicate_lines(spark: SparkSession, d: str) -> DataFrame:
    """What is left of every document once lines that an earlier document holds are gone."""
    return drop_repeated_lines(read_landed(spark, d, "documents").select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def find_benchmark_passages(spark: SparkSession, d: str) -> DataFrame:
    """Documents that hold benchmark items, literally or with other values."""
    found = benchmark_matches(read_landed(spark, d, "documents"), read_landed(spark, d, "benchmark"))
    return found.groupBy("doc_id", "item_id").agg(F.max("windows").alias("windows"), F.max("same_values").alias("same_values"))


def group_near_duplicates(spark: SparkSession, d: str) -> DataFrame:
    """The class of near-equal documents that every document belongs to, named by its least doc_id."""
    return near_duplicates(read_landed(spark, d, "documents")).select("doc_id", "class_id")


def extract_page_text(spark: SparkSession, d: str) -> DataFrame:
    """The visible text of every page."""
    return read_landed(spark, d, "pages").select("page_id", page_text("html").alias("text"))


def report_periodic_runs(docs: DataFrame) -> DataFrame:
    """Every document's runs of words that repeat with a period: how many, the one with most periods, and checksums.

    Of runs with equally many periods, the first counts. A document without runs has NULLs there.
    """

    def more_periods(best, run):
        more = best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
        return F.when(more, run).otherwise(best)

    found = docs.select("doc_id", periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    none = F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = F.reduce("runs", none, more_periods)
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.*",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )


def encode_sentence_pieces(spark: SparkSession, d: str) -> DataFrame:
    """Checksums of every document's SentencePiece ids, and of the text that they decode to."""
    tokenizer = SentenceTokenizer(spark, tokenizer_path(PIECE_FILE))
    rows = read_landed(spark, d, "documents").select("doc_id", tokenizer.encode(F.col("text")).alias("ids"))
    return rows.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(tokenizer.decode(F.col("ids")), 256).alias("decoded_sha256"),
    )


def audit_sources(spark: SparkSession, d: str) -> DataFrame:
    """How far the sources of each language differ in their terms, and by which terms each stands out."""
    return source_divergence(read_landed(spark, d, "documents"))
