"""From raw documents to token ids: quality, repeated lines, near duplicates, benchmark passages, encoding.

Each stage takes the session, the documents that the stage before has kept, and
the folder of tables, and returns documents with the same columns; the last
one returns token ids.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.llm.bpe import RankTokenizer
from parcelflow.llm.lines import drop_repeated_lines
from parcelflow.llm.neardup import near_duplicates, text_key
from parcelflow.llm.quality import quality_score, train_quality
from parcelflow.llm.queries import LOW_QUALITY_SCORE, RANK_FILE, tokenizer_path
from parcelflow.llm.templates import benchmark_matches
from parcelflow.session import release_finished, stored
from parcelflow.sources.landed import read_landed

# Shorter benchmark items, such as "Yes" or a name, are phrases that any text may hold.
LEAST_ITEM_BYTES = 40


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality model does not reject."""
    model = train_quality(docs, read_landed(spark, tables_dir, "labels"))
    return docs.where(quality_score(model, docs["text"], docs) >= LOW_QUALITY_SCORE)


def keep_first_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document holds; ``n_chars`` follows the text."""
    kept = drop_repeated_lines(docs)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that with the least doc_id."""
    release_finished(spark)
    keepers = near_duplicates(docs).where("keep").select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
    keyed = docs.select(F.struct("*").alias("row"), text_key(F.coalesce("text", F.lit(""))).alias("key"))
    same = keyed["row.doc_id"].eqNullSafe(keepers["_id"]) & (keyed["key"] == keepers["_key"])
    # Rows that repeat a keeper have its id and text; one of them stays.
    kept = keyed.join(keepers, same, "left_semi").dropDuplicates(["key"])
    return kept.select(*[F.col("row")[c].alias(c) for c in docs.columns])


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item of at least ``LEAST_ITEM_BYTES`` bytes."""
    release_finished(spark)
    items = read_landed(spark, tables_dir, "benchmark").where(F.octet_length("text") >= LEAST_ITEM_BYTES)
    found = benchmark_matches(docs, items).select("doc_id", "text_hash").distinct()
    same = docs["doc_id"].eqNullSafe(found["doc_id"]) & (F.xxhash64(docs["text"]) == found["text_hash"])
    return docs.join(found, same, "left_anti")


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """(doc_id, ids, n_tokens) of every document."""
    tokenizer = RankTokenizer(spark, tokenizer_path(RANK_FILE))
    return docs.select("doc_id", tokenizer.encode(docs["text"]).alias("ids")).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("quality", keep_good_quality),
    ("line dedup", keep_first_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; every stage's result is written before the next reads it."""
    docs = read_landed(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
