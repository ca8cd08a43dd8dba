"""The operators applied to whole tables, with the settings used in production.

Each function takes the session and the folder of tables.  Byte contents such as
ids and texts are returned as checksums, so that results stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (lines, mixing, packing, quality, simhash, token_files, toxicity,
                            urls, vectors)
from ledgerline.llm.components import saved
from ledgerline.llm.tokens import tokenizer_definition
from ledgerline.session import fresh_dir, table_path


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces in sequences of 2048 ids, next to similar documents."""
    tokenizer = tokenizer_definition(name="byte_bpe_50k.json")
    return packing.pack(_documents(spark, tables_dir), tokenizer).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("length"),
        F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash and the group of near duplicates it belongs to."""
    found = simhash.near_duplicates(_documents(spark, tables_dir), shingle=4, max_bits=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a weighted mix of all sources takes from each document."""
    documents, spans = mixing.mix(_documents(spark, tables_dir))
    taken = spans.groupBy("doc_id").agg(F.sum("n_words").alias("taken"), F.min("shard").alias("first_shard"))
    return documents.join(taken, "doc_id", "left").fillna(0, ["taken"])


def quality_rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts behind it."""
    return lines.quality_rules(_documents(spark, tables_dir))


def token_file_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ids of every document to token files and list what they hold."""
    path = fresh_dir(spark, "token-files")
    tokenizer = tokenizer_definition(name="word_bpe_49k.json")
    token_files.write_token_files(_documents(spark, tables_dir), tokenizer, path)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


#: Hosts and path beginnings whose pages are always taken or always left out.
ALLOWED_URLS = ["com/", "www.example.com/en/"]
BLOCKED_URLS = ["example.com/en/", "net/es/", "net/fr/"]


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages to take by their URL, and the rule behind it."""
    pages = spark.read.parquet(table_path(tables_dir, "pages"))
    return urls.judge_urls(pages, ALLOWED_URLS, BLOCKED_URLS)


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vector's number of near duplicates under its label, its group, and whether it stays."""
    found = vectors.near_vectors(spark.read.parquet(table_path(tables_dir, "embeddings")), min_cosine=0.98)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _fold(doc_id: str, folds: int) -> F.Column:
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for each document; a third of the labels is held out for testing."""
    documents = _documents(spark, tables_dir)
    labels = spark.read.parquet(table_path(tables_dir, "labels")).where(_fold("doc_id", 3) != 1)
    lexicon = toxicity.learn_lexicon(documents, labels)
    return toxicity.score_toxicity(documents, lexicon).select(
        "doc_id", (_fold("doc_id", 3) == 1).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for each document; a fifth of the labels is held out for testing."""
    labels = spark.read.parquet(table_path(tables_dir, "labels")).where(_fold("doc_id", 5) != 0)
    described = saved(quality.text_features(_documents(spark, tables_dir)), "features")
    model = quality.learn_quality(described, labels)
    return quality.score_quality(described, model).select(
        "doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))
