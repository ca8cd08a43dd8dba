"""Latent Dirichlet allocation fitted separately per group, and over messages.

Per group, the documents are rows of non-negative vectors (term weights) and
the model is fitted by expectation maximisation (Asuncion et al., 2009, the
update MLlib's EM optimizer uses) inside ``groupBy(key).applyInPandas``: Spark
shuffles each group to one task and the groups are fitted in parallel.  This
suits groups of bounded size (such as a mailbox's top words).

A single large corpus goes to :func:`fit_corpus_topics`, which does the same
updates with tables.  Documents are dealt to blocks that keep their own topic
counts; the topic counts of words are a table with a row per word.  In each
round a block gets the rows of its words, reassigns all its occurrences, and
hands back one sum per word.  The driver sees one total per topic: the joins
are sort-merge joins, as broadcasts would pass through it in every round.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.indexing import prefix_offsets
from ledgerline.session import ship_package, written

TOPICS = 3
ITERATIONS = 20
TOPIC_CONCENTRATION = 1.1

#: Distinct words of documents, counted per document, that a block holds on average.
BLOCK_WORDS = 1 << 18


def default_doc_concentration(k: int) -> float:
    """MLlib's EM default for the document concentration: 50 / k + 1."""
    return 50.0 / k + 1.0


def em_topics(counts: np.ndarray, k: int, iterations: int, alpha: float, eta: float,
              seed: int) -> np.ndarray:
    """Term-by-topic weights ``N_wk`` of an EM fit on a documents-by-terms matrix.

    Each non-zero (document, term) cell is an edge with count ``n``; an
    iteration gives every edge the topic distribution proportional to
    ``(N_wk + eta - 1)(N_kj + alpha - 1) / (N_k + W(eta - 1))`` and re-sums the
    counts.  Initial edge distributions are seeded uniform draws.
    """
    docs, terms = np.nonzero(counts)
    n = counts[docs, terms]
    n_docs, n_terms = counts.shape
    rng = np.random.default_rng(seed)
    gamma = rng.random((len(n), k))
    gamma /= gamma.sum(axis=1, keepdims=True)
    for _ in range(iterations):
        weighted = gamma * n[:, None]
        doc_topic = np.zeros((n_docs, k))
        term_topic = np.zeros((n_terms, k))
        np.add.at(doc_topic, docs, weighted)
        np.add.at(term_topic, terms, weighted)
        total = term_topic.sum(axis=0)
        gamma = ((term_topic[terms] + eta - 1.0) * (doc_topic[docs] + alpha - 1.0)
                 / (total + n_terms * (eta - 1.0)))
        gamma /= gamma.sum(axis=1, keepdims=True)
    term_topic = np.zeros((n_terms, k))
    np.add.at(term_topic, terms, gamma * n[:, None])
    return term_topic


def _group_seed(seed: int, key: str) -> int:
    return (zlib.crc32(key.encode("utf-8")) ^ (seed * 2654435761)) & 0xFFFFFFFF


def fit_grouped(vectors: DataFrame, key: str, k: int = TOPICS, iterations: int = ITERATIONS,
                alpha: float | None = None, eta: float = TOPIC_CONCENTRATION,
                seed: int = 1) -> DataFrame:
    """Per group: ``key, vocab_size, topic, term, weight``, weights summing to 1 per topic.

    ``vectors`` holds ``key, row_id, features`` with non-negative features.
    """
    alpha = default_doc_concentration(k) if alpha is None else alpha
    ship_package(vectors.sparkSession)
    key_type = vectors.schema[key].dataType.simpleString()

    def fit_one(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("row_id")
        counts = np.array(pdf["features"].tolist(), dtype=float)
        name = pdf[key].iloc[0]
        term_topic = em_topics(counts, k, iterations, alpha, eta, _group_seed(seed, str(name)))
        weights = term_topic / term_topic.sum(axis=0, keepdims=True)
        n_terms = counts.shape[1]
        topic, term = np.meshgrid(np.arange(k), np.arange(n_terms), indexing="ij")
        return pd.DataFrame({key: name, "vocab_size": n_terms, "topic": topic.ravel(),
                             "term": term.ravel(), "weight": weights.T.ravel()})

    return (vectors.select(key, "row_id", "features").groupBy(key)
            .applyInPandas(fit_one, schema=f"{key} {key_type}, vocab_size int, topic int, "
                                           "term int, weight double"))


def _by_topic(index: np.ndarray, weighted: np.ndarray, size: int) -> np.ndarray:
    """The sums of the rows of ``weighted`` that have each index."""
    return np.stack([np.bincount(index, column, size) for column in weighted.T], axis=1)


def _shares(words: np.ndarray, docs: np.ndarray, totals: np.ndarray, terms: int, alpha: float,
            eta: float) -> np.ndarray:
    """How an occurrence is divided among topics, from the counts of its word and its document."""
    gamma = (words + eta - 1.0) * (docs + alpha - 1.0) / (totals + terms * (eta - 1.0))
    return gamma / gamma.sum(axis=1, keepdims=True)


@dataclass
class CorpusTopics:
    """A topic model as a table: ``word, counts``, the word's expected occurrences in each topic."""

    terms: DataFrame

    def totals(self) -> list[float]:
        """The occurrences in each topic; empty for a model without words."""
        rows = (self.terms.select(F.posexplode("counts").alias("topic", "n")).groupBy("topic")
                .agg(F.sum("n").alias("n")).orderBy("topic").collect())
        return [r.n for r in rows]

    def occurrences(self) -> DataFrame:
        """How often each word belongs to each topic: ``topic, word, vocab_size, occurrences, weight``.

        A word's occurrences add up to its count, its weight is its share of the topic.
        """
        totals = F.lit(self.totals()).cast("array<double>")
        return (self.terms.select("word", F.posexplode("counts").alias("topic", "occurrences"))
                .select("topic", "word", F.lit(self.terms.count()).cast("int").alias("vocab_size"), "occurrences",
                        (F.col("occurrences") / totals[F.col("topic")]).alias("weight")))

    def topics(self) -> DataFrame:
        """Each word's rank and weight in each topic: ``topic, rank, word, weight``."""
        weights = self.occurrences().select("topic", "word", "weight", (-F.col("weight")).alias("down"))
        return prefix_offsets(weights, ["topic"], ["down", "word"]).select(
            "topic", (F.col("offset") + 1).cast("int").alias("rank"), "word", "weight")

    def mixtures(self, documents: DataFrame, steps: int = ITERATIONS) -> DataFrame:
        """``doc_id, mixture``: the share of each topic in every document with a known word."""
        ship_package(documents.sparkSession)
        totals, terms = np.array(self.totals()), self.terms.count()
        alpha = default_doc_concentration(max(len(totals), 1))
        kind = dict(documents.dtypes)["doc_id"]

        def assign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                index = np.repeat(np.arange(len(frame)), frame["words"].map(len))
                n = np.array([w["n"] for words in frame["words"] for w in words], float)
                words = np.array([w["counts"] for words in frame["words"] for w in words])
                mixed = np.zeros((len(frame), len(totals)))
                for _ in range(steps):
                    gamma = _shares(words, mixed[index], totals, terms, alpha, TOPIC_CONCENTRATION)
                    mixed = _by_topic(index, gamma * n[:, None], len(frame))
                yield pd.DataFrame({"doc_id": frame["doc_id"], "mixture": list(mixed / mixed.sum(axis=1, keepdims=True))})

        found = (_word_counts(documents).join(self.terms.hint("merge"), "word").groupBy("doc_id")
                 .agg(F.array_sort(F.collect_list(F.struct("word", "n", "counts"))).alias("words")))
        return found.mapInPandas(assign, f"doc_id {kind}, mixture array<double>")

    def save(self, path: str) -> None:
        """Write the model to ``path``, which must not exist."""
        self.terms.write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CorpusTopics:
        return cls(spark.read.parquet(path))


def _word_counts(documents: DataFrame) -> DataFrame:
    return (documents.select("doc_id", F.explode("words").alias("word"))
            .groupBy("doc_id", "word").agg(F.count("*").alias("n")))


def fit_corpus_topics(documents: DataFrame, k: int = TOPICS, iterations: int = ITERATIONS, seed: int = 1,
                      alpha: float | None = None, eta: float = TOPIC_CONCENTRATION,
                      block_words: int = BLOCK_WORDS) -> CorpusTopics:
    """Topics over real term counts: each row of ``documents`` (``doc_id, words``)
    is a document of its word tokens.

    Every distinct word is a term and every round takes all documents.  The same
    documents give the same model up to rounding, however they are partitioned;
    ``block_words`` and ``seed`` choose the random start.  Documents that repeat an
    id are one.  Without words the model is empty.
    """
    spark = documents.sparkSession
    ship_package(spark)
    alpha = default_doc_concentration(k) if alpha is None else alpha
    counts = written(_word_counts(documents), "word-counts")
    blocks = -(-counts.count() // block_words)
    terms = counts.select("word").distinct().count()
    counts = counts.withColumn("block", F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(max(blocks, 1))))
    # A block is one row with its documents' words as numbers, and a row for each of these words.
    columns = "block bigint, place int, word string, sums array<double>, docs binary, edges binary"

    def result(block: int, words: list | None, edges: np.ndarray, gamma: np.ndarray, sizes: tuple[int, int]) -> pd.DataFrame:
        weighted = gamma * edges[2][:, None]
        state = {"block": block, "place": -1, "word": None, "sums": [weighted.sum(axis=0)],
                 "docs": _by_topic(edges[0], weighted, sizes[0]).tobytes(),
                 "edges": None if words is None else edges.tobytes()}
        of_words = {"block": block, "place": np.arange(sizes[1]), "word": words,
                    "sums": list(_by_topic(edges[1], weighted, sizes[1])), "docs": None, "edges": None}
        return pd.concat([pd.DataFrame(state), pd.DataFrame(of_words)])

    def start(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "word"])
        docs, words = pd.factorize(rows["doc_id"])[0], pd.factorize(rows["word"], sort=True)
        gamma = np.random.default_rng([seed, int(rows["block"].iloc[0])]).random((len(rows), k))
        return result(rows["block"].iloc[0], list(words[1]), np.array([docs, words[0], rows["n"]], np.int64),
                      gamma / gamma.sum(axis=1, keepdims=True), (docs.max() + 1, len(words[1])))

    def in_round(totals: np.ndarray):
        def reassign(block: pd.DataFrame, words: pd.DataFrame) -> pd.DataFrame:
            edges = np.frombuffer(block["edges"].iloc[0], np.int64).reshape(3, -1)
            docs = np.frombuffer(block["docs"].iloc[0]).reshape(-1, k)
            of_word = np.array(words.sort_values("place")["sums"].tolist())
            gamma = _shares(of_word[edges[1]], docs[edges[0]], totals, terms, alpha, eta)
            return result(block["block"].iloc[0], None, edges, gamma, (len(docs), len(of_word)))
        return reassign

    def summed(rows: DataFrame) -> DataFrame:
        return rows.groupBy("word").agg(F.array(*[F.sum(F.col("sums")[i]) for i in range(k)]).alias("sums"))

    first = written(counts.groupBy("block").applyInPandas(start, columns), "topic-round")
    places = first.where("place >= 0").select("block", "place", "word")
    edges, state = first.where("place < 0").select("block", "edges"), first
    for _ in range(iterations):
        total = state.where("place < 0").agg(*[F.sum(F.col("sums")[i]) for i in range(k)]).first()
        if total[0] is None:
            break
        of_words = state.where("place >= 0").drop("word").join(places.hint("merge"), ["block", "place"])
        words = places.join(summed(of_words).hint("merge"), "word").withColumnRenamed("block", "of_block")
        block = edges.join(state.where("place < 0").select("block", "docs").hint("merge"), "block")
        state = written(block.groupBy("block").cogroup(words.groupBy("of_block"))
                        .applyInPandas(in_round(np.array(total)), columns), "topic-round")
    of_words = state.where("place >= 0").drop("word").join(places.hint("merge"), ["block", "place"])
    return CorpusTopics(written(summed(of_words).select("word", F.col("sums").alias("counts")), "topics"))
