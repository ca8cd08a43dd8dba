"""Mixes sources to target shares of a corpus, measured in words.

Every source's words, in document order, are packed into blocks of fixed length.
The mix is a list of output shards with a fixed number of slots.  Per shard, a
multinomial draw says how many slots each source fills; a source's n-th slot
over all shards takes the block that a pseudorandom permutation of the source's blocks
puts at n, with another permutation for every pass over the source.  What is
left of a source behind its last whole block ends every pass, and the last slot
takes only as many words as the target still needs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import saved
from ledgerline.operators.indexing import prefix_offsets
from ledgerline.session import ship_package

WORD = r"[^\x20\x09-\x0D]+"

#: Sources are a setting of the mix: their totals are gathered, up to this many.
MAX_SOURCES = 10_000

#: Slots whose blocks are looked up at once.
STEP = 1 << 18


def source_targets(sizes: Sequence[int], weights: Sequence[float], max_repeats: int) -> list[float]:
    """What each source should give: shares of the sum of ``sizes`` by weight.

    No target is above ``max_repeats`` times its source's size; what that leaves
    over is shared anew among the others.
    """
    targets, open_, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_:
        share = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if share * weights[i] > max_repeats * sizes[i]}
        for i in full or open_:
            targets[i] = float(max_repeats * sizes[i]) if full else share * weights[i]
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ -= full
    return targets


def drawn(left: np.ndarray, size: int, rng: np.random.Generator) -> np.ndarray:
    """A multinomial draw of ``size`` slots with the odds of what is ``left``, and no more than that."""
    counts = np.zeros_like(left)
    while missing := size - int(counts.sum()):
        rest = left - counts
        counts += np.minimum(rng.multinomial(missing, rest / rest.sum()), rest)
    return counts


def shard_draw(quotas: np.ndarray, slots: int, shard: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """How many slots of each source are in earlier shards, and how many in this one.

    Draws halve the range of shards until one is left, so that any task can work
    out any shard, and all shards together use up the quotas.
    """
    before, left = np.zeros_like(quotas), quotas
    low, high = 0, -(-int(quotas.sum()) // slots)
    while high - low > 1:
        middle = (low + high) // 2
        part = drawn(left, (middle - low) * slots, np.random.default_rng([seed, low, high]))
        if shard < middle:
            left, high = part, middle
        else:
            before, left, low = before + part, left - part, middle
    return before, left


def mix(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3,
        block_words: int = 64, shard_slots: int = 1 << 16, seed: int = 42, id_col: str = "doc_id",
        text_col: str = "text", source_col: str = "source") -> tuple[DataFrame, DataFrame]:
    """Draw a mix of all documents; returns ``(documents, spans)``.

    Sources in code point order, null last, take the ``weights`` in turn.
    ``documents`` has ``doc_id, size`` (words), ``source_size`` and ``target``
    for every row.  ``spans`` lists what the mix takes: ``shard, slot, doc_id,
    pass, first_word, n_words``.  A document without words has no spans; an
    empty table gives two empty ones.  Ids name documents: where rows repeat an
    id, their order within the source is by size.  A shard has ``shard_slots``
    slots of ``block_words`` words, the last one fewer.
    """
    spark = docs.sparkSession
    ship_package(spark)
    sized = saved(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0))
                        .cast("bigint").alias("size")), "sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("n")).limit(MAX_SOURCES + 1).collect()
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources")
    totals.sort(key=lambda r: (r.source is None, r.source or ""))
    sizes = [r.n for r in totals]
    share = [weights[i % len(weights)] for i in range(len(sizes))]
    targets = source_targets(sizes, share, max_repeats)
    names = spark.createDataFrame([(r.source, i, r.n, t) for i, (r, t) in enumerate(zip(totals, targets))],
                                  "source string, k int, source_size bigint, target double")
    documents = (sized.join(F.broadcast(names), sized.source.eqNullSafe(names.source))
                 .select("doc_id", "k", "size", "source_size", "target"))

    placed = prefix_offsets(documents.where("size > 0").select("doc_id", "k", "size"),
                            ["k"], ["doc_id", "size"], F.col("size"))
    first, last = F.floor(F.col("offset") / block_words), F.floor((F.col("offset") + F.col("size") - 1) / block_words)
    pieces = (placed.withColumn("block", F.explode(F.sequence(first, last)))
              .withColumn("from", F.greatest(F.col("block") * block_words, "offset"))
              .withColumn("to", F.least((F.col("block") + 1) * block_words, F.col("offset") + F.col("size")))
              .select("k", "block", "doc_id", (F.col("from") - F.col("offset")).alias("first_word"),
                      (F.col("to") - F.col("from")).alias("n_words"),
                      (F.col("from") - F.col("block") * block_words).alias("at")))

    plan = _Plan(np.array(sizes, np.int64), np.array([round(t) for t in targets], np.int64), block_words, seed)
    shards = -(-int(plan.quotas.sum()) // shard_slots)
    slots = spark.range(shards).repartition("id").mapInPandas(
        lambda frames: plan.slots(frames, shard_slots), "shard bigint, slot bigint, k int, pass int, block bigint, words int")
    # Spark takes the slots for as small as the list of shards: without the hint it broadcasts them.
    spans = slots.hint("merge").join(pieces, ["k", "block"]).where("at < words").select(
        "shard", "slot", "doc_id", "pass", "first_word", F.least("n_words", F.col("words") - F.col("at")).alias("n_words"))
    return documents.select("doc_id", "size", "source_size", "target"), spans


def mixed_texts(docs: DataFrame, spans: DataFrame, id_col: str, text_col: str = "text") -> DataFrame:
    """The documents of a mix: a row of ``docs`` for each pass that takes words of it.

    A pass that takes all words has the text as it is; else the words taken are
    joined as they stand, with a space where some are left out.  ``spans`` comes
    from :func:`mix` with the same ``id_col``, whose values must be unique.
    """
    ship_package(docs.sparkSession)
    taken = spans.groupBy("doc_id", "pass").agg(
        F.array_sort(F.collect_list(F.struct("first_word", "n_words"))).alias("spans"))
    columns, at = docs.columns, docs.columns.index(text_col)
    numbered = [f"_{i}" for i in range(len(columns))]  # no name of a column of ``docs`` matters

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word = re.compile(WORD)
        for batch in batches:
            texts = [_words_in(word, text, spans) for text, spans in
                     zip(batch.column(at).to_pylist(), batch.column(len(columns)).to_pylist())]
            rows = [pa.array(texts, pa.string()) if i == at else batch.column(i) for i in range(len(columns))]
            yield pa.RecordBatch.from_arrays(rows, columns)

    return (docs.toDF(*numbered).join(taken, F.col(numbered[columns.index(id_col)]) == F.col("doc_id"))
            .select(*numbered, "spans").mapInArrow(cut, docs.schema))


def _words_in(word: re.Pattern, text: str, spans: list[dict]) -> str:
    places = [m.span() for m in word.finditer(text)]
    if sum(s["n_words"] for s in spans) == len(places):
        return text
    runs: list[list[int]] = []
    for span in spans:
        first, end = span["first_word"], span["first_word"] + span["n_words"]
        if runs and runs[-1][1] == first:
            runs[-1][1] = end
        else:
            runs.append([first, end])
    return " ".join(text[places[first][0]:places[end - 1][1]] for first, end in runs)


class _Plan:
    """Which words of each source every slot takes."""

    def __init__(self, sizes: np.ndarray, targets: np.ndarray, block_words: int, seed: int) -> None:
        self.block_words, self.seed = block_words, seed
        self.whole, self.rest = sizes // block_words, sizes % block_words
        self.per_pass = self.whole + (self.rest > 0)
        passes, self.last_pass = np.divmod(targets, np.maximum(sizes, 1))  # whole passes, and words after them
        self.quotas = passes * self.per_pass + -(-self.last_pass // block_words)

    def slots(self, frames: Iterator[pd.DataFrame], shard_slots: int) -> Iterator[pd.DataFrame]:
        """The slots of the given shards."""
        for shard in (int(s) for f in frames for s in f["id"]):
            before, counts = shard_draw(self.quotas, shard_slots, shard, self.seed)
            for k in np.flatnonzero(counts).tolist():
                for first in range(before[k], before[k] + counts[k], STEP):
                    yield self._rows(shard, k, np.arange(first, min(first + STEP, before[k] + counts[k])))

    def _rows(self, shard: int, k: int, nth: np.ndarray) -> pd.DataFrame:
        passes, place = np.divmod(nth, self.per_pass[k])
        block = np.full(len(nth), self.whole[k])
        inner = place < self.whole[k]
        block[inner] = permuted(place[inner], int(self.whole[k]), self.seed + 1000 * k + passes[inner])
        words = np.where(inner, self.block_words, self.rest[k])
        if self.last_pass[k]:
            last = nth == self.quotas[k] - 1
            words[last] = self.last_pass[k] - self.block_words * place[last]
        return pd.DataFrame({"shard": shard, "slot": nth, "k": k, "pass": passes, "block": block, "words": words})


def permuted(index: np.ndarray, n: int, key: np.ndarray) -> np.ndarray:
    """Where a pseudorandom permutation of ``range(n)``, chosen by ``key``, puts each index.

    Four Feistel rounds permute the next power of four; numbers that land
    outside the range go through again until they are inside.
    """
    half = max((int(n - 1).bit_length() + 1) // 2, 1)
    mask, out = np.uint64((1 << half) - 1), index.astype(np.uint64)
    outside = np.ones(len(out), bool)
    key = np.broadcast_to(key, out.shape).astype(np.uint64)
    while outside.any():
        left, right, k = out[outside] >> np.uint64(half), out[outside] & mask, key[outside]
        for turn in range(4):
            mixed = (right + k * np.uint64(0x9E3779B97F4A7C15) + np.uint64(turn + 1)) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ (mixed >> np.uint64(33) & mask)
        out[outside] = left << np.uint64(half) | right
        outside = out >= n
    return out.astype(np.int64)
