"""Quality rules: counts over one text, and how often its lines recur on its host.

Lines are normalised and hashed; for each host and line the distinct documents
are counted.  Lines in many documents of their host are boilerplate.  They
are taken out, and a document of which too little is left is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import saved
from ledgerline.session import ship_package

_SPACE = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: list[bytes], window: int = 5) -> int:
    """How many words lie in a window of words that the text has twice or more."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(n, np.uint64)
    for k in range(window):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + n]
    order = np.argsort(windows)
    same = np.diff(windows[order]) == 0
    if not same.any():
        return 0
    twice = np.zeros(len(words) + 1, np.int64)
    again = order[np.r_[same, False] | np.r_[False, same]]
    twice[again] += 1
    twice[again + window] -= 1
    return int((np.cumsum(twice) > 0).sum())


def text_counts(text: str) -> list[int]:
    """The values of :data:`COUNTS` for one text; words are separated by ASCII white space."""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    blanks = len(data) - len(data.translate(None, _SPACE))
    symbols = len(data) - len(data.translate(None, _SYMBOLS))
    return [len(words), len(text) - blanks, symbols, len(lines) - len(set(lines)),
            repeated_words(words)]


def host_lines(text: str, host: int) -> dict[int, int]:
    """The words on each distinct line of a text, by the hash of host and normalised line."""
    found: dict[int, int] = {}
    for line in text.lower().encode().split(b"\n"):
        if words := line.split():
            key = xxhash.xxh3_64_intdigest(b" ".join(words), host) - (1 << 63)
            found[key] = found.get(key, 0) + len(words)
    return found


def quality_rules(docs: DataFrame, min_words: int = 10, max_repeat_pct: int = 20,
                  min_line_docs: int = 20, min_left_share: float = 0.3, id_col: str = "doc_id",
                  text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Judge every document; returns its counts, ``base_failed``, ``boilerplate_words`` and ``kept``.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeat_pct`` percent of them in repeated windows.  A line is
    boilerplate if at least ``min_line_docs`` distinct documents of its host
    have it, however many the host has.  A document is depleted with fewer than
    ``min_words`` words left, or less than ``min_left_share``.

    Documents with the same words in the same order are one.  The first document
    with a line, and its copies, keep it when it is judged what is left of them:
    of a page with many near copies one stays.

    A null text is empty, a null host is a host.  Rows that repeat an id are
    judged each on its own.  An empty table gives no rows.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            hosts = batch.column(2).to_pylist()
            lines = [host_lines(t, h & (1 << 64) - 1) for t, h in zip(texts, hosts)]
            pages = [xxhash.xxh3_64_intdigest(b" ".join(t.lower().encode().split())) - (1 << 63) for t in texts]
            counts = np.array([text_counts(t) for t in texts], np.int64).reshape(-1, len(COUNTS))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(pages, pa.int64()), *map(pa.array, counts.T.copy()),
                 pa.array([list(x) for x in lines], pa.list_(pa.int64())),
                 pa.array([list(x.values()) for x in lines], pa.list_(pa.int64()))],
                ["doc_id", "host", "page", *COUNTS, "lines", "line_words"])

    kind = docs.schema[id_col].dataType.simpleString()
    counted = saved(
        docs.select(id_col, text_col, F.xxhash64(host_col)).mapInArrow(
            run, f"doc_id {kind}, host bigint, page bigint, {', '.join(f'{c} bigint' for c in COUNTS)}, "
                 "lines array<bigint>, line_words array<bigint>")
        .withColumn("row", F.monotonically_increasing_id()), "lines")

    common = (counted.select("host", "page", "row", F.explode("lines").alias("line"))
              .groupBy("host", "line", "page").agg(F.min("row").alias("row"))
              .groupBy("host", "line").agg(F.count("*").alias("pages"), F.min_by("page", "row").alias("first"))
              .where(F.col("pages") >= min_line_docs).select("line", "first"))
    words = counted.select("row", "page", F.explode(F.arrays_zip("lines", "line_words")).alias("x"))
    boilerplate = (words.select("row", "page", F.col("x.lines").alias("line"), F.col("x.line_words").alias("n"))
                   .join(common, "line").groupBy("row")
                   .agg(F.sum("n").alias("boilerplate_words"),
                        F.sum(F.when(F.col("page") != F.col("first"), F.col("n")).otherwise(0)).alias("taken")))

    left = F.col("n_words") - F.col("taken")
    base_failed = ((F.col("n_words") < min_words)
                   | (100 * F.col("n_repeat_words") > max_repeat_pct * F.col("n_words")))
    return (counted.select("row", "doc_id", *COUNTS).join(boilerplate, "row", "left")
            .fillna(0, ["boilerplate_words", "taken"])
            .withColumn("base_failed", base_failed)
            .withColumn("kept", ~F.col("base_failed") & (left >= min_words)
                        & (left >= min_left_share * F.col("n_words")))
            .select("doc_id", *COUNTS, "base_failed", "kept", "boilerplate_words"))
