"""Packs documents into training sequences next to lexically similar ones.

The documents with each token id are counted over all data.  Documents are then
ordered by a few of their ids, drawn by hashes that favour rare ones: the more
rare ids two documents share, the likelier they draw alike and meet, wherever
they are in the input.  Those that very many draw first are split by the next.
Each task cuts its documents into shards and builds a BM25 inverted index over
the token ids of each shard, with the counts of all data.  The document that opens a sequence is the query;
its best-scoring unused neighbours fill the rest of the window, and what does
not fit any more opens the next one.  Only the last window of a task can stay
short; it is cut into sequences whose lengths are powers of two, so no sequence
needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import saved
from ledgerline.llm.tokens import encoder
from ledgerline.session import ship_package

PIECES = ("doc_id bigint, start bigint, doc_tokens bigint, sequence_id bigint, "
          "offset bigint, ids binary")
_ARROW = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("doc_tokens", pa.int64()),
                    ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary())])


#: By how many drawn ids a document is ordered.
KEY_TERMS = 2


class Corpus(NamedTuple):
    """What BM25 needs to know of all documents."""

    docs: int
    mean_length: float
    frequency: np.ndarray  # the number of documents with each token id

    @classmethod
    def of(cls, docs: list[np.ndarray]) -> Corpus:
        return cls(len(docs), sum(map(len, docs)) / max(len(docs), 1), document_frequency(docs))


def document_frequency(docs: list[np.ndarray]) -> np.ndarray:
    """In how many of the documents each token id is."""
    return np.bincount(np.concatenate([np.unique(d) for d in docs] or [np.empty(0, np.int64)]))


def draws(corpus: Corpus, seed: int = 42) -> np.ndarray:
    """The place of every token id in each of ``KEY_TERMS`` draws: a document draws its lowest.

    Random places are divided by the square of an id's weight in BM25, so two
    documents draw the same id about as often as their weighted ids overlap.
    Ids that no other document or most have are infinitely far back.
    """
    known = corpus.frequency
    shared = (known > 1) & (known < corpus.docs / 2)
    weight = np.log((corpus.docs - known[shared] + 0.5) / (known[shared] + 0.5))
    places = np.full((len(known), KEY_TERMS), np.inf, np.float32)
    places[shared] = np.random.default_rng(seed).exponential(size=places.shape)[shared] / weight[:, None]**2
    return places


def order_key(ids: np.ndarray, places: np.ndarray) -> bytes:
    """The ids that a document draws, likelier those it repeats; related documents sort next to each other."""
    terms, times = np.unique(ids, return_counts=True)
    found = places[terms] * ((1 + 1.2 / times)**2)[:, None]
    lowest = found.argmin(0)
    return terms[lowest[np.isfinite(found.min(0))]].astype(">u4").tobytes()


class InvertedIndex:
    """BM25 postings of one shard of documents, given as arrays of token ids.

    Terms in half of the ``corpus`` or more have no positive weight in BM25, so
    their postings are left out.  By default the shard is the whole corpus.
    """

    def __init__(self, docs: list[np.ndarray], corpus: Corpus | None = None, k1: float = 1.2,
                 b: float = 0.75) -> None:
        corpus = corpus or Corpus.of(docs)
        n = self.size = len(docs)
        lengths = np.array([len(d) for d in docs], np.int64)
        owner = np.repeat(np.arange(n), lengths)
        cells, tf = np.unique(np.concatenate(docs).astype(np.int64) * n + owner,
                              return_counts=True)
        term, doc = np.divmod(cells, n)
        first = np.flatnonzero(np.diff(term, prepend=-1))
        df = np.diff(first, append=len(term))
        known = corpus.frequency[term[first]]
        rare = known < corpus.docs / 2
        idf = np.repeat(np.log((corpus.docs - known + 0.5) / (known + 0.5)), df)
        useful = np.repeat(rare, df)
        self._doc = doc[useful]
        long = 1 - b + b * lengths / max(corpus.mean_length, 1)
        tf = tf[useful]
        self._weight = idf[useful] * tf * (k1 + 1) / (tf + k1 * long[self._doc])
        self._df = df[rare]
        self._first = np.cumsum(self._df) - self._df
        self._term = np.repeat(np.arange(len(self._df)), self._df)
        self._by_doc = np.argsort(self._doc, kind="stable")
        self._bounds = np.searchsorted(self._doc[self._by_doc], np.arange(n + 1))

    def ranked(self, query: int) -> np.ndarray:
        """All documents of the shard, those most similar to ``query`` first; ties in order."""
        terms = self._term[self._by_doc[self._bounds[query]:self._bounds[query + 1]]]
        sizes = self._df[terms]
        skipped = np.cumsum(sizes) - sizes
        postings = np.arange(sizes.sum()) + np.repeat(self._first[terms] - skipped, sizes)
        scores = np.bincount(self._doc[postings], self._weight[postings], self.size)
        return np.argsort(-scores, kind="stable")


def fill_order(docs: list[np.ndarray], window: int, filled: int,
               corpus: Corpus | None = None) -> Iterator[int]:
    """The order in which a shard's documents enter the windows.

    ``filled`` ids of the current window are taken already.  Whichever document
    opens a window is the query for the neighbours that fill the rest of it.
    """
    index = InvertedIndex(docs, corpus)
    unused = np.ones(len(docs), bool)
    neighbours: Iterator[int] = iter(())
    for _ in docs:
        current = next((d for d in neighbours if unused[d]), None)
        if current is None:
            current = int(np.argmax(unused))
        unused[current] = False
        yield current
        opens = filled == 0 or filled + len(docs[current]) >= window
        filled = (filled + len(docs[current])) % window
        if opens:
            neighbours = iter(index.ranked(current).tolist() if filled else ())


def power_of_two_parts(length: int) -> list[int]:
    """The powers of two that add up to ``length``, largest first."""
    return [1 << bit for bit in range(length.bit_length() - 1, -1, -1) if length >> bit & 1]


def pack(docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1,
         shard_docs: int = 512, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack every document into sequences of at most ``window`` ids.

    ``tokenizer`` is the JSON text of a tokenizer file.  Returns one row per
    piece: its document, where it starts there, the document's number of ids
    (with the closing ``end_id``), its sequence, where it starts in that, and
    its ids as little-endian unsigned 32-bit integers.  Every id is in exactly
    one piece, and pieces fill their sequence without gaps.

    A null text is an empty one, and an empty document still has its end id.
    Rows that repeat an id are packed each on their own.  An empty table gives
    no rows.  Other columns are ignored.  A task holds one shard of
    ``shard_docs`` documents at a time.
    """
    if window & (window - 1):
        raise ValueError("window must be a power of two")
    ship_package(docs.sparkSession)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, compress = encoder(tokenizer), zstandard.ZstdCompressor(level=1).compress
        end = np.array([end_id], np.uint32)
        for batch in batches:
            ids = [np.concatenate((encode(t), end)) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array(map(len, ids), pa.int64()),
                 pa.array([compress(i.tobytes()) for i in ids], pa.binary())], ["doc_id", "n", "ids"])

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            part = document_frequency(_unpacked(batch.column(0)))
            total, part = (total, part) if len(total) >= len(part) else (part, total)
            total[:len(part)] += part
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["term", "docs"])

    stored = (saved(docs.select(id_col, text_col).mapInArrow(encoded, "doc_id bigint, n bigint, ids binary"), "ids")
              .withColumn("row", F.monotonically_increasing_id()))
    size = stored.agg(F.count("*").alias("docs"), F.avg("n").alias("mean")).first()
    counts = (stored.select("ids").mapInArrow(frequencies, "term bigint, docs bigint")
              .groupBy("term").agg(F.sum("docs").alias("docs")).collect())
    frequency = np.zeros(max((r.term for r in counts), default=0) + 1, np.int64)
    for r in counts:
        frequency[r.term] = r.docs
    corpus = Corpus(size.docs, size.mean or 0.0, frequency)
    places = draws(corpus)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [order_key(i, places) for i in _unpacked(batch.column(2))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.binary())],
                                             ["doc_id", "row", "ids", "key"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence, filled = TaskContext.get().partitionId() << 33, 0
        open_pieces: list[tuple] = []

        def cut(doc_id: int, start: int, ids: np.ndarray, total: int, room: int):
            """The piece that fits, and what is left of the ids."""
            piece = (doc_id, start, total, sequence, filled, ids[:room])
            return piece, start + len(piece[-1]), ids[room:]

        for batch in batches:
            keys, ids = batch.column(0).to_pylist(), batch.column(1)
            for at in range(0, len(keys), shard_docs):
                shard = _unpacked(ids.slice(at, shard_docs))
                done: list[tuple] = []
                for d in fill_order(shard, window, filled, corpus):
                    start, rest = 0, shard[d]
                    while len(rest):
                        piece, start, rest = cut(keys[at + d], start, rest, len(shard[d]),
                                                 window - filled)
                        open_pieces.append(piece)
                        filled += len(piece[-1])
                        if filled == window:
                            done += open_pieces
                            open_pieces, filled, sequence = [], 0, sequence + 1
                yield _rows(done)
        done, sizes, filled = [], power_of_two_parts(sum(len(p[-1]) for p in open_pieces)), 0
        for doc_id, start, total, _, _, rest in open_pieces:
            while len(rest):
                piece, start, rest = cut(doc_id, start, rest, total, sizes[0] - filled)
                done.append(piece)
                filled += len(piece[-1])
                if filled == sizes[0]:
                    sizes, filled, sequence = sizes[1:], 0, sequence + 1
        yield _rows(done)

    # Documents with equal keys, such as copies, can be split between tasks by their row.
    return (stored.select("doc_id", "row", "ids")
            .mapInArrow(keyed, "doc_id bigint, row bigint, ids binary, key binary")
            .repartitionByRange("key", "row").sortWithinPartitions("key", "row")
            .select("doc_id", "ids").mapInArrow(run, PIECES))


def _unpacked(ids: pa.Array) -> list[np.ndarray]:
    decompress = zstandard.ZstdDecompressor().decompress
    return [np.frombuffer(decompress(i), np.uint32) for i in ids.to_pylist()]


def _rows(pieces: list[tuple]) -> pa.RecordBatch:
    *numbers, ids = zip(*pieces) if pieces else [()] * 6
    return pa.RecordBatch.from_arrays(
        [pa.array(c, pa.int64()) for c in numbers] + [pa.array([i.tobytes() for i in ids], pa.binary())],
        schema=_ARROW)
