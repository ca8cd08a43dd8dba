"""Token-id files: every document compressed on its own against a shared dictionary.

A data set is a folder with two Parquet tables, so any store that Spark reads
will do:

``dictionary``
    one row: the zstandard dictionary and its SHA-256.
``blocks``
    one row per block of consecutive documents: the dictionary's hash, the
    document ids, their numbers of ids, the end of each document's frame in the
    payload, and the payload.  A reader that wants one short document skips to
    its frame and decompresses a few hundred bytes.

Ids are stored as little-endian unsigned 16-bit integers where the block's ids
fit, else 32-bit.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.components import lowest_hashes
from ledgerline.llm.tokens import encoder
from ledgerline.session import ship_package

_BLOCKS = pa.schema([
    ("shard", pa.int32()), ("shard_start", pa.int64()), ("n_tokens", pa.int64()),
    ("first_doc", pa.int64()), ("last_doc", pa.int64()), ("dictionary_sha256", pa.string()),
    ("id_bytes", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
    ("lengths", pa.list_(pa.int64())), ("frame_ends", pa.list_(pa.int64())),
    ("payload", pa.binary())])
_BLOCK_COLUMNS = ("shard int, shard_start bigint, n_tokens bigint, first_doc bigint, "
                  "last_doc bigint, dictionary_sha256 string, id_bytes int, doc_ids array<bigint>, "
                  "lengths array<bigint>, frame_ends array<bigint>, payload binary")
_DOCS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()),
                   ("ids", pa.binary())])


def train_dictionary(docs: DataFrame, tokenizer: str, sample_docs: int = 2000,
                     size: int = 64 * 1024) -> bytes:
    """A zstandard dictionary trained on the serialized ids of ``sample_docs`` documents.

    The sample only tunes the compression.  It is the documents with the lowest
    hash of their id, so it repeats.  Too small a sample gives an empty
    dictionary, with which frames are still valid.
    """
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        texts = [t for b in batches for t in b.column(0).to_pylist()]
        samples = [encode(t).astype(np.uint16).tobytes() for t in texts]
        try:
            trained = zstandard.train_dictionary(size, samples, threads=0).as_bytes()
        except (zstandard.ZstdError, ValueError):
            trained = b""
        yield pa.RecordBatch.from_pydict({"dictionary": pa.array([trained], pa.binary())})

    texts = docs.select("doc_id", "text").where(F.length("text").between(1, 20_000))
    sample = lowest_hashes(texts, "doc_id", sample_docs, of=docs.count()).select("text").coalesce(1)
    rows = sample.mapInArrow(train, "dictionary binary").collect()
    return bytes(rows[0].dictionary) if rows else b""


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = 1,
                      block_bytes: int = 4 << 20, level: int = 3) -> None:
    """Write the ids of every text (null: empty), each followed by ``end_id``, under ``path``.

    ``docs`` has the columns ``doc_id`` and ``text``; others are ignored.
    Documents are stored in ascending ``doc_id`` order, a null id first; rows
    that repeat an id are stored next to each other.  An empty table gives a
    data set without blocks.  ``path`` must not exist.
    """
    spark = docs.sparkSession
    ship_package(spark)
    trained = train_dictionary(docs, tokenizer)
    digest = hashlib.sha256(trained).hexdigest()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        compress = _compressor(trained, level)
        shard, shard_start, held = TaskContext.get().partitionId(), 0, 0
        keys: list = []
        lengths: list[int] = []
        ids: list[np.ndarray] = []

        def block() -> pa.RecordBatch:
            kind = np.dtype("<u2" if max(int(i.max()) for i in ids) < 1 << 16 else "<u4")
            frames = [compress(i.astype(kind).tobytes()) for i in ids]
            row = [shard, shard_start, held, keys[0], keys[-1], digest, kind.itemsize,
                   keys, lengths, np.cumsum([len(f) for f in frames]), b"".join(frames)]
            return pa.RecordBatch.from_arrays(
                [pa.array([v], f.type) for v, f in zip(row, _BLOCKS)], schema=_BLOCKS)

        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(np.append(encode(text.as_py()), np.uint32(end_id)))
                keys.append(key)
                lengths.append(len(ids[-1]))
                held += lengths[-1]
                if 2 * lengths[-1] + 2 * held > block_bytes:
                    yield block()
                    shard_start += held
                    keys, lengths, ids, held = [], [], [], 0
        if ids:
            yield block()

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(blocks, _BLOCK_COLUMNS).write.parquet(f"{path}/blocks"))
    spark.createDataFrame([(digest, bytearray(trained))], "sha256 string, dictionary binary") \
        .coalesce(1).write.parquet(f"{path}/dictionary")


def _compressor(trained: bytes, level: int):
    shared = zstandard.ZstdCompressionDict(trained) if trained else None
    return zstandard.ZstdCompressor(level=level, dict_data=shared).compress


def read_token_files(spark: SparkSession, path: str, first_doc: int | None = None,
                     last_doc: int | None = None) -> DataFrame:
    """Every document under ``path``, or those with an id between two bounds.

    Returns ``doc_id``, ``start`` (the ids of all documents before it),
    ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers).  With
    bounds, only blocks and frames that can hold such documents are read.
    """
    ship_package(spark)
    stored = spark.read.parquet(f"{path}/dictionary").first()
    digest, trained = stored.sha256, bytes(stored.dictionary)
    blocks = spark.read.parquet(f"{path}/blocks")
    # One row per shard that was written: as many as the writing job had tasks.
    shards = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    if first_doc is not None:
        blocks = blocks.where(F.col("last_doc") >= first_doc)
    if last_doc is not None:
        blocks = blocks.where(F.col("first_doc") <= last_doc)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(trained) if trained else None
        decompress = zstandard.ZstdDecompressor(dict_data=shared).decompress
        for row in (r for b in batches for i in range(b.num_rows) for r in b.slice(i, 1).to_pylist()):
            if row["dictionary_sha256"] != digest:
                raise ValueError("block was written with another dictionary")
            kind = f"<u{row['id_bytes']}"
            lengths, ends = np.array(row["lengths"]), row["frame_ends"]
            starts = row["start"] + np.cumsum(lengths) - lengths
            wanted = [i for i, d in enumerate(row["doc_ids"])
                      if (first_doc is None or d is not None and d >= first_doc)
                      and (last_doc is None or d is not None and d <= last_doc)]
            ids = [np.frombuffer(decompress(row["payload"][ends[i - 1] if i else 0:ends[i]]), kind)
                   .astype("<u4").tobytes() for i in wanted]
            yield pa.RecordBatch.from_arrays([
                pa.array([row["doc_ids"][i] for i in wanted], pa.int64()), pa.array(starts[wanted]),
                pa.array(lengths[wanted]), pa.array(ids, pa.binary())], schema=_DOCS)

    return (blocks.join(F.broadcast(shards), "shard")
            .select((F.col("before") + F.col("shard_start")).alias("start"), "dictionary_sha256",
                    "id_bytes", "doc_ids", "lengths", "frame_ends", "payload")
            .mapInArrow(documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary"))
