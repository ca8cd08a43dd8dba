"""SimHash near-duplicates found through the anchor points of a covering code.

Two fingerprints that differ in at most four bits differ in at most two bits of
one half.  The anchors of a half are the code words of the (31, 26) Hamming code
with either last bit: no 32-bit half is further than one bit from an anchor.
Halves two bits apart have one between them that is at most one bit from both,
so both are within two bits of that one's anchor: each half goes to every anchor
within the covering radius plus half its threshold, 16.5 on average out of 2^27,
and fingerprints are compared where they meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import in_blocks, saved, spanning_links, whole_groups
from ledgerline.operators.graph import connected_components
from ledgerline.session import ship_package

#: About half as many fingerprints as are compared in one piece of work.
BLOCK = 1024


def fingerprint(text: bytes, shingle: int = 4) -> int:
    """The 64-bit SimHash of a text's word shingles.

    Words are separated by ASCII white space and A to Z are lower-cased.  A bit
    is set if it is set in the XXH64 (seed 42) of over half the shingles.  A
    text with fewer words has one shingle, one without words the value zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(len(words) - shingle, 0) + 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[i:j], 42) for i, j in
                       zip(starts[:last].tolist(), ends[-last:].tolist())], "<u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, last, 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return sum(1 << bit for bit in np.flatnonzero(2 * counts > last).tolist())


def fingerprints(docs: DataFrame, shingle: int = 4, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``doc_id, fingerprint`` (as a signed 64-bit number) of every row; a null text is empty."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            values = np.array([fingerprint(t.as_py() or b"", shingle) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"doc_id {kind}, fingerprint bigint")


def _flips() -> list[list[int]]:
    """For each syndrome, what turns a half into the anchors within two bits of it."""
    bit, last = [1 << (i - 1) for i in range(1, 32)], 1 << 31
    return [[0, last]] + [[bit[s - 1], bit[s - 1] | last]
                          + [bit[i - 1] | bit[(i ^ s) - 1] for i in range(1, 32) if i < i ^ s]
                          for s in range(1, 32)]


def _anchors(half: F.Column) -> F.Column:
    """The anchors within two bits of a 32-bit half: the code words, with either last bit."""
    syndrome = F.lit(0)
    for k in range(5):
        mask = sum(1 << (i - 1) for i in range(1, 32) if i >> k & 1)
        odd = F.bit_count(half.bitwiseAND(F.lit(mask))).bitwiseAND(F.lit(1))
        syndrome = syndrome + odd * (1 << k)
    flips = F.array(*[F.array(*[F.lit(f).cast("bigint") for f in row]) for row in _flips()])
    return F.transform(F.element_at(flips, syndrome + 1), lambda flip: half.bitwiseXOR(flip))


def near_links(values: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``a, b`` that connect what is linked through at most ``max_bits`` (0 to 4) bits.

    ``values`` has distinct numbers in ``fingerprint``.  Not every close pair is
    returned: a comparison gives just enough links to connect its members.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("the anchors cover distances of 0 to 4 bits")
    ship_package(values.sparkSession)
    value = F.col("fingerprint")
    low, high = value.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(value, 32)
    placed = values.select("fingerprint", F.explode(F.concat(
        _anchors(low), F.transform(_anchors(high), lambda a: a + (1 << 32)))).alias("anchor"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in whole_groups(batches, "anchor"):
            found = group["fingerprint"].to_numpy()
            near = np.bitwise_count((found[:, None] ^ found).view(np.uint64)) <= max_bits
            if near.sum() > len(found):
                yield pd.DataFrame(found[np.array(spanning_links(near))], columns=["a", "b"])

    return (in_blocks(placed, "anchor", "fingerprint", BLOCK)
            .select("fingerprint", "anchor", "i", "j")
            .mapInPandas(compare, "a bigint, b bigint").distinct())


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document.

    ``component_id`` is the smallest id reachable over links of at most
    ``max_bits`` differing bits, a document's own id if it has no link.  Empty
    and null texts have the fingerprint zero and link like others.  Equal
    fingerprints are one node, so exact copies add no work.  Rows with a null id
    take part under the smallest id of their component, null if there is none;
    rows that repeat an id are returned as often as they are given.
    """
    marked = saved(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    values = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    linked = connected_components(near_links(values.select("fingerprint"), max_bits))
    groups = (values.join(linked.hint("merge"), values.fingerprint == linked.node, "left")
              .select("fingerprint", "first",
                      F.coalesce("component_id", "fingerprint").alias("component")))
    smallest = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    named = groups.join(smallest.hint("merge"), "component").select("fingerprint", "component_id")
    return marked.join(named.hint("merge"), "fingerprint").select("doc_id", "fingerprint", "component_id")
