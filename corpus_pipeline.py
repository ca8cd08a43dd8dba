"""From raw documents to packed training sequences, in five stages.

Every stage takes ``(spark, docs, tables_dir)``; all but the last return the
columns of the documents table.  :func:`run` writes each stage's result under
the session's shared folder and gives it to the next.

Within a stage documents are told apart by their row, so null and repeated ids
are documents like others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import lines, mixing, packing, repeats, simhash
from ledgerline.llm.components import saved
from ledgerline.llm.tokens import tokenizer_definition
from ledgerline.session import table_path


def _with_row(docs: DataFrame) -> tuple[DataFrame, str]:
    """Number the rows in a new column; a written table is always read in the same order."""
    name, taken = "row", {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return docs.withColumn(name, F.monotonically_increasing_id()), name


def _without(rows: DataFrame, row: str, left_out: DataFrame) -> DataFrame:
    """The rows whose number is no ``doc_id`` of ``left_out``, without their numbers."""
    return rows.join(left_out.select(F.col("doc_id").alias(row)), row, "left_anti").drop(row)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that fail the quality rules or are little but boilerplate lines."""
    rows, row = _with_row(docs)
    return _without(rows, row, lines.quality_rules(rows, id_col=row).where("NOT kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group with nearly the same SimHash."""
    rows, row = _with_row(docs)
    found = simhash.near_duplicates(rows, shingle=4, max_bits=4, id_col=row)
    return _without(rows, row, found.where("doc_id != component_id"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 50 bytes or more that an earlier document has too.

    A document of which nothing is left stays with an empty text.  Bytes left
    over from a character that a passage cuts in two go as well.
    """
    rows, row = _with_row(docs)
    found = repeats.remove_repeats(rows, length=50, id_col=row, along=[c for c in docs.columns if c != "text"])
    valid = F.translate(F.make_valid_utf8(F.col("kept").cast("string")), "\ufffd", "")
    text = F.when(F.size("starts") > 0, valid).otherwise(F.col("kept").cast("string"))
    columns = {"text": text, "n_chars": F.length(text).cast("bigint")}
    return found.select(*[(columns[c] if c in columns else F.col("others")[c]).alias(c) for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Draw the sources to their target shares.

    A document appears once for each pass over its source that takes words of
    it, with those words.  Documents without words are left out.
    """
    rows, row = _with_row(docs)
    _, spans = mixing.mix(rows, id_col=row)
    mixed = mixing.mixed_texts(rows, spans, row).drop(row)
    return mixed.withColumn("n_chars", F.length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 ids, next to similar ones."""
    return packing.pack(docs, tokenizer_definition(name="byte_bpe_50k.json"), window=2048)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``tables_dir``; returns the packed pieces."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for _, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, tables_dir), "stage")
    return STAGES[-1][1](spark, docs, tables_dir)
