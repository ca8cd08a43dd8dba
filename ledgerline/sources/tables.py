"""Readers for the input tables, with declared schemas.

Each reader selects only the columns its jobs use, so Parquet column pruning
reaches the scan, and fails before any work when the input is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.session import table_path


def _read(spark: SparkSession, tables_dir: str, name: str, columns: list[str]) -> DataFrame:
    path = table_path(tables_dir, name)
    # spark.read.parquet raises PATH_NOT_FOUND at analysis time, before any job.
    return spark.read.parquet(path).select(*columns)


def read_auth_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Syslog lines: ``host, seq, received_at, line``."""
    return _read(spark, tables_dir, "auth_log", ["host", "seq", "received_at", "line"])


def read_mail_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per message file: ``path, modified_at, raw``."""
    return _read(spark, tables_dir, "mail_files", ["path", "modified_at", "raw"])


def read_pixel_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of headerless numeric CSV files: ``row_no, file, line``."""
    return _read(spark, tables_dir, "pixel_rows", ["row_no", "file", "line"])


def read_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stop list, one distinct word per row."""
    return _read(spark, tables_dir, "stop_words", ["word"]).distinct()


#: Stop lists are compiled into a hash-set expression on every executor, so
#: their size is checked before they are collected.
MAX_STOP_WORDS = 100_000


def load_stop_words(spark: SparkSession, tables_dir: str,
                    max_words: int = MAX_STOP_WORDS) -> list[str]:
    """The distinct stop words as a list, refusing lists beyond ``max_words``."""
    words = read_stop_words(spark, tables_dir).where("word IS NOT NULL")
    head = [r.word for r in words.limit(max_words + 1).collect()]
    if len(head) > max_words:
        raise ValueError(f"stop list exceeds {max_words} words")
    return sorted(head)
