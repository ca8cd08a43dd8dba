"""Readers for raw text inputs: syslog files, headerless numeric CSV files and
a mail store kept as one file per message.

The log and CSV readers read lines with ``spark.read.text`` (split across
tasks like any text source) and key each line by its file.  A line's id comes
from ``monotonically_increasing_id``, which increases with the line's position
within a file, so the failed-login and classifier jobs can run on plain files
as they do on the ``auth_log`` and ``pixel_rows`` tables.  The mail reader
reads each message file whole, as the ``mail_files`` table holds them.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_log_lines(spark: SparkSession, path: str, received_at: datetime | None = None) -> DataFrame:
    """Syslog files as ``host, seq, received_at, line``.

    ``host`` is the name of the file the line came from and ``seq`` a per-line
    id, so every line counts once.  ``received_at`` is the given time, by default when
    the file was last modified.  Only a line feed ends a line.  Reading a missing
    path fails before any work.
    """
    received = F.col("_metadata.file_modification_time") if received_at is None else F.lit(received_at)
    return spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_name").alias("host"),
        F.monotonically_increasing_id().alias("seq"),
        received.cast("timestamp").alias("received_at"),
        F.col("value").alias("line"))


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Headerless CSV files as ``row_no, file, line``, ids increasing within each file."""
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("row_no"),
        F.col("_metadata.file_name").alias("file"),
        F.col("value").alias("line"))


def read_mail_tree(spark: SparkSession, root: str) -> DataFrame:
    """A mail store on disk, one file per message, as ``path, modified_at, raw``.

    ``root`` is the ``maildir`` folder: ``<root>/<mailbox>/<folder>[/...]/<file>``.
    Files are read whole, so a message keeps its line ends, and ``path`` starts
    at ``maildir/``.  Spark's own readers skip empty files and names starting
    with ``_`` or ``.``, which mail folders such as ``_sent_mail`` have.  So
    tasks list the mailboxes, each folder by itself and to any depth, and then
    read the files, through ``pyarrow.fs``.  ``root`` is an absolute path or a
    URI that it knows; every executor must reach it.  Links to folders are
    followed.
    """
    store, base = FileSystem.from_uri(root)
    top = store.get_file_info(FileSelector(base))  # fails if the folder is missing
    mailboxes = [(i.base_name,) for i in top if i.type == FileType.Directory]

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, start = FileSystem.from_uri(root)
        for batch in batches:
            folders = batch.column(0).to_pylist()
            while folders:
                folder = folders.pop()
                found = fs.get_file_info(FileSelector(f"{start}/{folder}"))
                folders += [f"{folder}/{i.base_name}" for i in found if i.type == FileType.Directory]
                files = [i for i in found if i.type == FileType.File]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([f"{folder}/{i.base_name}" for i in files], pa.string()),
                     pa.array([i.mtime for i in files], pa.timestamp("us", "UTC"))], ["file", "modified_at"])

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, start = FileSystem.from_uri(root)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part, contents = batch.slice(at, 256), []
                for file in part.column(0).to_pylist():
                    with fs.open_input_stream(f"{start}/{file}") as stream:
                        contents.append(stream.read())
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(contents, pa.binary())],
                                                 ["file", "modified_at", "raw"])

    files = (spark.createDataFrame(mailboxes, "folder string").repartition("folder")
             .mapInArrow(listed, "file string, modified_at timestamp"))
    return files.repartition("file").mapInArrow(opened, "file string, modified_at timestamp, raw binary").select(
        F.concat(F.lit("maildir/"), "file").alias("path"), "modified_at", F.col("raw").cast("string").alias("raw"))
