"""Text-file sources and sinks keyed by a folder per group.

Writers use ``partitionBy(key)``, so each group's files sit in a folder named
after the group (``<key>=<value>``), and readers recover the key from that
folder.  Writers refuse to replace existing output unless asked to, so a rerun
can never double a file by appending to it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions import numeric
from ledgerline.session import fresh_dir, require_absent, written

#: Lines that one task sorts on average, where a group may have any number of them.
TASK_LINES = 1_000_000


def _mode(overwrite: bool) -> str:
    return "overwrite" if overwrite else "errorifexists"


def write_texts(texts: DataFrame, out_dir: str, key: str = "mailbox", text: str = "text",
                overwrite: bool = False) -> None:
    """Write one file per group holding its text (the writer appends one ``\\n``)."""
    texts.select(key, text).write.mode(_mode(overwrite)).partitionBy(key).text(out_dir)


def write_joined_texts(texts: DataFrame, out_dir: str, key: str = "mailbox", order: str = "message_id",
                       text: str = "text", separator: str = " ", overwrite: bool = False) -> None:
    """Write one file per group holding its texts in ``order``, each followed by ``separator``.

    Rows are sorted and streamed into the files, so no group's text is ever one
    value.  Empty texts are left out; a group with no other still gets a file.
    """
    empty = F.col(text) == ""
    place = F.row_number().over(Window.partitionBy(key).orderBy(empty, order))
    # The key as a column without nulls: else the writer sorts once more, by key alone.
    (texts.select(F.coalesce(key, F.lit("")).alias(key), order, text).withColumn("place", place)
     .where(~empty | (F.col("place") == 1)).select(key, text)
     .write.mode(_mode(overwrite)).partitionBy(key).option("lineSep", separator).text(out_dir))


def read_texts(spark: SparkSession, in_dir: str, key: str = "mailbox",
               text: str = "text", separator: str = "\n") -> DataFrame:
    """Read each file whole as ``key, text``, removing the last separator the writer added.

    Files are never split into lines, so a text containing newlines comes back
    unchanged.
    """
    raw = spark.read.schema(f"value string, {key} string").text(in_dir, wholetext=True)
    value = F.col("value")
    unterminated = F.when(value.endswith(separator), F.left(value, F.char_length(value) - len(separator)))
    return raw.select(key, unterminated.otherwise(value).alias(text))


def write_ordered_lines(rows: DataFrame, out_dir: str, key: str, order: str, line: str = "line",
                        overwrite: bool = False) -> None:
    """Write one text file per group, one line per row in ``order``.

    Rows are hash-partitioned by group, so each group lands in one task and
    one file; use this for groups of bounded size.
    """
    (rows.select(key, order, line).repartition(key).sortWithinPartitions(key, order)
     .drop(order).write.mode(_mode(overwrite)).partitionBy(key).text(out_dir))


def write_named_files(rows: DataFrame, out_dir: str, key: str, order: str, line: str = "line",
                      task_lines: int = TASK_LINES) -> None:
    """Write one text file per group, named after it, one line per row in ``order``.

    Groups may be of any size: tasks sort stretches of about ``task_lines`` lines,
    and a group's stretches are then copied into its file one after the other, a
    few megabytes at a time, through ``pyarrow.fs``.  ``out_dir`` must not exist.
    """
    spark = rows.sparkSession
    require_absent(spark, [out_dir])
    rows = written(rows.select(key, order, line), "lines")
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows.count() // task_lines))
    stretches = fresh_dir(spark, "stretches")
    # The key as a column without nulls: else the writer sorts once more, by key alone.
    (rows.withColumn(key, F.coalesce(key, F.lit(""))).repartitionByRange(tasks, key, order)
     .sortWithinPartitions(key, order).drop(order).write.partitionBy(key).text(stretches))
    store, base = FileSystem.from_uri(stretches)
    groups = [(i.base_name,) for i in store.get_file_info(FileSelector(base)) if i.type == FileType.Directory]
    target, folder = FileSystem.from_uri(out_dir)
    target.create_dir(folder)

    def copied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (source, start), (sink, end) = FileSystem.from_uri(stretches), FileSystem.from_uri(out_dir)
        for batch in batches:
            for group in batch.column(0).to_pylist():
                # Spark numbers files by task, and tasks are in order.
                parts = sorted(i.path for i in source.get_file_info(FileSelector(f"{start}/{group}"))
                               if i.base_name.startswith("part-"))
                with sink.open_output_stream(f"{end}/{group.removeprefix(f'{key}=')}") as out:
                    for part in parts:
                        with source.open_input_stream(part) as lines:
                            while data := lines.read(1 << 22):
                                out.write(data)
            yield batch

    if groups:
        spark.createDataFrame(groups, "name string").repartition(len(groups)).mapInArrow(copied, "name string").count()


def read_numeric_files(spark: SparkSession, in_dir: str, key: str = "mailbox") -> tuple[DataFrame, DataFrame]:
    """Read headerless numeric CSV files, one data set per file.

    Returns ``(vectors, rejects)``: vectors are ``key, row_id, features`` with
    ``row_id`` the 0-based line index in its file; rejects are ``key, file,
    row_id, line`` for lines with a non-numeric or empty field.  Each file is
    read whole, so line order within it is exact.
    """
    raw = spark.read.schema(f"value string, {key} string").text(in_dir, wholetext=True)
    pieces = F.split(F.col("value"), "\n", -1)
    file_lines = F.when(F.element_at(pieces, -1) == "", F.slice(pieces, 1, F.size(pieces) - 1)
                        ).otherwise(pieces)
    lines = raw.select(key, F.col("_metadata.file_path").alias("file"),
                       F.posexplode(file_lines).alias("row_id", "line"))
    fields = numeric.csv_fields(numeric.strip_ascii_whitespace(F.col("line")))
    checked = lines.withColumn("ok", numeric.all_decimal(fields)).withColumn("fields", fields)
    vectors = checked.where("ok").select(key, F.col("row_id").cast("bigint"),
                                         numeric.as_doubles(F.col("fields")).alias("features"))
    rejects = checked.where(~F.col("ok")).select(key, "file", F.col("row_id").cast("bigint"), "line")
    return vectors, rejects
