"""Sources and exactly-once sinks for the streaming jobs.

Running aggregates use ``outputMode('update')``: each micro-batch emits only
the keys whose counts changed.  :func:`start_versioned_upserts` writes those
rows to ``<sink>/batch=<id>`` with overwrite, so a batch replayed after a
failure rewrites its own folder instead of adding to it; the current value of
a key is its row from the latest batch.  Every so many batches the current
values are written as a snapshot beside the sink, so that a read opens one
snapshot and the batches after it.  A snapshot counts once it is complete, and
no batch is ever removed: a stop while one is written loses nothing.  Together with the query's checkpoint
(offsets, commits and state), a restart neither loses nor recounts input.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.session import table_path


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` of a table folder as a stream of its Parquet files.

    A table stored as a folder streams every file that lands in it; a table
    stored as a single file streams from the enclosing folder, filtered to it.
    """
    path = table_path(tables_dir, name)
    batch = spark.read.parquet(path)
    reader = spark.readStream.schema(batch.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = batch.inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + path.rstrip("/").split("/")[-1]):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
    return reader.parquet(path)


def stream_folder(spark: SparkSession, folder: str, schema,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files arriving in ``folder``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


#: Batches between two snapshots of a versioned table.
SNAPSHOT_EVERY = 100


def _batch_writer(sink: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")
    return write


def _complete(spark: SparkSession, folder: str, name: str) -> list[int]:
    """The numbers of the ``<name>=<number>`` folders that were written to the end."""
    sc = spark.sparkContext
    marks = sc._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}=*/_SUCCESS")
    found = marks.getFileSystem(sc._jsc.hadoopConfiguration()).globStatus(marks)
    return sorted(int(mark.getPath().getParent().getName().split("=")[1]) for mark in found or [])


def write_snapshot(spark: SparkSession, sink: str, keys: Sequence[str], batch_id: int) -> None:
    """Keep the current value of every key as of ``batch_id`` beside ``sink``, unless that is done."""
    if batch_id not in _complete(spark, _snapshots(sink), "upto"):
        current = _latest(_versions(spark, sink, batch_id), keys)
        current.write.mode("overwrite").parquet(f"{_snapshots(sink)}/upto={batch_id}")


def _snapshots(sink: str) -> str:
    return f"{sink}-snapshots"


def start_versioned_upserts(updates: DataFrame, sink: str, checkpoint: str, keys: Sequence[str],
                            available_now: bool = True, snapshot_every: int = SNAPSHOT_EVERY) -> StreamingQuery:
    """Run an update-mode aggregation by ``keys`` into a versioned, replay-safe table."""
    write_batch = _batch_writer(sink)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id)
        if batch_id % snapshot_every == snapshot_every - 1:
            write_snapshot(batch.sparkSession, sink, keys, batch_id)

    writer = (updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(write))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_batches(rows: DataFrame, sink: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Run an append stream into ``<sink>/batch=<id>`` folders, replay-safe."""
    writer = (rows.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
              .foreachBatch(_batch_writer(sink)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_batches(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    """All rows written by :func:`start_batches` (empty before the first batch)."""
    try:
        return spark.read.parquet(sink).drop("batch")
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _versions(spark: SparkSession, sink: str, last: int | None = None) -> DataFrame | None:
    """The rows of the latest snapshot and of the batches after it, up to batch ``last``."""
    wanted = lambda numbers: [n for n in numbers if last is None or n <= last]
    snapshot = max(wanted(_complete(spark, _snapshots(sink), "upto")), default=-1)
    newer = [n for n in wanted(_complete(spark, sink, "batch")) if n > snapshot]
    parts = [spark.read.option("basePath", sink).parquet(*[f"{sink}/batch={n}" for n in newer])] if newer else []
    if snapshot >= 0:
        kept = spark.read.parquet(f"{_snapshots(sink)}/upto={snapshot}")
        parts.append(kept.withColumn("batch", F.lit(snapshot)))
    return parts[0].unionByName(parts[-1]) if len(parts) > 1 else parts[0] if parts else None


def _latest(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    values = [c for c in versions.columns if c not in [*keys, "batch"]]
    latest = F.max_by(F.struct(*values), F.col("batch")).alias("v")
    return versions.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"v.{v}").alias(v) for v in values])


def read_latest(spark: SparkSession, sink: str, keys: Sequence[str], values: Sequence[str],
                schema: str) -> DataFrame:
    """Current value of each key: its row from the latest batch that updated it."""
    versions = _versions(spark, sink)
    if versions is None:
        return spark.createDataFrame([], schema)
    return _latest(versions, keys).select(*keys, *values)


def run_to_end(*queries: StreamingQuery) -> None:
    """Wait for available-now queries to finish, raising their failure if any."""
    for query in queries:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
