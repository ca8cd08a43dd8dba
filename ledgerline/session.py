"""Session-level helpers: recommended settings, the shared checkpoint folder and
fresh output folders.

Jobs that cut lineage or write intermediate tables put them under the folder the
cluster names in ``spark.checkpoint.dir``.  On a cluster that setting must point
at shared storage; only a local-mode session without it gets a temporary folder
on this machine.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

#: Settings a session running these jobs should carry.  AQE re-plans joins and
#: coalesces small shuffle partitions at run time, and splits skewed join
#: partitions; UTC keeps timestamps independent of the machine.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "ledgerline", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir``.  When it is unset and the session runs in
    local mode, a temporary folder is created and registered; on a cluster an
    unset value is an error, because a machine-local folder would not survive
    the loss of an executor.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="ledgerline-ckpt-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the checkpoint folder for one run."""
    return f"{checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written under the checkpoint folder and read back: made once, with no lineage behind it."""
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def dealt(df: DataFrame, label: str, key: str) -> DataFrame:
    """Like :func:`written`, in buckets by ``key``: joins by it read these rows where they are.

    A join of large rows with small ones then moves the small ones only.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    name = f"dealt_{uuid.uuid4().hex}"
    (df.write.format("parquet").option("path", path)
     .bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), key).saveAsTable(name))
    rows = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # only the name: the files are outside the warehouse and stay
    return rows


def require_absent(spark: SparkSession, paths: Iterable[str]) -> None:
    """Fail if one of ``paths`` exists, so that a job with several outputs writes all or none."""
    sc = spark.sparkContext
    for path in paths:
        target = sc._jvm.org.apache.hadoop.fs.Path(path)
        if target.getFileSystem(sc._jsc.hadoopConfiguration()).exists(target):
            raise FileExistsError(f"{path} exists; pass overwrite=True to replace it")


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of one Parquet file or folder per table."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per application.

    Pandas UDFs defined here refer to module-level helpers, which the workers
    import by name.  On a cluster the package must be installed on every node
    or passed with ``--py-files``.  A local session, whose Python workers may
    start outside the package's folder, gets it zipped and added with
    ``addPyFile``.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if (app in _SHIPPED or not _is_local(spark)
            or "ledgerline" in spark.conf.get("spark.submit.pyFiles", "")):
        return
    root = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="ledgerline-pyfiles-"), "ledgerline.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, names in os.walk(root):
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
