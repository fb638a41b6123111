"""Spark session settings and the shared working folder of a run.

Every job in this package is a DataFrame plan; the settings here only make
the optimizer's runtime choices safe at scale: adaptive execution re-plans
joins and partition counts from measured shuffle sizes, splits skewed join
partitions, and injects runtime bloom filters so that large price scans are
cut down to the tickers a request actually needs.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings applied by build_session; callers may override any of them.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.driver.memory": "8g",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "tickerforge",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    shared_dir(spark)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is the folder the cluster names in ``spark.checkpoint.dir``. Only when
    that is unset (a local session) is a fresh private folder created.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="tickerforge-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def run_path(spark: SparkSession, name: str) -> str:
    """A new, unique location under the shared folder for one output."""
    return f"{shared_dir(spark)}/tickerforge/{name}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` as a table at ``path`` and return the table read back.

    Reading the written table back cuts the lineage, so a lost executor
    re-reads the table instead of recomputing the whole upstream plan.
    """
    df.write.mode("overwrite").format(fmt).save(path)
    return df.sparkSession.read.format(fmt).load(path)


_ARTIFACTS: dict[tuple[str, str, str], str] = {}


def folder_state(spark: SparkSession, folder: str) -> int:
    """A hash of the names, sizes and times of all files below ``folder``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(path, True)
    found = []
    while files.hasNext():
        file = files.next()
        found.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return hash(tuple(sorted(found)))


def session_artifact(spark: SparkSession, name: str, source: str, build) -> str:
    """Build a named output once per application and state of an input folder.

    ``build(path)`` writes the output (a table, a model bundle) at ``path``
    under the shared folder; later callers in the same application get the
    stored location back instead of recomputing it, until a file of the
    folder is added, changed or removed.
    """
    key = (spark.sparkContext.applicationId, name, source, folder_state(spark, source))
    path = _ARTIFACTS.get(key)
    if path is None:
        path = run_path(spark, name)
        build(path)
        _ARTIFACTS[key] = path
    return path


def session_table(spark: SparkSession, name: str, source: str, build) -> DataFrame:
    """Write the DataFrame ``build()`` returns once per application and input
    folder, and return the stored table."""
    path = session_artifact(
        spark, name, source, lambda p: build().write.mode("overwrite").parquet(p))
    return spark.read.parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of the cluster.

    Tasks that run Python (pandas UDFs, ``mapInPandas``) unpickle functions
    of this package; the package is zipped once per application and added
    with ``addPyFile`` unless the workers can already import it.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="tickerforge-pkg-")
    archive = os.path.join(folder, "tickerforge.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for base, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
