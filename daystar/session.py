"""Session settings and shared-storage helpers.

Jobs write intermediate and final tables under a shared folder.  On a cluster
that folder is the one named by ``spark.checkpoint.dir``; the helpers here read
it from the session and only invent a folder when running in local mode.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Session settings every job relies on: adaptive execution (coalescing and
# skew splitting), UTC session time, no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def build_session(master: str | None = None, app_name: str = "daystar",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for job output: ``spark.checkpoint.dir``.

    The setting is read from the session.  Only a local-mode session without
    the setting gets a fresh folder of its own (as in tests); a cluster
    session without it is refused, because a machine-local folder would not
    be visible to every executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir() or root
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running daystar jobs")
        root = tempfile.mkdtemp(prefix="daystar-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/daystar/{label}/{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the cluster's file system."""
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty when missing)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


def newest_text(spark: SparkSession, folder: str) -> tuple[int, str | None]:
    """Number and content of the last file in ``folder``, whose files are named by numbers; 0 and None without any."""
    fs, jpath = _fs(spark, folder)
    names = [s.getPath().getName() for s in fs.listStatus(jpath)] if fs.exists(jpath) else []
    newest = max((n for n in names if n.isdigit()), default=None)
    if newest is None:
        return 0, None
    stream = fs.open(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{newest}"))
    try:
        return int(newest), bytes(b & 0xFF for b in stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_new_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file in one step; fails if it exists."""
    fs, jpath = _fs(spark, path)
    folder, name = path.rsplit("/", 1)
    draft = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/_{name}-{uuid.uuid4().hex}")
    stream = fs.create(draft)
    stream.write(text.encode())
    stream.close()
    if fs.exists(jpath) or not fs.rename(draft, jpath):
        raise FileExistsError(path)


def known_size(df: DataFrame, label: str) -> DataFrame:
    """``df`` stored and read back, so that Spark plans joins with it from its real size."""
    path = new_run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
