"""Spark session helpers and the shared work folder.

Jobs that cut lineage or keep streaming state need a folder that every
executor can reach. On a cluster that is the folder named by
``spark.checkpoint.dir``; it is read from the session and never replaced.
Only a local session without that setting gets a fresh private folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Private work folders of local sessions started without a checkpoint
# folder, one per Spark application.
_LOCAL_ROOTS: dict[str, str] = {}


def build_session(master: str = "local[*]", app_name: str = "forkline",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Session with the settings the jobs are written for.

    AQE is on so that shuffle partitions coalesce and skewed joins split at
    run time; the session zone is UTC because all timestamps are zone-less.
    """
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    A cluster names it in ``spark.checkpoint.dir``. A local session without
    the setting gets a new private folder, chosen once per application (the
    setting itself cannot change at run time).
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
        app = spark.sparkContext.applicationId
        root = _LOCAL_ROOTS.get(app)
        if root is None:
            root = _LOCAL_ROOTS.setdefault(app, tempfile.mkdtemp(prefix="forkline-"))
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def work_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path below the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), "work", *parts, uuid.uuid4().hex)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return bool(jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on whatever file system it names."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return bool(jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(jvm_path).isDirectory())


def materialize(df: DataFrame, *metrics: Column, name: str = "table") -> tuple[DataFrame, dict]:
    """Write ``df`` as a Parquet table in the shared work folder and read it back.

    Iterative jobs call this once per round: the plan restarts from the
    written table, and a lost executor recomputes from there, not from the
    start. ``metrics`` (aggregate expressions) are observed while the table
    is written, so counting the rows costs no extra pass.
    """
    path = work_path(df.sparkSession, name)
    if metrics:
        obs = Observation(f"materialize_{uuid.uuid4().hex}")
        df.observe(obs, *metrics).write.mode("overwrite").parquet(path)
        values = dict(obs.get)
    else:
        df.write.mode("overwrite").parquet(path)
        values = {}
    return df.sparkSession.read.parquet(path), values


def materialize_table(df: DataFrame, name: str = "table") -> DataFrame:
    """``df`` written once to the shared work folder and read back (see ``materialize``).

    The plan restarts from the written table, keeps its size statistics
    for the optimizer, and a lost executor recomputes from there.
    """
    return materialize(df, name=name)[0]
