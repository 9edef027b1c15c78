"""Session helpers: a configured local session and the shared work folder.

Jobs that write tables (marts, refreshes, exports, streams) put them under the
shared folder the cluster names in ``spark.checkpoint.dir``. That setting is
read from the session; only a local session without it gets a fresh folder of
its own, so a cluster never writes to a machine-local temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "comptoir") -> SparkSession:
    """A local session tuned for tests and single-machine runs."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def _checkpoint_dir(spark: SparkSession) -> str | None:
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return conf or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets a new temporary folder."""
    d = _checkpoint_dir(spark)
    if d:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(d)
        return d
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster run needs a shared folder for work tables"
        )
    d = tempfile.mkdtemp(prefix="comptoir-ckpt-")
    spark.sparkContext.setCheckpointDir(d)
    return spark.sparkContext.getCheckpointDir() or d


def work_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/{job}-{uuid.uuid4().hex[:12]}"


def is_local_path(path: str) -> bool:
    return path.startswith("/") or path.startswith("file:")


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme for Python-side file access of local folders."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)


#: Target bytes of input per task and per shuffle partition on a cluster.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def input_bytes(
    spark: SparkSession, root: str, tables: tuple[str, ...] = ("retail_orders", "order_lines"), suffix: str = ".parquet",
) -> int:
    """Bytes on storage of the given tables under ``root`` (a listing, no scan)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for t in tables:
        p = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{t}{suffix}")
        fs = p.getFileSystem(conf)
        if fs.exists(p):
            total += fs.getContentSummary(p).getLength()
    return int(total)


def scale_settings(fact_bytes: int, cores: int, target_bytes: int = TARGET_PARTITION_BYTES) -> dict[str, str]:
    """Shuffle and scan settings sized for ``fact_bytes`` of Parquet facts on ``cores`` task slots.

    Compressed Parquet grows several times once decoded, so shuffle partitions
    are sized on three times the stored bytes; adaptive execution then merges
    small partitions and splits skewed ones.
    """
    partitions = max(cores, -(-3 * fact_bytes // target_bytes))
    partitions = max(cores, -(-partitions // cores) * cores)
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_bytes // 2),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.files.maxPartitionBytes": str(target_bytes // 2),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    }


def apply_scale_settings(spark: SparkSession, root: str, cores: int) -> dict[str, str]:
    """Size the session's shuffle and scan settings for the fact tables under ``root``."""
    settings = scale_settings(input_bytes(spark, root), cores)
    for k, v in settings.items():
        spark.conf.set(k, v)
    return settings
