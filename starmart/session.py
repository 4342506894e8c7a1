"""Session helpers: sensible settings for mart jobs and a shared scratch area."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

# Settings every mart job relies on: zone-less timestamps are compared and printed
# as stored, adaptive execution re-plans joins and splits skewed partitions at run time.
MART_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "starmart", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the mart settings; meant for tests and local runs."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for k, v in {**MART_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    apply_mart_conf(spark)
    return spark


def apply_mart_conf(spark: SparkSession) -> None:
    """Apply the settings the mart jobs depend on to an existing session."""
    for k, v in MART_CONF.items():
        spark.conf.set(k, v)


def shared_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Only when the session names none is ``fallback`` set as the context's
    checkpoint folder, so lineage cuts and scratch tables always land on storage
    every executor can reach.  A session in local mode (one JVM, so its own disk
    is shared by every task) without either gets a fresh folder of its own; on a
    cluster the setting is required.
    """
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not current:
        if fallback is None and spark.sparkContext.master.startswith("local"):
            import tempfile
            fallback = tempfile.mkdtemp(prefix="starmart-checkpoints-")
        if fallback is None:
            raise ValueError("spark.checkpoint.dir is not set and no fallback folder was given")
        spark.sparkContext.setCheckpointDir(fallback)
        current = fallback
    return current.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, run-unique folder under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/starmart/{name}-{uuid.uuid4().hex[:12]}"


def home_path(spark: SparkSession, job: str, source: str) -> str:
    """The lasting folder of a job over one landing folder, the same on every call.

    Runs continue from what earlier ones stored there.
    """
    return f"{shared_dir(spark)}/starmart/{job}-{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything is stored at ``path``; a storage fault raises and never counts as absence."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)
