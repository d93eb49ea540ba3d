"""Session helpers: building a session and finding shared folders for materialised state."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the pipeline is tuned for. Adaptive execution re-plans joins at run time
# (broadcasting a side only once its measured size is known to be small), coalesces
# tiny shuffle partitions and splits skewed ones; both matter for the sales fact,
# where one product number and the missing-key rows hold a large share of lines.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Surrogate-key assignment checkpoints each dimension; drop those files once unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "tierflow", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def refuse_machine_local(master: str, scheme: str, folder: str) -> None:
    """Raise if executors on several machines would each see their own copy of ``folder``."""
    if scheme == "file" and not master.startswith("local"):
        raise RuntimeError(f"{folder} is a local folder of each machine; set spark.checkpoint.dir to shared storage")


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of this session.

    The cluster names a shared folder in ``spark.checkpoint.dir``; it is used as is.
    Only when none is set does this fall back to a folder beside the session's
    warehouse directory, and raises if that is no shared storage on a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        storage = sc._jvm.org.apache.hadoop.fs.Path(configured).getFileSystem(sc._jsc.hadoopConfiguration())
        refuse_machine_local(sc.master, storage.getUri().getScheme(), configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the checkpoint folder, for one run's tables and stream state."""
    return f"{checkpoint_dir(spark).rstrip('/')}/tierflow-{label}-{uuid.uuid4().hex[:12]}"
