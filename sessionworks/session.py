"""Session settings and the shared work folder.

Every job writes its staging files, stream checkpoints and working tables
below one shared folder: the one the cluster names in ``spark.checkpoint.dir``.
Only a local session (tests, a laptop) without that setting gets a fresh
temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


# Settings for running the jobs on a large cluster. The reports do not depend
# on any of them for their results (every time helper is independent of the
# session time zone); they shape partition sizes, skew handling and state.
CLUSTER_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Adaptive execution: coalesce small shuffle partitions, split skewed
    # join partitions, and turn joins into broadcasts when a side turns out
    # small at run time.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    # Scan splits of 256 MB keep task counts manageable on very large tables.
    "spark.sql.files.maxPartitionBytes": "256m",
    # Checkpoint files go once nothing on the driver refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming distinct state can hold many keys; keep it off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def shuffle_partitions_for(largest_shuffle_bytes: int, target_bytes: int = 256 * 1024**2) -> int:
    """Initial shuffle partitions so each holds about ``target_bytes`` before coalescing."""
    return max(1, -(-largest_shuffle_bytes // target_bytes))


def apply_cluster_settings(builder: SparkSession.Builder, shuffle_partitions: int) -> SparkSession.Builder:
    """Add :data:`CLUSTER_SETTINGS` and the shuffle partition count to a session builder."""
    for key, value in CLUSTER_SETTINGS.items():
        builder = builder.config(key, value)
    return builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))


def _context(spark: SparkSession):
    """The SparkContext of a classic session; None for a Spark Connect session."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and working tables.

    Read from ``spark.checkpoint.dir``. A local session without it gets a new
    temporary folder, which is then also set as the checkpoint folder; a
    cluster session without it is an error, because a machine-local folder is
    not visible to the executors.
    """
    sc = _context(spark)
    root = None
    if sc is not None:
        root = sc.getCheckpointDir() or sc.getConf().get(CHECKPOINT_DIR_CONF, None)
    else:
        root = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if root:
        return root.rstrip("/")
    if sc is None or not sc.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_DIR_CONF} is not set; point it at storage shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="sessionworks-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def run_database(spark: SparkSession, purpose: str) -> str:
    """Create a new catalog namespace stored under the shared root and return its name."""
    name = f"{purpose}_{uuid.uuid4().hex[:10]}"
    location = f"{shared_root(spark)}/{name}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name
