"""Session helpers: building a session and finding shared scratch space."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "quarry",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    AQE stays on so shuffle sizes, join strategies and skewed partitions are
    re-planned at run time; the UI is off because batch jobs need no server.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") and not path.startswith("file://") else path


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Uses the checkpoint folder the cluster names in ``spark.checkpoint.dir``
    (or the one already set on the context). Without one, a local session uses
    its warehouse folder; on a cluster that is an error, since its machines
    may not share that folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    if not sc.master.startswith("local[") and sc.master != "local":
        raise RuntimeError("set spark.checkpoint.dir to a folder that all machines share")
    return _strip_scheme(spark.conf.get("spark.sql.warehouse.dir")).rstrip("/") + "/_quarry"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a reliable, shared target."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_root(spark) + "/checkpoints")
    return sc.getCheckpointDir()


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared root for one run's output."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def fresh_table_name(purpose: str) -> str:
    """A new, unique table name for one run's stored table."""
    return f"{purpose}_{uuid.uuid4().hex[:12]}"


def scale_settings(input_bytes: int, total_cores: int, target_partition_bytes: int = 128 * 1024 ** 2,
                   max_split_bytes: int = 256 * 1024 ** 2) -> dict[str, str]:
    """Session settings sized for a run over ``input_bytes`` on ``total_cores``.

    Shuffles start with enough partitions that each holds about
    ``target_partition_bytes`` of input (and at least two per core), and AQE
    coalesces them to that advisory size at run time, splitting skewed join
    partitions over five times the median. Scans read splits of up to
    ``max_split_bytes``. Broadcasts stay at Spark's measured-size threshold.
    """
    partitions = max(2 * total_cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(2 * target_partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(max_split_bytes),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
