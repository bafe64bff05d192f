"""Where jobs keep their outputs and lineage cuts.

Jobs that write tables (loads, deletes, exports, streaming sinks and their
checkpoints) put them under the shared folder the cluster names in
``spark.checkpoint.dir``. The setting is read from the session; a folder is
only created here when it is unset and Spark runs in local mode, as in tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import SparkSession

_WORKSPACE_KEY = "spark.checkpoint.dir"


def workspace_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Where it is unset, the context's own checkpoint folder is used. In local
    mode a missing one is replaced by a fresh temporary folder; on a cluster it
    is an error, because a machine-local folder is not shared.
    """
    context = spark.sparkContext
    root = spark.conf.get(_WORKSPACE_KEY, None) or context.getCheckpointDir()
    if not root:
        if context.master.startswith("local-cluster") or not context.master.startswith("local"):
            raise RuntimeError(f"{_WORKSPACE_KEY} must name a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="cartwheel-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder path, not yet created, unique to one run of a job."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{workspace_root(spark)}/cartwheel/{label}/{stamp}-{uuid.uuid4().hex[:12]}"


def parts_for_rows(rows: int, rows_per_part: int) -> int:
    """Number of files or ranges for ``rows`` rows at about ``rows_per_part`` each."""
    return max(1, -(-int(rows) // rows_per_part))


def cluster_settings(input_bytes: int, target_partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Session settings sized for reading about ``input_bytes`` of Parquet.

    Shuffle partitions follow the input size (adaptive execution then
    coalesces small ones and splits skewed ones); scans read splits of the
    same target size; the RocksDB state store keeps large streaming state off
    the JVM heap. Apply with ``SparkSession.builder.config(map=...)``.
    """
    partitions = max(200, -(-input_bytes // target_partition_bytes))
    size = str(target_partition_bytes)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": size,
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
