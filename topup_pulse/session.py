"""Session-level helpers: shared checkpoint space and materialized small results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; set to a fresh local folder only when unset.

    On a cluster the setting names a shared file system, so stream checkpoints and
    per-batch stores survive the loss of any executor or of the driver host.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        root = tempfile.mkdtemp(prefix="topup-pulse-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/topup-pulse/{job}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the checkpoint folder, for a small result read by several branches.

    Used for KPI sums at the finest grain (bounded by days x minutes x regions), so a
    report that needs them four times parses the topic once.  The reliable checkpoint
    lives in the shared ``spark.checkpoint.dir`` and survives executor loss.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def run_together(*jobs: Callable[[], object]) -> list:
    """Run independent Spark actions from parallel threads and wait for all; re-raise the first failure.

    Spark schedules jobs from different threads concurrently, so small writes of one
    micro-batch overlap instead of queueing behind each other.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(jobs))) as pool:
        futures = [pool.submit(job) for job in jobs]
        return [f.result() for f in futures]
