"""Session-level settings shared by the jobs.

Jobs that cut lineage or keep streaming progress write below the folder the
cluster names in ``spark.checkpoint.dir``; that folder must be shared storage
(HDFS, an object store, a network mount) so the files survive a lost executor.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Settings the jobs are tuned for; the caller applies them when building the session.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Spark removes its checkpoints once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Per-question streaming state grows with the number of questions: keep it
    # in RocksDB on local disk (checkpointed to shared storage), not on the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def shared_storage(path: str, master: str) -> bool:
    """Whether all executors of a session with this ``master`` see the same files below ``path``."""
    one_machine = master == "local" or master.startswith("local[")
    return one_machine or ("://" in path and not path.startswith("file:"))


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, staged tables and streaming progress.

    This is ``spark.checkpoint.dir`` when the session names it. Otherwise a
    folder inside the session's table warehouse (shared storage wherever
    managed tables live) becomes the checkpoint folder. On a cluster, a warehouse
    in a local folder is refused: each machine would write to its own disk.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        if not shared_storage(warehouse, spark.sparkContext.master):
            raise RuntimeError(f"set spark.checkpoint.dir to shared storage; {warehouse} is local to each machine")
        path = f"{warehouse}/_quarry_work"
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` materialised in the shared checkpoint folder, with its lineage cut.

    Reliable checkpoints survive lost executors (unlike local checkpoints).
    """
    work_dir(df.sparkSession)  # makes sure the session has a checkpoint folder
    return df.checkpoint(eager=True)


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder path below the work folder, for one run of a job."""
    return "/".join([work_dir(spark), "quarry", *parts, uuid.uuid4().hex])


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle width, used to size salting and bucketing."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


#: Rows that one task of a wide aggregation or window takes on average.
ROWS_PER_TASK = 500_000


def tasks_for(df: DataFrame) -> int:
    """Number of tasks for all rows of ``df``, so that a task's memory does not grow with the table."""
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // ROWS_PER_TASK))


def ship_by_value(module) -> None:
    """Send ``module``'s functions to Python workers by value, not by import.

    Grouped-map and scalar Python functions then run on executors where this
    package is not installed.
    """
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(module)


@contextmanager
def session_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply runtime SQL settings for the duration of a block, then restore them.

    Settings are per session: a query planned meanwhile from another thread of
    the same session also sees them (its results do not change, only its plan).
    """
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
