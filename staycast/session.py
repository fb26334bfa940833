"""Session defaults and the shared scratch folder.

Jobs that write intermediate tables, streaming checkpoints or sinks put them
under the folder the cluster names in ``spark.checkpoint.dir``; that folder
is shared by every executor and survives the loss of any of them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job of the library assumes: UTC times, adaptive execution
# (runtime broadcast decisions, partition coalescing, skew-join splitting).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    # Streaming state (seen ids, running counts) on local disk instead of the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "staycast",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the library's recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Falls back to the folder set with ``SparkContext.setCheckpointDir``.
    Raises when neither is set: a job must not guess a machine-local path.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "all executors (for example an HDFS or object-store path)")
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint root.

    Nothing is created here; writers and streaming queries create it.
    """
    return f"{checkpoint_root(spark)}/staycast/{name}-{uuid.uuid4().hex[:12]}"
