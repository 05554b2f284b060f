"""Session settings and shared work folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: wall-clock times are printed in UTC so that no
# daylight-saving shift can move an hour, adaptive execution sizes shuffles at
# run time and splits skewed partitions, and ANSI mode stays on so that bad
# input is handled explicitly with try_* functions instead of silently.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}

# Settings that only take effect when the session starts.
STARTUP_DEFAULTS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


# State store for streams: stream-wide de-duplication keeps state for every
# distinct request ever seen, which belongs on local disk (RocksDB) with
# incremental changelog checkpoints, not in executor memory.
_DEFAULT_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
STREAMING_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def use_streaming_defaults(spark: SparkSession) -> None:
    """Switch to the RocksDB state store unless the session names another provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, _DEFAULT_STATE_STORE) == _DEFAULT_STATE_STORE:
        for name, value in STREAMING_DEFAULTS.items():
            spark.conf.set(name, value)


def build_session(app_name: str = "logmill", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**STARTUP_DEFAULTS, **SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_defaults(spark: SparkSession) -> None:
    """Set the runtime SQL settings of SESSION_DEFAULTS on an existing session."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session without
    one gets a fresh private folder, which then also becomes the checkpoint
    folder of the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder on this cluster")
        root = tempfile.mkdtemp(prefix="logmill-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the shared root for one run of ``job``."""
    return os.path.join(shared_root(spark), f"{job}-{uuid.uuid4().hex[:12]}")
