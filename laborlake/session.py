"""Session helpers: a tuned local session for development, and the shared
work folder every job uses for intermediate tables.

Intermediate tables and lineage cuts go under the folder the cluster names
in ``spark.checkpoint.dir``; that folder is shared by all executors, so a
lost executor never takes a needed intermediate file with it.  Only when the
setting is missing on a local-mode session (tests, notebooks) is a private
folder created.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # checkpoint files of frames that are no longer referenced are removed by
    # Spark's own cleaner
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app_name: str = "laborlake", extra: dict | None = None) -> SparkSession:
    """A local session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


_FALLBACK_ROOTS: dict[int, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir``.  A local-mode session without the
    setting gets a private folder (and it is registered as the checkpoint
    dir); a cluster session without it is an error, since machine-local
    folders are not visible to other executors.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir", None)
        except Exception:
            root = None
    if root:
        return root.rstrip("/")
    key = id(sc)
    if key not in _FALLBACK_ROOTS:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder shared by all executors")
        _FALLBACK_ROOTS[key] = tempfile.mkdtemp(prefix="laborlake-ckpt-")
        sc.setCheckpointDir(_FALLBACK_ROOTS[key])
    return _FALLBACK_ROOTS[key]


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    root = checkpoint_root(spark)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run of ``job``."""
    root = checkpoint_root(spark)
    path = f"{root}/laborlake/{job}/{uuid.uuid4().hex}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path


def materialize(df):
    """Write a small, reused intermediate (such as monthly series) to the
    shared checkpoint folder and continue from there.

    Jobs that read one aggregated frame several times would otherwise
    re-scan and re-aggregate the raw movements for each use; the checkpoint
    also cuts the lineage, so a lost executor costs a re-read of these files,
    not a recomputation from the raw data."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
