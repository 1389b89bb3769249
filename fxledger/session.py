"""Session settings the operators rely on, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Folders created for local sessions that name no shared folder, by application.
_LOCAL_DIRS: dict[str, str] = {}

_SESSION_SETTINGS = {
    # All event times, hour buckets and labels are UTC.
    "spark.sql.session.timeZone": "UTC",
    # Let adaptive execution coalesce small shuffles and split skewed joins.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings every job needs (UTC session, adaptive execution)."""
    for key, value in _SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors, as named by ``spark.checkpoint.dir``.

    On a local master with no setting, a fresh folder is created and set, so
    that tests and single-machine runs work; on a cluster the setting is
    required, because a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir", None) or _LOCAL_DIRS.get(sc.applicationId)
    if path is None:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        path = tempfile.mkdtemp(prefix="fxledger-")
        _LOCAL_DIRS[sc.applicationId] = path
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` inside the shared folder."""
    return f"{shared_dir(spark)}/fxledger/{job}-{uuid.uuid4().hex[:12]}"


class Reused:
    """Results a job reads several times, kept on the executors (memory, then
    local disk) until the job ends.

    A lost executor only means recomputing from the inputs, which stay
    unchanged until the job's final write commits; results that outlive the
    job are checkpointed to the shared folder instead.
    """

    def __init__(self) -> None:
        self._frames = []

    def keep(self, df):
        from pyspark import StorageLevel
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        self._frames.append(df)
        return df

    def __enter__(self) -> "Reused":
        return self

    def __exit__(self, *exc) -> None:
        for df in self._frames:
            df.unpersist()
        self._frames.clear()
