"""Session settings and per-run working folders.

Jobs never assume the caller's session is tuned for them; ``configure`` pins
the options the operators depend on (UTC session time, adaptive execution).
Working folders for stream checkpoints, sinks and rewritten tables live under
the shared folder named by ``spark.checkpoint.dir``; a new folder is taken for
every run so that no job ever writes over its own input.
"""

from __future__ import annotations

import io
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_RUNTIME_DEFAULTS = {
    # Event times are UTC instants; date and hour truncation must not depend
    # on the machine's zone.
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


_SHIPPED: set[str] = set()


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime options every operator relies on, and make the
    package importable in the executors' Python workers."""
    for key, value in _RUNTIME_DEFAULTS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Zip this package once per application and add it to every executor's
    Python path (``addPyFile``), so user functions that call into it run in
    the workers exactly as on the driver."""
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    target = os.path.join(tempfile.mkdtemp(prefix="tidewater-pyfiles-"), "tidewater.zip")
    with open(target, "wb") as fh:
        fh.write(buf.getvalue())
    sc.addPyFile(target)
    _SHIPPED.add(app)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``. Where a local session leaves it unset, a
    private folder is created and recorded there, so later calls and
    ``DataFrame.checkpoint`` use the same place. On a cluster, whose machines don't
    share such a folder, the setting is required.
    """
    base = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_DIR_KEY} to a folder that all machines of the cluster share")
        base = tempfile.mkdtemp(prefix="tidewater-")
        spark.conf.set(CHECKPOINT_DIR_KEY, base)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(base, "rdd-checkpoints"))
    return base


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the shared folder."""
    path = os.path.join(shared_dir(spark), job, uuid.uuid4().hex)
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and return it read
    back: later actions reuse the written rows instead of recomputing the
    lineage, and a lost executor costs a re-read rather than a re-run."""
    path = os.path.join(new_run_dir(df.sparkSession, job), "data")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
