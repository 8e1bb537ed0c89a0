"""Session helpers: where jobs keep their working tables, and sensible defaults."""

from __future__ import annotations

import functools
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings the jobs are tuned for. AQE turns shuffle joins against small sides into
#: broadcasts after measuring them, splits skewed partitions and coalesces tiny ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # HotSpot does not JIT-compile methods over 8000 bytes of bytecode. The checks of
    # a wide typed view fuse into large generated methods; above this limit Spark
    # falls back to its interpreted expression path, which is several times faster
    # than unJITted generated code.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

#: Settings that jobs apply to a session that left them at Spark's defaults.
JOB_CONF_DEFAULTS = {"spark.sql.codegen.hugeMethodLimit": ("65535", "8000")}


def builder(app_name: str = "forecourt", master: str | None = None) -> SparkSession.Builder:
    """A session builder with the recommended settings and the web UI off."""
    b = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        b = b.master(master)
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    return b


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder that ``spark.checkpoint.dir`` names.

    On a cluster it must be set, because executors and the driver all need to see
    it. Only under a local master, and only when it is unset, a fresh temporary
    folder is created and registered.
    """
    found = None
    try:
        found = spark.conf.get("spark.checkpoint.dir", None)
    except Exception:
        found = None
    if not found:
        try:
            found = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        except Exception:
            found = None
    if not found:
        try:
            found = spark.sparkContext.getCheckpointDir()
        except Exception:
            found = None
    if found:
        return str(found).rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="forecourt-checkpoint-")
    spark.sparkContext.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def ensure_checkpointing(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under the shared folder; returns it."""
    root = checkpoint_dir(spark)
    try:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
    except Exception:
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a job, under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/forecourt-work/{name}-{uuid.uuid4().hex[:12]}"


def unique_name(prefix: str) -> str:
    """A catalog-safe table or view name that no other run uses."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def tune(spark: SparkSession) -> SparkSession:
    """Apply :data:`JOB_CONF_DEFAULTS` where the session still has Spark's default."""
    for key, (default, wanted) in JOB_CONF_DEFAULTS.items():
        try:
            if spark.conf.get(key, default) == default:
                spark.conf.set(key, wanted)
        except Exception:
            pass
    return spark


def job(fn):
    """Mark a function of ``(spark, ...)`` as a job: tune the session, then run it."""

    @functools.wraps(fn)
    def run(spark: SparkSession, *args, **kwargs):
        tune(spark)
        return fn(spark, *args, **kwargs)

    return run
