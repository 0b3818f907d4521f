"""Session defaults for running rowsmith jobs."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.cteRecursionRowLimit": "-1",
}


def build_session(master: str | None = None, app: str = "rowsmith",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings rowsmith's jobs assume.

    All timestamps are handled as UTC wall-clock values, AQE re-plans joins
    and splits skewed partitions, and recursive CTEs have no row cap (the
    hierarchy jobs bound recursion by depth instead).
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder, making one only if none is set.

    On a cluster ``spark.checkpoint.dir`` names a shared folder and is used as
    given; a cluster session without it is an error, because a machine-local
    folder would not survive the loss of that machine.  Only a local-mode
    session (a laptop run or a test) gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder (HDFS, object store) for cluster runs")
        configured = tempfile.mkdtemp(prefix="rowsmith-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A folder for a job's intermediate tables beside the shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}"


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused location for a table this run creates, under the shared folder."""
    import uuid

    return scratch_dir(spark, f"tables/{name}-{uuid.uuid4().hex[:12]}")


def save_table(df, name: str, path: str | None = None, append: bool = False):
    """Write ``df`` as a table and return the table read back.

    Without a ``path`` a new location under the shared folder is taken.  An
    existing table is only ever added to, and only with ``append``.
    """
    path = path or new_table_path(df.sparkSession, name)
    df.write.mode("append" if append else "errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def cut_lineage(df):
    """Checkpoint ``df`` to the shared checkpoint folder, computing it only once.

    An eager checkpoint runs one job to count and another to write; caching
    first makes the write read the cached rows.  The cache is released once
    the checkpoint files exist, so the result depends only on those files.
    """
    ensure_checkpoint_dir(df.sparkSession)
    cached = df.persist()
    done = cached.checkpoint(eager=True)
    cached.unpersist()
    return done
