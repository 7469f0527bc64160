"""Spark session settings the library relies on, and checkpoint-folder lookup."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job assumes: UTC wall clock (all timestamps are UTC instants),
# adaptive execution for runtime re-planning and skew splitting.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "pitchside",
                  checkpoint_dir: str | None = None, extra: dict | None = None) -> SparkSession:
    """A local-mode session for tests and single-machine runs.

    On a cluster, build the session through the cluster's own launcher instead;
    the library only reads settings from whatever session it is handed.
    """
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    conf = dict(SESSION_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.driver.memory"] = "8g"
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming checkpoints write below it. It must
    be set by whoever configures the cluster; there is no machine-local fallback.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def cut_lineage(df, required: bool = False):
    """Materialise ``df`` under ``spark.checkpoint.dir`` when the session names
    one, so later branches read it instead of recomputing it (and a lost
    executor does not replay its whole lineage). Without a checkpoint folder
    the frame is returned as is and recomputed where used, unless the folder is
    ``required``, as it is for loops whose plan would double each time."""
    spark = df.sparkSession
    root = checkpoint_root(spark) if required else (
        spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir())
    if not root:
        return df
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return df.checkpoint(eager=True)
