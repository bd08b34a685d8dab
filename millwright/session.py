"""Session helpers: a local session for development and checkpoint folders."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "millwright") -> SparkSession:
    """A local session with the settings the reports are tuned for.

    On a cluster, build the session with the cluster's own settings instead;
    the reports only rely on AQE and on ``spark.checkpoint.dir`` being set.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    It must be on storage every executor can reach.  Only when the session has
    none (a local test) is a folder under the system temp directory chosen.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        import tempfile

        configured = tempfile.mkdtemp(prefix="millwright-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def table_root(spark: SparkSession) -> str:
    """Folder for the tables the loaders and incremental jobs maintain.

    ``millwright.tables.dir`` when set, else ``tables`` under the shared
    checkpoint folder, so that every executor can reach it.
    """
    configured = spark.conf.get("millwright.tables.dir", None)
    if configured:
        return configured.rstrip("/")
    # The configured folder itself, not the per-application subfolder Spark creates in it,
    # so a restarted application finds the tables and progress of earlier runs.
    shared = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return f"{shared.rstrip('/')}/millwright-tables"


def source_tag(base: str) -> str:
    """A short stable tag of an input folder, to keep tables of different inputs apart."""
    import hashlib

    return hashlib.sha1(base.rstrip("/").encode()).hexdigest()[:12]


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the checkpoint root for a written intermediate table."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame, as_table: bool = False) -> DataFrame:
    """Materialise ``df`` reliably and return it with a one-step plan.

    By default this is a reliable ``checkpoint`` in the shared checkpoint
    folder, so the data survives the loss of the executor that computed
    it.  With ``as_table`` the rows are written as a Parquet table in that
    folder and read back instead; loops that join their own previous output
    with itself use this, as the planning cost of a checkpointed relation
    joined with itself was seen to grow from round to round.
    """
    spark = df.sparkSession
    if not as_table:
        checkpoint_root(spark)
        return df.checkpoint(eager=True)
    path = scratch_path(spark, "level")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


__all__ = ["local_session", "checkpoint_root", "scratch_path", "cut_lineage"]
