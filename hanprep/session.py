"""Session, checkpoint and scratch-folder helpers shared by all jobs."""

from __future__ import annotations

import gc
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "hanprep",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are written for.

    Adaptive execution re-plans joins and coalesces partitions at run time;
    the web UI is off because batch jobs do not need it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.speculation", "false")
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
               .config("spark.sql.session.timeZone", "UTC"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` or, failing that, the context's
    checkpoint folder.  Only a local-mode session with neither gets a fresh
    temporary folder; a cluster session must name a shared folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="hanprep-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


_scratch_paths: set[str] = set()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    path = f"{checkpoint_dir(spark)}/hanprep-{name}-{uuid.uuid4().hex[:12]}"
    _scratch_paths.add(path)
    return path


def drop_scratch(spark: SparkSession, path: str) -> None:
    """Delete an intermediate folder that ``scratch_path`` named in this run.

    Call it once everything made from the folder is itself stored.
    """
    if path not in _scratch_paths:
        raise ValueError(f"not an intermediate folder of this run: {path}")
    _scratch_paths.remove(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def free_results(spark: SparkSession) -> None:
    """Have Spark delete the shuffles and checkpoints of DataFrames that are gone.

    Spark does so only when its driver collects garbage, which may take hours.
    Loops that store a result in every turn call this, so that disks hold one turn's.
    """
    gc.collect()
    spark._jvm.System.gc()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    Used after every stage whose recomputation would repeat model calls or
    change results; the data lands in the shared checkpoint folder, so a lost
    executor does not force recomputation.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def spread(scan: DataFrame, minimum: int | None = None) -> DataFrame:
    """Round-robin a table scan over at least ``minimum`` partitions (default:
    the cluster's parallelism) when it has fewer.

    Used on scans that feed CPU-heavy Python stages (HTML parsing): a table
    stored as a few large row groups would otherwise be parsed by a few
    tasks.  Counting a scan's partitions plans the file splits without
    running a job; on a plan with shuffles it would run them, so pass scans
    only.  Scans that already have enough partitions are left unshuffled.
    """
    target = minimum or scan.sparkSession.sparkContext.defaultParallelism
    if scan.rdd.getNumPartitions() < target:
        return scan.repartition(target)
    return scan
