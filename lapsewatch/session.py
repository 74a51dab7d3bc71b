"""Session defaults and the shared output location of written tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "spark.lapsewatch.output.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "lapsewatch") -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE, no UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256m")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set on the context if only the setting names it.

    On a cluster ``spark.checkpoint.dir`` must name shared storage.  In local
    mode (one machine) a fresh scratch folder is used when nothing is set.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        import tempfile
        configured = tempfile.mkdtemp(prefix="lapsewatch-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Folder for written tables: ``spark.lapsewatch.output.dir`` or, failing that,
    a ``lapsewatch`` folder under the cluster's ``spark.checkpoint.dir``."""
    root = spark.conf.get(OUTPUT_CONF, None)
    if root:
        return root.rstrip("/")
    ckpt = spark.conf.get("spark.checkpoint.dir", None)
    if not ckpt and (spark.sparkContext.getCheckpointDir() or _is_local(spark)):
        ckpt = checkpoint_dir(spark).rsplit("/", 1)[0]
    if not ckpt:
        raise RuntimeError(
            f"no output location: set {OUTPUT_CONF} or spark.checkpoint.dir to a shared folder"
        )
    return ckpt.rstrip("/") + "/lapsewatch"


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's copy of a table; earlier runs are left alone."""
    return f"{output_root(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, spark: SparkSession, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as parquet to a fresh run folder and return the re-read table.

    Reading back cuts the lineage, so later stages and a lost executor never
    recompute the upstream plan.
    """
    path = new_table_path(spark, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)


def run_concurrently(*tasks):
    """Run independent driver-side steps (each submitting its own Spark jobs) at the same time.

    Small stages leave most cores idle; concurrent jobs fill them.  Results come
    back in the order of ``tasks``; the first error is raised.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]
