"""Session settings the jobs are tuned for."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on. AQE re-plans joins and coalesces partitions at
# run time; the group-limit threshold lets per-anchor top-N selections of up to
# 10,000 rows use the partial (map-side) top-k instead of a full sort. A union
# must not claim its parts' partitioning: when partitions are merged at run time,
# later steps would find the rows of one key in several of them.
JOB_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.windowGroupLimitThreshold": "10000",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.unionOutputPartitioning": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def apply_job_conf(spark: SparkSession) -> SparkSession:
    """Set the runtime SQL options the jobs are tuned for on an existing session."""
    for key, value in JOB_CONF.items():
        if key == "spark.sql.session.timeZone" and spark.conf.get(key, None):
            continue
        spark.conf.set(key, value)
    return spark


def local_session(app: str = "tradescreen", cores: int = 8, shuffle_partitions: int = 8,
                  memory: str = "16g") -> SparkSession:
    """A local session for development and tests, with the UI switched off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def compute_partitions(spark: SparkSession) -> int:
    """Partitions for a CPU-heavy stage (Python kernels): enough tasks to keep every core busy.

    Shuffle sizes there are small relative to the work per row, so adaptive
    coalescing by bytes would merge them into a few long tasks; stages that call
    a kernel repartition to this count instead.
    """
    configured = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(configured, 4 * spark.sparkContext.defaultParallelism)
