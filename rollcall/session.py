"""SparkSession configuration for the library's jobs.

These options only affect performance; every job returns the same results in any session.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Jobs share their initial stages. These two options let each shared stage compile once per application.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Local mode reads small inputs from local disk: use small partitions and list files on the driver.
LOCAL_SPARK_OPTIONS = {
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=512m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
}


def build_session(
    local_cores: int | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on the ``spark-submit`` master, or in local mode if ``local_cores`` is set."""
    config = dict(SPARK_OPTIONS)
    if local_cores is not None:
        config |= LOCAL_SPARK_OPTIONS
        config |= {
            "spark.master": f"local[{local_cores}]",
            "spark.sql.shuffle.partitions": str(local_cores),
        }
    return (
        SparkSession.builder.appName("rollcall")
        .config(map=config | dict(options or {}))
        .getOrCreate()
    )


def is_single_machine(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")
