"""Session settings sized to the input.

Shuffle partitions start at about one per ``target_bytes`` of input (adaptive execution then
coalesces small ones and splits skewed ones), and file splits are the same size, so a task's
share of a scan or a shuffle fits comfortably in executor memory at any input size.
"""

import math

from pyspark.sql import SparkSession

TARGET_PARTITION_BYTES = 256 * 1024 * 1024
MIN_SHUFFLE_PARTITIONS = 200


def input_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under ``path`` (a metadata call, nothing is read)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(p).getLength())


def settings_for(total_bytes: int, target_bytes: int = TARGET_PARTITION_BYTES) -> dict[str, str]:
    """Spark SQL settings for an input of ``total_bytes``."""
    partitions = max(MIN_SHUFFLE_PARTITIONS, math.ceil(total_bytes / target_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_bytes),
        "spark.sql.session.timeZone": "UTC",
    }


def size_session(spark: SparkSession, data_dir: str, target_bytes: int = TARGET_PARTITION_BYTES) -> dict[str, str]:
    """Apply :func:`settings_for` the size of ``data_dir`` to a running session; returns them."""
    settings = settings_for(input_bytes(spark, data_dir), target_bytes)
    for key, value in settings.items():
        spark.conf.set(key, value)
    return settings
