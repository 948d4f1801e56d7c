"""Ranking: deterministic top-k, top-k per group, bar positions and exact quantile buckets.

Ties never depend on row order: a measure ranks descending, then the key ascending, with nulls
last for both.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.sources.workspace import checkpoint_root


def rank_order(measure: str, key: str) -> list[Column]:
    """Measure descending, then key ascending, nulls last for both."""
    return [F.desc_nulls_last(measure), F.asc_nulls_last(key)]


def top_k(df: DataFrame, measure: str, key: str, k: int | None = None) -> DataFrame:
    """Rows in rank order; the first k when k is given (planned as a top-k, not a full sort)."""
    ordered = df.orderBy(*rank_order(measure, key))
    return ordered.limit(k) if k is not None else ordered


def bar_order(top: DataFrame, measure: str, key: str, position: str = "Position") -> DataFrame:
    """Number a top-k result from 1 in reverse rank order, so the best row gets the highest number.

    Only for small inputs such as a top-k: the window has no partition key.
    """
    reverse = Window.orderBy(F.asc_nulls_first(measure), F.desc_nulls_first(key))
    return top.withColumn(position, F.row_number().over(reverse).cast("int"))


def top_k_per_group(
    df: DataFrame, group: list[str], measure: str, key: str, k: int, rank: str = "Rank"
) -> DataFrame:
    """The k best rows of every group, numbered 1..k without shared ranks.

    Spark plans ``row_number() <= k`` with a partial group limit before the shuffle, so a group
    holding most of the rows still sends at most k rows per map task.
    """
    w = Window.partitionBy(*group).orderBy(*rank_order(measure, key))
    return df.withColumn(rank, F.row_number().over(w).cast("int")).where(F.col(rank) <= k)


def global_positions(
    df: DataFrame, order: list[Column], position: str = "_pos", partitions: int | None = None
) -> DataFrame:
    """Add the exact 1-based position of every row in a total order, without a single-task sort.

    The rows are range-partitioned on the order, sorted and numbered within each partition, and
    shifted by the sizes of the partitions before them: one shuffle. The order must be total (unique keys) for the result
    to be deterministic. The numbered rows are checkpointed so both uses see the same partitioning.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # A row id holds the partition in its upper 31 bits and the row's place there in its lower 33.
    local = (
        df.repartitionByRange(n_parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_id", F.monotonically_increasing_id())
        .withColumn("_pid", F.shiftright("_id", 33))
        .withColumn("_local", F.col("_id") - F.shiftleft("_pid", 33) + 1)
        .drop("_id")
        .checkpoint()
    )
    sizes = local.groupBy("_pid").agg(F.max("_local").alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    offsets = sizes.select(
        "_pid",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_n").over(everything).alias("_total"),
    )
    # One row per partition: the broadcast is bounded by the partition count.
    return (
        local.join(F.broadcast(offsets), "_pid")
        .withColumn(position, F.col("_offset") + F.col("_local"))
        .drop("_pid", "_local", "_offset")
    )


def ntile_of_position(position: Column, total: Column, buckets: int) -> Column:
    """Bucket 1..buckets of a 1-based position; the first total % buckets buckets hold one extra."""
    q = F.floor(total / buckets)
    r = total - q * buckets
    big = r * (q + 1)
    return F.when(position <= big, F.floor((position - 1) / (q + 1)) + 1).otherwise(
        r + F.floor((position - big - 1) / q) + 1
    ).cast("int")


def exact_ntile(df: DataFrame, order: list[Column], buckets: int, out: str) -> DataFrame:
    """Cut a total order into ``buckets`` consecutive buckets of sizes differing by at most one."""
    pos = global_positions(df, order, "_pos")
    return pos.withColumn(out, ntile_of_position(F.col("_pos"), F.col("_total"), buckets)).drop(
        "_pos", "_total"
    )
