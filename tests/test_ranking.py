"""The distributed ranking against Spark's single-window ntile and row_number."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.operators.ranking import exact_ntile, global_positions


@pytest.mark.parametrize("rows,buckets,parts", [(1, 5, 4), (7, 5, 3), (1003, 5, 8), (1000, 7, 1), (250, 3, 16)])
def test_exact_ntile_matches_window_ntile(spark, rows, buckets, parts):
    # Invented rows: few distinct scores, so ties are broken by the id.
    df = spark.range(rows).select(
        F.col("id").cast("string").alias("key"), (F.col("id") * 7919 % 13).alias("score")
    ).repartition(parts)
    order = [F.desc("score"), F.asc("key")]
    got = {r.key: r.bucket for r in exact_ntile(df, order, buckets, "bucket").collect()}
    want = {
        r.key: r.bucket
        for r in df.select("key", F.ntile(buckets).over(Window.orderBy(*order)).alias("bucket")).collect()
    }
    assert got == want


def test_global_positions_are_a_permutation(spark):
    df = spark.range(500).select((F.col("id") * 37 % 500).cast("string").alias("key")).repartition(5)
    pos = global_positions(df, [F.asc("key")], "pos")
    rows = sorted((r.key, r.pos) for r in pos.collect())
    assert [p for _, p in rows] == list(range(1, 501))
