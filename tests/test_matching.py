import random

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches
from tillroll.operators.matching import match_cancellations
from tillroll.plans import calendar
from tillroll.schema import RAW_SCHEMA


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_matches_sql(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert_matches(calendar.match_cancellations(spark, data), data, calendar.MATCH_CANCELLATIONS_SQL)


def test_one_product_is_split_over_tasks(spark):
    """Invented lines of one account and product, dealt to several tasks."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(3)
    rows = []
    for k in range(3000):
        day, hour = rng.randint(1, 28), rng.randint(0, 23)
        cancels = rng.random() < 0.2
        units = int(rng.paretovariate(0.8)) % 5000 + 1
        rows.append((f"{'C' if cancels else ''}{k // 3}", "A", None, -units if cancels else units, f"{rng.randint(1, 12)}/{day}/2023 {hour}:00", 1.5, "7", None))
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    time = lambda r: tuple(int(x) for x in r[4].replace("/", " ").replace(":", " ").split())
    sales = sorted((time(r), r[0], r[3]) for r in rows if r[3] > 0)
    expected = []
    for r in rows:
        if r[3] < 0:
            fits = [s for s in sales if s[0] <= time(r) and s[2] >= -r[3]]
            expected.append((r[0], r[3], max(fits)[1] if fits else None))
    assert raw.repartitionByRange("InvoiceDate").select(F.spark_partition_id()).distinct().count() > 4
    got = match_cancellations(raw).select("InvoiceNo", "Quantity", "SaleInvoiceNo", "SaleTime", "CancelTime").collect()
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(map(str, expected)) == sorted(str(tuple(r)[:3]) for r in got)
    assert all(r.SaleTime is None or r.SaleTime <= r.CancelTime for r in got)
    assert match_cancellations(raw.limit(0)).count() == 0
