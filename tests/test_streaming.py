"""Stream batches cut at awkward places. All lines are made up for the tests."""

import datetime
import tempfile

import pytest

from tillroll.schema import FEED_HEADER, FEED_SCHEMA
from tillroll.streaming.feed import FeedJob

NAME = "drops/2023/06/{:02d}/store001-000.csv"


def _lines(spark, rows):
    """Feed rows of (upload day, line number, text), each arriving at three on the next morning."""
    return spark.createDataFrame(
        [(NAME.format(d), datetime.datetime(2023, 6, d, 3) + datetime.timedelta(days=1), n, text) for d, n, text in rows],
        FEED_SCHEMA,
    )


def _sale(day, value):
    return f"90{day:02d},A1,RED MUG,1,6/{day}/2023 9:00,{value},10001,Albarre"


@pytest.fixture
def job(spark):
    return lambda kind: FeedJob(spark, tempfile.mkdtemp(prefix="stream-") + "/tables", kind)


def test_results_before_any_batch(job):
    daily = job("daily")
    assert daily.daily_country_revenue().count() == daily.monthly_revenue().count() == daily.late_lines().count() == 0


@pytest.mark.parametrize("kind", ["monthly", "daily"])
def test_first_batch_holds_a_header_only(spark, job, kind):
    stream = job(kind)
    stream(_lines(spark, [(1, 1, FEED_HEADER)]), 0)
    stream(_lines(spark, [(1, 2, _sale(1, 5.0))]), 1)
    got = stream.monthly_revenue() if kind == "monthly" else stream.daily_country_revenue()
    assert [tuple(r)[2:] for r in got.collect()] == [(5.0, 1)]
    assert stream.late_lines().count() == 0


def test_delivery_split_over_two_batches(spark, job):
    """The second half of a delivery may still hold lines of a day that its first half seems to close."""
    stream = job("daily")
    stream(_lines(spark, [(1, 1, FEED_HEADER), (1, 2, _sale(1, 1.0))]), 0)
    stream(_lines(spark, [(20, 2, _sale(20, 2.0)), (20, 3, _sale(2, 5.0))]), 1)
    stream(_lines(spark, [(20, 4, _sale(2, 7.0))]), 2)
    for _ in range(2):
        got = {r.WindowStart.day: (r.Revenue, r.Lines) for r in stream.daily_country_revenue().collect()}
        assert got == {1: (1.0, 1), 2: (12.0, 2), 20: (2.0, 1)}
        # A replay of the last batch changes nothing.
        stream(_lines(spark, [(20, 4, _sale(2, 7.0))]), 2)
    stream(_lines(spark, [(21, 2, _sale(21, 3.0)), (21, 3, _sale(3, 9.0))]), 3)
    assert {r.WindowStart.day for r in stream.closed_days().collect()} == {1, 2}
    assert [r.Revenue for r in stream.daily_country_revenue().collect()] == [1.0, 12.0, 2.0, 3.0]
    assert [r.Revenue for r in stream.late_lines().collect()] == [9.0]


def test_lapse_alerts_come_once_and_only_when_settled(spark, job):
    def sale(month, day, who, value):
        return f"9,A1,RED MUG,1,{month}/{day}/2023 9:00,{value},{who},Albarre"

    stream = job("lapse")
    assert stream.lapse_alerts().count() == 0
    stream(_lines(spark, [(1, 2, sale(1, 1, "a", 5.0)), (1, 3, sale(1, 3, "b", 1.0))]), 0)
    stream(_lines(spark, [(2, 2, sale(4, 12, "b", 2.0))]), 1)
    # What has arrived says that a and b lapsed, but lines of the same delivery could still come.
    assert stream.settled_alerts().count() == 0 and {r.CustomerID for r in stream.lapse_alerts().collect()} == {"a", "b"}
    for _ in range(2):  # the second is a replay
        stream(_lines(spark, [(3, 2, sale(7, 30, "a", 7.0))]), 2)
        got = sorted((r.CustomerID, r.LastPurchase.month, r.RevenueToDate) for r in stream.lapse_alerts().collect())
        assert got == [("a", 1, 5.0), ("b", 1, 1.0), ("b", 4, 3.0)]
        assert {r.LastPurchase.month for r in stream.settled_alerts().collect()} == {1}
    stream(_lines(spark, [(4, 2, sale(12, 30, "c", 1.0)), (5, 2, sale(12, 31, "c", None))]), 3)
    got = sorted((r.CustomerID, r.LastPurchase.month, r.RevenueToDate) for r in stream.settled_alerts().collect())
    assert got == [("a", 1, 5.0), ("a", 7, 12.0), ("b", 1, 1.0), ("b", 4, 3.0)]


def test_taken_keys_are_stored_in_one_file_for_each_day(spark, job):
    stream, key = job("dedup"), "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")
    try:
        stream(_lines(spark, [(day, n, _sale(day, 1.0)) for day in (1, 2, 3) for n in range(2, 40)]), 0)
    finally:
        spark.conf.unset(key)
    files = spark.read.parquet(stream.path("seen")).inputFiles()
    assert len(files) == 3 and stream.deduplicated().count() == 3 * 38
