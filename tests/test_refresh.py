"""Refreshed reports against reports computed afresh."""

import pytest
from pyspark.sql import functions as F

from tillroll.operators import feed, reports
from tillroll.plans import refresh, tables
from tillroll.sources.versions import latest_version


def afresh(lines):
    facts = feed.feed_facts(feed.parse_lines(feed.latest_deliveries(lines), ["file_name"]), [])
    monthly = reports.monthly_sales(facts)
    made = {
        "monthly_sales": monthly,
        "top_products": reports.top_products(facts),
        "country_sales": reports.country_sales(facts),
        "customer_count": reports.customer_count(facts),
        "avg_order_value": reports.avg_order_value(facts),
        "top_customers": reports.top_customers(facts),
        "mom_growth": reports.mom_growth(monthly),
    }
    out = {}
    for name, df in made.items():
        for r in df.collect():
            month = None if "Month" not in df.columns or r.Year is None else f"{r.Year:04d}-{r.Month:02d}"
            out[name, month if "Month" in df.columns else r[0]] = r[-1]
    return out


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_every_refresh_equals_a_recompute(spark, request, tmp_path, folder):
    lines = tables.line_files(spark, request.getfixturevalue(folder))
    assert lines.select("file_name", "arrived_at").distinct().count() > lines.select("file_name").distinct().count()
    times = sorted(r[0] for r in lines.select("arrived_at").distinct().collect())
    root = str(tmp_path)
    for until in (times[len(times) // 2], times[-1]):
        arrived = lines.where(F.col("arrived_at") <= F.lit(until))
        assert refresh.refresh(spark, arrived, root)
        got = {(r.Report, r.Item): r.Value for r in refresh.read_reports(spark, root).collect()}
        expected = afresh(arrived)
        assert set(got) == set(expected)
        assert all(got[k] == pytest.approx(v, rel=1e-9) if v is not None else got[k] is None for k, v in expected.items())
    version = latest_version(spark, root)
    assert not refresh.refresh(spark, lines, root) and latest_version(spark, root) == version


def test_several_refreshes_equal_one(spark, small_dir):
    once, thrice = (sorted(map(str, refresh.refresh_reports(spark, small_dir, n).collect())) for n in (1, 3))
    assert once == thrice
