import datetime
import os
import random

from pyspark.sql import functions as F

from tests.conftest import data_root
from tillroll.operators import unusual
from tillroll.plans import calendar, tables


def test_planted_days_are_found(spark):
    daily = unusual.daily_revenue(tables.facts(spark, os.path.join(data_root(), "sf0.1"))).checkpoint()
    for one_in in (300, 500):
        report = unusual.planted_days_found(daily, one_in).first()
        assert report.Planted >= 2 and report.Found == 1 and report.OthersMarked <= 0.03
    days = unusual.unusual_days(daily).toPandas()
    steady = [g for _, g in days.groupby("Market") if len(g) >= 300 and (g.TotalRevenue > 0).mean() >= 0.99]
    assert len(steady) >= 2 and (days.ExpectedRevenue >= 0).all()
    for g in steady:
        assert g.Unusual.mean() <= 0.03
        assert (g.TotalRevenue - g.ExpectedRevenue).abs().sum() < (g.TotalRevenue - g.TotalRevenue.mean()).abs().sum()


def test_one_changed_day(spark):
    """Made-up revenue with a trend and a weekly pattern; one day at a time is changed."""
    rng, start = random.Random(8), datetime.date(2023, 1, 1)
    value = lambda k: (100 + k) * (1.5 if k % 7 == 2 else 1.0) * rng.lognormvariate(0, 0.3)
    rows = [("M", start + datetime.timedelta(days=k), value(k)) for k in range(320)]
    highest = max(r[2] for r in rows)
    for at, planted in ((40, 0.0), (160, 10 * highest), (318, 0.0), (1, 10 * highest)):
        changed = [(m, d, planted if k == at else v) for k, (m, d, v) in enumerate(rows)]
        got = unusual.unusual_days(spark.createDataFrame(changed, "Market string, Day date, TotalRevenue double")).orderBy("Day").collect()
        assert got[at].Unusual and 0 < got[at].ExpectedRevenue < highest
        assert sum(r.Unusual for r in got) <= 0.03 * len(got)


def test_every_day_has_a_row(spark, odd_dir):
    got = calendar.unusual_days(spark, odd_dir)
    facts = tables.facts(spark, odd_dir).where("InvoiceDate IS NOT NULL")
    last = facts.agg(F.max(F.to_date("InvoiceDate"))).first()[0]
    for r in got.groupBy("Market").agg(F.min("Day"), F.max("Day"), F.count("*")).collect():
        assert r[2] == last and r[3] == (r[2] - r[1]).days + 1
    assert abs(got.agg(F.sum("TotalRevenue")).first()[0] / facts.agg(F.sum("Revenue")).first()[0] - 1) < 1e-9
    assert unusual.unusual_days(unusual.daily_revenue(facts.limit(0))).count() == 0
    alone = unusual.unusual_days(spark.createDataFrame([("M", datetime.date(2023, 1, 1), -5.0)], "Market string, Day date, TotalRevenue double")).first()
    assert tuple(alone)[3:] == (0.0, False)
