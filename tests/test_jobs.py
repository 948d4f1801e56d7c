"""Ingest, publish and chart jobs: round trips through storage, overwrite, and edge rows."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches
from tillroll.plans import publish
from tillroll.sources.reports import export_csv, read_report_csv

# Invented shop lines. The first eleven survive cleaning; each of the last six fails one rule.
EDGE_CSV = '''InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country
100001,A1,RED MUG,2,12/1/2020 8:05,5.00,00001,North Isle
100001,B2,"CARD , BLUE",4,12/1/2020 8:05,2.50,00001,North Isle
100001,B2,"CARD , BLUE",4,12/1/2020 8:05,2.50,00001,North Isle
100002,A9,RED MUG,2,12/31/2020 23:59,5.00,00002,Southland
100002,C3,Red Mug,1,1/1/2021 0:00,20.00,00002,Southland
c100003,D4,,3,1/15/2021 10:30,20.00,00001,Southland
100004,E5,FREE SAMPLE,1,3/2/2021 9:00,0.00,00003,
100005,F6,"TRAY 7"" WIDE",1,4/2/2021 9:00,0.001,00003,North Isle
100006,G7,NO PRICE,1,4/3/2021 9:00,,00004,North Isle
100007,H8,BAD DATE,1,2021-04-05 09:00,7.00,00004,North Isle
100008,J9,ADJUSTMENT,1,5/1/2021 9:00,-3.00,00005,North Isle
C100009,A1,RED MUG,2,1/5/2021 9:00,5.00,00001,North Isle
,A1,RED MUG,2,1/5/2021 9:00,5.00,00001,North Isle
100010,A1,RED MUG,0,1/5/2021 9:00,5.00,00001,North Isle
100011,A1,RED MUG,-1,1/5/2021 9:00,5.00,00001,North Isle
100012,A1,RED MUG,2.5,1/5/2021 9:00,5.00,00001,North Isle
100013,A1,RED MUG,2,1/5/2021 9:00,5.00,,North Isle
'''


def test_label_rounding(spark):
    df = spark.createDataFrame([(2.5,), (-1234.5,), (2.675,), (0.25,), (None,)], "v double")
    from tillroll.functions.labels import money_label, percent_label

    got = df.select(money_label("v", 0), money_label("v", 2), percent_label("v")).collect()
    assert [tuple(r) for r in got] == [
        ("£2", "£2.50", "2.5%"),
        ("£-1,234", "£-1,234.50", "-1234.5%"),
        ("£3", "£2.67", "2.7%"),
        ("£0", "£0.25", "0.2%"),
        (None, None, None),
    ]


def test_report_csv_keeps_line_breaks(spark):
    """Invented descriptions with a line break and quotes."""
    rows = [('MUG\nRED, "BIG"', 2.0), (" TRAY ", 1.0), (None, None)]
    path = tempfile.mkdtemp(prefix="csv-") + "/t"
    df = spark.createDataFrame(rows, "Description string, TotalRevenue double")
    export_csv(df, path, [F.desc_nulls_last("TotalRevenue")])
    assert [tuple(r) for r in read_report_csv(spark, path, df.schema).collect()] == rows


def test_publish_and_chart_counts(spark, data_dir):
    counts = {r.report: r.row_count for r in publish.publish_reports(spark, data_dir).collect()}
    assert counts["top_products"] == 10 and counts["top_customers"] == 10
    assert counts["monthly_sales"] == counts["mom_growth"] == counts["avg_order_value"]
    charts_ = {r.chart: r.row_count for r in publish.build_chart_tables(spark, data_dir).collect()}
    assert charts_["chart_monthly_revenue"] == counts["monthly_sales"]
    assert charts_["chart_top_products"] == 10
