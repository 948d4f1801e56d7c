"""Column functions: the date rule, CSV field splitting and money sums."""

import datetime
import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.functions.csvline import raw_fields, typed_raw_columns
from tillroll.functions.dates import parse_invoice_date, parse_invoice_date_utc
from tillroll.functions.money import money_sum


def test_date_rule(spark):
    texts = [
        ("1/2/2021 8:05", datetime.datetime(2021, 1, 2, 8, 5)),
        ("01/02/2021 08:05", datetime.datetime(2021, 1, 2, 8, 5)),
        ("12/31/2020 23:59", datetime.datetime(2020, 12, 31, 23, 59)),
        ("1/2/21 8:05", None),
        ("1/2/2021 8:05:00", None),
        ("2/30/2021 8:05", None),
        ("13/1/2021 8:05", None),
        (" 1/2/2021 8:05", None),
        ("1/2/2021 8:05 ", None),
        ("001/2/2021 8:05", None),
        ("1/2/20210 8:05", None),
        ("1/2/2021 24:00", None),
        ("2021-01-02 08:05:00", None),
        ("1/2/2021 8:05\n", None),
        (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in texts], "s string")
    got = [r[0] for r in df.select(parse_invoice_date("s")).collect()]
    assert got == [e for _, e in texts]
    utc = [r[0] for r in df.select(parse_invoice_date_utc("s")).collect()]
    assert utc == [e for _, e in texts]


def test_utc_rule_ignores_session_zone(spark):
    df = spark.createDataFrame([("7/1/2021 8:05",), ("1/2/2021 8:05",)], "s string")
    epoch = datetime.datetime(1970, 1, 1)
    expected = [
        int((datetime.datetime(2021, 7, 1, 8, 5) - epoch).total_seconds()) * 1_000_000,
        int((datetime.datetime(2021, 1, 2, 8, 5) - epoch).total_seconds()) * 1_000_000,
    ]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = [r[0] for r in df.select(F.unix_micros(parse_invoice_date_utc("s"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == expected


def test_csv_fields(spark):
    # Invented lines covering quoting, short and long rows and text in number fields.
    lines = [
        ('1,A,"CARD , BLUE",4,1/1/2021 8:00,2.5,7,X', ("1", "A", "CARD , BLUE", 4, "1/1/2021 8:00", 2.5, "7", "X")),
        ('1,A,"TRAY 7"" WIDE",1,d,0.001,7,X', ("1", "A", 'TRAY 7" WIDE', 1, "d", 0.001, "7", "X")),
        ("1,A,B,12 pcs,d,x,7", ("1", "A", "B", None, "d", None, "7", None)),
        ("1,A,B,2,d,1,7,X,extra", ("1", "A", "B", 2, "d", 1.0, "7", "X")),
        ('1,A,"open quote, runs on', ("1", "A", "open quote, runs on", None, None, None, None, None)),
        (",,,,,,,", (None,) * 8),
        ('1,A,"",2, d ,1.0,,x', ("1", "A", None, 2, " d ", 1.0, None, "x")),
        ("1,A,B, 2,d,+1.5,7,X", ("1", "A", "B", None, "d", 1.5, "7", "X")),
        ('a"b,c"d,e', ('ab,cd', "e", None, None, None, None, None, None)),
    ]
    df = spark.createDataFrame([(s,) for s, _ in lines], "line string")
    got = [tuple(r) for r in df.select(*typed_raw_columns(raw_fields(F.col("line")))).collect()]
    assert got == [e for _, e in lines]


def test_money_sum_is_exact_and_order_free(spark):
    vals = [(0.1,), (0.2,), (0.3,), (-0.6,), (None,)]
    df = spark.createDataFrame(vals, "v double")
    assert df.agg(money_sum("v")).first()[0] == 0.0
    assert df.repartition(3).agg(money_sum("v")).first()[0] == 0.0
    assert spark.createDataFrame([(None,)], "v double").agg(money_sum("v")).first()[0] is None


@pytest.mark.parametrize(
    "amounts", [[1.0, 2e20], [4e-9] * 10, [1.0, math.inf], [1.0, math.nan], [0.25, -1e-12, 3e300], [5.0, None, 7.5]]
)
def test_money_sum_counts_every_amount(spark, amounts):
    expected = pytest.approx(sum(a for a in amounts if a is not None), rel=1e-9, abs=0, nan_ok=True)
    df = spark.createDataFrame([(k % 2, a) for k, a in enumerate(amounts)], "k int, v double")
    assert df.agg(money_sum("v")).first()[0] == expected
    assert df.groupBy("k").agg(money_sum("v").alias("v")).agg(money_sum("v")).first()[0] == expected
    assert df.select(money_sum("v", over=Window.partitionBy())).first()[0] == expected


def test_strict_date_rule_raises_on_bad_text(spark):
    df = spark.createDataFrame([("1/2/2021 8:05",), ("2021-01-02 08:05",)], "s string")
    ansi = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        with pytest.raises(Exception):
            df.select(parse_invoice_date("s", strict=True)).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", ansi)
    iso = [r[0] for r in df.select(parse_invoice_date("s", fmt="yyyy-MM-dd HH:mm")).collect()]
    assert iso == [None, datetime.datetime(2021, 1, 2, 8, 5)]


def test_session_sizing(spark, data_dir):
    from tillroll.session import input_bytes, settings_for

    assert input_bytes(spark, data_dir) > 0
    big = settings_for(100 * 1024**4)
    assert int(big["spark.sql.shuffle.partitions"]) == 409600
    assert settings_for(1)["spark.sql.shuffle.partitions"] == "200"
