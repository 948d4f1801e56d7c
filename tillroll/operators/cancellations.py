"""Cancellations: their value against sales per month, cancellation rates and returns per product.

These read raw lines (not the clean facts), since cancellations are what cleaning removes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import invoice_month, invoice_year, parse_invoice_date
from tillroll.functions.money import money_sum
from tillroll.operators.cleaning import CANCEL_PREFIX, is_clean, line_revenue


def _cancel():
    return F.col("InvoiceNo").startswith(CANCEL_PREFIX)


def _months():
    ts = parse_invoice_date("InvoiceDate")
    return [invoice_year(ts).alias("Year"), invoice_month(ts).alias("Month")]


def net_monthly_revenue(raw: DataFrame) -> DataFrame:
    """Gross clean revenue, the (negative) value of cancellation lines, and net, per month."""
    gross = is_clean()
    cancel = F.coalesce(
        F.col("InvoiceNo").isNotNull() & _cancel() & F.col("CustomerID").isNotNull() & (F.col("Quantity") < 0),
        F.lit(False),
    )
    zero = F.lit(0.0)
    return (
        raw.where(gross | cancel)
        .groupBy(*_months())
        .agg(
            F.coalesce(money_sum(F.when(gross, line_revenue())), zero).alias("Gross"),
            F.coalesce(money_sum(F.when(cancel, line_revenue())), zero).alias("Cancelled"),
        )
        .withColumn("Net", F.col("Gross") + F.col("Cancelled"))
        .orderBy(F.asc_nulls_first("Year"), F.asc_nulls_first("Month"))
    )


def cancellation_rates(raw: DataFrame) -> DataFrame:
    """Share of a month's distinct invoices that are cancellations."""
    invoices = (
        raw.where(F.col("InvoiceNo").isNotNull() & F.col("CustomerID").isNotNull())
        .select(*_months(), "InvoiceNo")
        .distinct()
    )
    counted = invoices.groupBy("Year", "Month").agg(
        F.count_if(~_cancel()).alias("Invoices"),
        F.count_if(_cancel()).alias("CancelledInvoices"),
    )
    return counted.withColumn(
        "CancelRatePct",
        F.col("CancelledInvoices") / (F.col("Invoices") + F.col("CancelledInvoices")) * F.lit(100.0),
    ).orderBy(F.asc_nulls_first("Year"), F.asc_nulls_first("Month"))


def returns_by_product(raw: DataFrame) -> DataFrame:
    """Units and value returned per stock code, against units sold, in one pass over the lines."""
    ret = F.coalesce(_cancel() & (F.col("Quantity") < 0), F.lit(False))
    sold = is_clean()
    per_code = (
        raw.where(ret | sold)
        .groupBy("StockCode")
        .agg(
            F.count_if(ret).alias("ReturnLines"),
            (-F.sum(F.when(ret, F.col("Quantity")))).cast("long").alias("ReturnedUnits"),
            (-money_sum(F.when(ret, line_revenue()))).alias("ReturnValue"),
            F.coalesce(F.sum(F.when(sold, F.col("Quantity"))), F.lit(0)).cast("long").alias("SoldUnits"),
        )
    )
    return per_code.where(F.col("ReturnLines") > 0).withColumn(
        "ReturnRatePct", F.try_divide(F.col("ReturnedUnits").cast("double"), F.col("SoldUnits")) * F.lit(100.0)
    )
