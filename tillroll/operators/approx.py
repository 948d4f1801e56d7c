"""Approximate aggregates for large inputs: distinct counts (HyperLogLog++), per-month invoice
value quantiles (Greenwald-Khanna) and heavy-hitter stock codes.

All are single aggregations with map-side partial state of fixed size, so a group holding a third
of the rows costs no more shuffle than any other group.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import invoice_month, invoice_year
from tillroll.functions.money import money_sum

# Relative standard deviations of the sketches: the error bounds asked for are five of them.
COUNTRY_CUSTOMERS_RSD = 0.01
MONTHLY_CUSTOMERS_RSD = 0.004
# Rank accuracy of the quantile sketch: rank error at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_customer_count(facts: DataFrame, rsd: float = COUNTRY_CUSTOMERS_RSD) -> DataFrame:
    return (
        facts.groupBy("Country")
        .agg(F.approx_count_distinct("CustomerID", rsd).cast("double").alias("ApproxCustomers"))
        .orderBy(F.desc("ApproxCustomers"), F.asc_nulls_last("Country"))
    )


def approx_monthly_active_customers(facts: DataFrame, rsd: float = MONTHLY_CUSTOMERS_RSD) -> DataFrame:
    return (
        facts.groupBy(invoice_year().alias("Year"), invoice_month().alias("Month"))
        .agg(F.approx_count_distinct("CustomerID", rsd).cast("double").alias("ApproxCustomers"))
        .orderBy(F.asc_nulls_first("Year"), F.asc_nulls_first("Month"))
    )


def approx_order_value_quantiles(
    facts: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Median and 90th percentile of invoice value per month (values of one invoice in one month)."""
    dated = facts.where(F.col("InvoiceDate").isNotNull())
    values = (
        dated.groupBy(invoice_year().alias("Year"), invoice_month().alias("Month"), "InvoiceNo")
        .agg(money_sum("Revenue").alias("value"))
        .where(F.col("value").isNotNull())
    )
    q = F.percentile_approx("value", [0.5, 0.9], accuracy)
    return (
        values.groupBy("Year", "Month")
        .agg(F.count(F.lit(1)).alias("Invoices"), q.alias("q"))
        .select("Year", "Month", "Invoices", F.col("q")[0].alias("P50"), F.col("q")[1].alias("P90"))
        .orderBy("Year", "Month")
    )


def heavy_hitters(facts: DataFrame, key: str = "StockCode", share: float = 0.01) -> DataFrame:
    """Keys on more than ``share`` of the lines, with their line counts.

    The total is the sum of the per-key counts, as a scalar subquery that reuses their shuffle.
    """
    counted = facts.groupBy(key).agg(F.count(F.lit(1)).alias("EstimatedLines"))
    all_lines = counted.agg(F.sum("EstimatedLines")).scalar()
    return counted.where(F.col("EstimatedLines") > F.lit(share) * all_lines).orderBy(
        F.desc("EstimatedLines"), F.asc_nulls_last(key)
    )
