"""Partial results of the sales reports that can be merged and taken back.

Lines are summed for each product, for each customer of a country and for each invoice of a month. All seven
reports follow from these sums: the number of a country's customers is the number of its sums, so it is
exact. Sums of different lines add up, and what a file added is taken back by subtracting its sums.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import MONEY_SUM_TYPE, pct_change, safe_ratio
from tillroll.operators.ranking import top_k
from tillroll.operators.reports import TOP_K

KEYS = ["Kind", "Key", "Item"]
#: Money in decimals, amounts that decimals cannot hold, the number of these, lines with an amount, lines.
SUMS = ["exact", "rough", "n_rough", "n_valued", "n_lines"]


def partial_sums(facts: DataFrame, by: list[str]) -> DataFrame:
    """The sums of fact rows, for each value of the ``by`` columns."""
    kinds = [("product", F.lit(None), "Description"), ("customer", F.col("Country"), "CustomerID"), ("invoice", F.date_format("InvoiceDate", "yyyy-MM"), "InvoiceNo")]
    entries = F.array(*[F.struct(F.lit(kind).alias("Kind"), key.cast("string").alias("Key"), F.col(item).alias("Item")) for kind, key, item in kinds])
    exact = F.col("Revenue").try_cast(MONEY_SUM_TYPE)
    fits = F.coalesce(F.abs(F.col("Revenue") - exact.cast("double")) <= F.abs("Revenue") * 1e-9, F.lit(False))
    amounts = facts.select(*by, F.inline(entries), "Revenue", F.when(fits, exact).alias("exact"), F.when(~fits, F.col("Revenue")).alias("rough"))
    return amounts.groupBy(*by, *KEYS).agg(
        F.coalesce(F.sum("exact"), F.lit(0)).cast("decimal(38,8)").alias("exact"),
        F.coalesce(F.sum("rough"), F.lit(0.0)).alias("rough"),
        F.count("rough").alias("n_rough"),
        F.count("Revenue").alias("n_valued"),
        F.count("*").alias("n_lines"),
    )


def merged(added: list[DataFrame], taken_back: DataFrame | None = None) -> DataFrame:
    """One set of sums from several, less those taken back."""
    parts = [p.select(*KEYS, *SUMS) for p in added]
    if taken_back is not None:
        parts.append(taken_back.select(*KEYS, *[(-F.col(s)).alias(s) for s in SUMS]))
    total = reduce(DataFrame.union, parts).groupBy(*KEYS).agg(*[F.sum(s).alias(s) for s in SUMS])
    return total.withColumn("exact", F.col("exact").cast("decimal(38,8)")).where("n_lines > 0")


def _revenue() -> Column:
    rough = F.when(F.sum("n_rough") > 0, F.sum("rough")).otherwise(0.0)
    return F.when(F.sum("n_valued") > 0, F.sum("exact").cast("double") + rough).alias("TotalRevenue")


def report_rows(sums: DataFrame) -> DataFrame:
    """The rows of the seven reports: ``Report``, ``Item`` (its key as text, months as yyyy-MM) and
    ``Value`` (its last column)."""
    of = lambda kind, by: sums.where(F.col("Kind") == kind).groupBy(F.col(by).alias("Item"))
    months = of("invoice", "Key").agg(_revenue(), F.count("*").alias("Invoices"))
    countries = of("customer", "Key").agg(_revenue(), F.count("*").alias("UniqueCustomers"))
    before = F.lag("TotalRevenue").over(Window.orderBy(F.asc_nulls_first("Item")))
    value = lambda report, rows, column: rows.select(F.lit(report).alias("Report"), "Item", column.cast("double").alias("Value"))
    revenue = F.col("TotalRevenue")
    return reduce(DataFrame.union, [
        value("monthly_sales", months, revenue),
        value("top_products", top_k(of("product", "Item").agg(_revenue()), "TotalRevenue", "Item", TOP_K), revenue),
        value("country_sales", countries, revenue),
        value("customer_count", countries, F.col("UniqueCustomers")),
        value("avg_order_value", months, safe_ratio("TotalRevenue", "Invoices")),
        value("top_customers", top_k(of("customer", "Item").agg(_revenue()), "TotalRevenue", "Item", TOP_K), revenue),
        value("mom_growth", months, pct_change("TotalRevenue", before)),
    ])
