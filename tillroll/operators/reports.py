"""The sales reports over clean fact rows, and breakdowns that reconcile with them.

Every report takes fact rows (the output of ``cleaning.fact_lines`` or the stored fact table):
InvoiceNo, StockCode, Description, Quantity, InvoiceDate (timestamp), UnitPrice, CustomerID,
Revenue, Country. Groups use the exact stored text, so case, spaces and Unicode form matter and a
null key is its own group. Money sums are order-independent (see ``functions.money``).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import invoice_month, invoice_year
from tillroll.functions.money import money_sum, pct_change, safe_ratio
from tillroll.operators.ranking import top_k

def month_order():
    """Year, then Month, ascending, nulls first."""
    return [F.asc_nulls_first("Year"), F.asc_nulls_first("Month")]
TOP_K = 10


def _month_keys():
    return [invoice_year().alias("Year"), invoice_month().alias("Month")]


def monthly_sales(facts: DataFrame) -> DataFrame:
    """Revenue per calendar month; undated lines form one row with null Year and Month, first."""
    return (
        facts.groupBy(*_month_keys())
        .agg(money_sum("Revenue").alias("TotalRevenue"))
        .orderBy(*month_order())
    )


def revenue_by(facts: DataFrame, key: str) -> DataFrame:
    """Revenue per exact value of one column (null is a group)."""
    return facts.groupBy(key).agg(money_sum("Revenue").alias("TotalRevenue"))


def top_products(facts: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k descriptions with most revenue."""
    return top_k(revenue_by(facts, "Description"), "TotalRevenue", "Description", k)


def country_sales(facts: DataFrame) -> DataFrame:
    """Revenue per country, all countries, largest first."""
    return top_k(revenue_by(facts, "Country"), "TotalRevenue", "Country")


def customer_count(facts: DataFrame, by: str = "Country") -> DataFrame:
    """Exact distinct customers per country; someone seen in two countries counts in both."""
    counted = facts.groupBy(by).agg(F.count_distinct("CustomerID").alias("UniqueCustomers"))
    return top_k(counted, "UniqueCustomers", by)


def avg_order_value(facts: DataFrame) -> DataFrame:
    """A month's revenue over its number of distinct invoices (not the mean line value)."""
    return (
        facts.groupBy(*_month_keys())
        .agg(
            safe_ratio(money_sum("Revenue"), F.count_distinct("InvoiceNo")).alias("AvgOrderValue")
        )
        .orderBy(*month_order())
    )


def top_customers(facts: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k customers with most revenue across all countries."""
    return top_k(revenue_by(facts, "CustomerID"), "TotalRevenue", "CustomerID", k)


def mom_growth(monthly: DataFrame, drop_undated: bool = False) -> DataFrame:
    """Growth of each monthly row against the row before it; missing months are not filled.

    The window has no partition key: it runs over the monthly rows only, never over lines.
    """
    if drop_undated:
        monthly = monthly.where(F.col("Year").isNotNull())
    prev = F.lag("TotalRevenue", 1).over(Window.orderBy(*month_order()))
    return monthly.select(
        "Year", "Month", "TotalRevenue", pct_change("TotalRevenue", prev).alias("MoM_Growth_Pct")
    ).orderBy(*month_order())


def product_revenue(facts: DataFrame) -> DataFrame:
    """Revenue, units and lines per description, every description, ranked."""
    agg = facts.groupBy("Description").agg(
        money_sum("Revenue").alias("TotalRevenue"),
        F.sum("Quantity").cast("long").alias("Units"),
        F.count(F.lit(1)).alias("Lines"),
    )
    return top_k(agg, "TotalRevenue", "Description")


def customer_revenue(facts: DataFrame) -> DataFrame:
    """Revenue, distinct invoices and lines per customer, every customer, ranked."""
    agg = facts.groupBy("CustomerID").agg(
        money_sum("Revenue").alias("TotalRevenue"),
        F.count_distinct("InvoiceNo").alias("Invoices"),
        F.count(F.lit(1)).alias("Lines"),
    )
    return top_k(agg, "TotalRevenue", "CustomerID")


def stock_code_revenue(facts: DataFrame) -> DataFrame:
    """Revenue and lines per exact stock code, with the distinct descriptions it carries."""
    agg = facts.groupBy("StockCode").agg(
        money_sum("Revenue").alias("TotalRevenue"),
        F.count(F.lit(1)).alias("Lines"),
        F.count_distinct("Description").alias("Descriptions"),
    )
    return top_k(agg, "TotalRevenue", "StockCode")


def country_revenue_share(country_totals: DataFrame) -> DataFrame:
    """Each country's share of all revenue and the running share down the ranking.

    Input is ``country_sales``: one row per country, so the unpartitioned windows stay small.
    """
    order = [F.desc_nulls_last("TotalRevenue"), F.asc_nulls_last("Country")]
    total = F.sum("TotalRevenue").over(Window.partitionBy())
    shares = country_totals.withColumn(
        "SharePct", F.try_divide(F.col("TotalRevenue"), total) * F.lit(100.0)
    )
    running = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return shares.withColumn("CumulativePct", F.sum("SharePct").over(running)).orderBy(*order)


def report_reconciliation(facts: DataFrame) -> DataFrame:
    """Grand totals of the monthly, country, product and customer breakdowns, in one scan.

    One grouping-sets aggregate computes all four breakdowns plus the per-invoice groups; a
    second, global aggregate sums each breakdown, so the lines are read and shuffled once.
    """
    keyed = facts.select(
        invoice_year().alias("Year"),
        invoice_month().alias("Month"),
        "Country",
        "Description",
        "CustomerID",
        "InvoiceNo",
        "Revenue",
    )
    sets = [
        [F.col("Year"), F.col("Month")],
        [F.col("Country")],
        [F.col("Description")],
        [F.col("CustomerID")],
        [F.col("InvoiceNo")],
    ]
    groups = keyed.groupingSets(
        sets, "Year", "Month", "Country", "Description", "CustomerID", "InvoiceNo"
    ).agg(
        F.grouping_id().alias("gid"),
        money_sum("Revenue").alias("TotalRevenue"),
        F.count(F.lit(1)).alias("Lines"),
    )
    # grouping_id bits follow the column list; a set's id has zeros exactly at its own columns.
    cols = ["Year", "Month", "Country", "Description", "CustomerID", "InvoiceNo"]

    def gid_of(members):
        return sum(1 << (len(cols) - 1 - i) for i, c in enumerate(cols) if c not in members)

    def total_of(members):
        return money_sum(F.when(F.col("gid") == gid_of(members), F.col("TotalRevenue")))

    return groups.agg(
        total_of(["Year", "Month"]).alias("MonthlyTotal"),
        total_of(["Country"]).alias("CountryTotal"),
        total_of(["Description"]).alias("ProductTotal"),
        total_of(["CustomerID"]).alias("CustomerTotal"),
        F.count_if(F.col("gid") == gid_of(["InvoiceNo"])).alias("Invoices"),
        F.coalesce(
            F.sum(F.when(F.col("gid") == gid_of(["Country"]), F.col("Lines"))), F.lit(0)
        ).cast("long").alias("CleanRows"),
    )
