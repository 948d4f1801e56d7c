"""Joins of the clean lines with the account master and the product catalogue.

Lines are aggregated to the join key (customer, stock code, month) before any join, so the join
sees one row per key rather than every line of a customer that holds a large share of all lines.
The catalogue is broadcast only after its size has been checked; the account master grows with the
data and is joined with a shuffle (adaptive execution splits a skewed key).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import invoice_month, invoice_year
from tillroll.functions.money import money_sum, pct_change
from tillroll.operators.ranking import global_positions, top_k
from tillroll.schema import RAW_COLUMNS


def _months():
    return [invoice_year().alias("Year"), invoice_month().alias("Month")]


def orphan_customers(facts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Customer IDs on clean lines with no account of exactly that text."""
    per = facts.groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("Lines"), money_sum("Revenue").alias("Revenue")
    )
    return per.join(accounts.select("CustomerID"), "CustomerID", "left_anti")


def segment_monthly_sales(facts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Monthly revenue, customers and invoices per account segment (null when no account)."""
    per_invoice = facts.groupBy("CustomerID", "InvoiceNo", *_months()).agg(
        money_sum("Revenue").alias("rev")
    )
    seg = accounts.select("CustomerID", "segment")
    joined = per_invoice.join(seg, "CustomerID", "left")
    return (
        joined.groupBy("segment", "Year", "Month")
        .agg(
            money_sum("rev").alias("TotalRevenue"),
            F.count_distinct("CustomerID").alias("Customers"),
            F.count_distinct("InvoiceNo").alias("Invoices"),
        )
        .orderBy(F.asc_nulls_last("segment"), F.asc_nulls_first("Year"), F.asc_nulls_first("Month"))
    )


def category_monthly_sales(facts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Monthly revenue and units per catalogue category (null when the code is not listed)."""
    per_code = facts.groupBy("StockCode", *_months()).agg(
        money_sum("Revenue").alias("rev"), F.sum("Quantity").alias("units")
    )
    cats = catalog.select("StockCode", "category")
    return (
        per_code.join(cats, "StockCode", "left")
        .groupBy("category", "Year", "Month")
        .agg(money_sum("rev").alias("TotalRevenue"), F.sum("units").cast("long").alias("Units"))
        .orderBy(F.asc_nulls_last("category"), F.asc_nulls_first("Year"), F.asc_nulls_first("Month"))
    )


def catalog_product_revenue(facts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Revenue per stock code under its catalogue name."""
    per_code = facts.groupBy("StockCode").agg(
        money_sum("Revenue").alias("TotalRevenue"),
        F.sum("Quantity").cast("long").alias("Units"),
        F.count_distinct("Description").alias("LineDescriptions"),
    )
    names = catalog.select("StockCode", F.col("Description").alias("CatalogDescription"))
    joined = per_code.join(names, "StockCode", "left").select(
        "StockCode", "CatalogDescription", "TotalRevenue", "Units", "LineDescriptions"
    )
    return top_k(joined, "TotalRevenue", "StockCode")


def price_outliers(clean_raw: DataFrame, catalog: DataFrame, tolerance: float = 0.5) -> DataFrame:
    """Clean lines priced more than ``tolerance`` times the list price away from it."""
    prices = catalog.where(F.col("list_price") > 0).select("StockCode", "list_price")
    joined = clean_raw.join(prices, "StockCode", "inner")
    off = F.abs(F.col("UnitPrice") - F.col("list_price")) > F.lit(tolerance) * F.col("list_price")
    return joined.where(F.col("UnitPrice").isNotNull() & off).select(
        *RAW_COLUMNS, "list_price", (F.col("UnitPrice") / F.col("list_price")).alias("PriceRatio")
    )


def description_variants(raw: DataFrame) -> DataFrame:
    """Stock codes written with two or more description texts on the raw lines."""
    pairs = (
        raw.where(F.col("StockCode").isNotNull() & F.col("Description").isNotNull())
        .groupBy("StockCode", "Description")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per = pairs.groupBy("StockCode").agg(
        F.count(F.lit(1)).alias("Variants"),
        F.array_sort(F.collect_list("Description")).alias("DescriptionList"),
        F.sum("n").alias("Lines"),
    )
    return per.where(F.col("Variants") >= 2)


def account_country_mismatch(facts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Lines naming another country than the customer's account, per country pair."""
    per = (
        facts.where(F.col("Country").isNotNull())
        .groupBy("CustomerID", F.col("Country").alias("LineCountry"))
        .agg(F.count(F.lit(1)).alias("Lines"), money_sum("Revenue").alias("Revenue"))
    )
    acc = accounts.where(F.col("Country").isNotNull()).select(
        "CustomerID", F.col("Country").alias("AccountCountry")
    )
    return (
        per.join(acc, "CustomerID", "inner")
        .where(F.col("AccountCountry") != F.col("LineCountry"))
        .select("CustomerID", "AccountCountry", "LineCountry", "Lines", "Revenue")
    )


def unknown_stock_codes(facts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Stock codes on clean lines missing from the catalogue (a null code is one row)."""
    per = facts.groupBy("StockCode").agg(
        F.count(F.lit(1)).alias("Lines"),
        money_sum("Revenue").alias("Revenue"),
        F.count_distinct("Description").alias("Descriptions"),
    )
    codes = catalog.select("StockCode")
    return per.join(codes, "StockCode", "left_anti")


def customer_lifetime_value(facts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per customer: revenue to date, purchase span, active months, average monthly revenue, and
    the rank by revenue within the account segment (null segment is its own group).

    The rank comes from one distributed global ranking over (segment, revenue, id) minus each
    segment's first position, so a segment holding most customers is never sorted in one task.
    """
    dated = F.col("InvoiceDate").isNotNull()
    per = facts.groupBy("CustomerID").agg(
        money_sum("Revenue").alias("TotalRevenue"),
        F.min(F.when(dated, F.to_date("InvoiceDate"))).alias("FirstPurchase"),
        F.max(F.when(dated, F.to_date("InvoiceDate"))).alias("LastPurchase"),
        F.count_distinct(F.when(dated, invoice_year() * 12 + invoice_month())).alias("ActiveMonths"),
    )
    with_segment = per.join(accounts.select("CustomerID", "segment"), "CustomerID", "left")
    order = [F.asc_nulls_last("segment"), F.desc_nulls_last("TotalRevenue"), F.asc("CustomerID")]
    ranked = global_positions(with_segment, order, "_pos")
    # One row per segment: the position where each segment starts.
    starts = ranked.groupBy(F.col("segment").alias("_segment")).agg(F.min("_pos").alias("_start"))
    return (
        ranked.join(starts, F.col("segment").eqNullSafe(F.col("_segment")), "inner")
        .select(
            "CustomerID",
            "segment",
            "TotalRevenue",
            "FirstPurchase",
            "LastPurchase",
            "ActiveMonths",
            F.try_divide(F.col("TotalRevenue"), F.col("ActiveMonths").cast("double")).alias(
                "AvgMonthlyRevenue"
            ),
            (F.col("_pos") - F.col("_start") + 1).cast("int").alias("SegmentRank"),
        )
    )


def price_changes(facts: DataFrame) -> DataFrame:
    """Months in which a stock code's modal unit price differs from its previous month present.

    The modal price of a (code, month) is the non-null UnitPrice on most clean dated lines, the
    lower price on a tie. Counts per price are aggregated first and the mode is a top-1 per group,
    so a popular code never lands in one task as lines; the change is a lag over that code's
    months (at most one row per month).
    """
    months = [invoice_year().alias("Year"), invoice_month().alias("Month")]
    counted = (
        facts.where(F.col("InvoiceDate").isNotNull() & F.col("UnitPrice").isNotNull())
        .groupBy("StockCode", *months, "UnitPrice")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    by_count = Window.partitionBy("StockCode", "Year", "Month").orderBy(
        F.desc("lines"), F.asc("UnitPrice")
    )
    modal = (
        counted.withColumn("_rank", F.row_number().over(by_count))
        .where(F.col("_rank") == 1)
        .select("StockCode", "Year", "Month", F.col("UnitPrice").alias("ModalPrice"))
    )
    prev = F.lag("ModalPrice").over(Window.partitionBy("StockCode").orderBy("Year", "Month"))
    return (
        modal.withColumn("PrevModalPrice", prev)
        .where(F.col("PrevModalPrice").isNotNull() & (F.col("ModalPrice") != F.col("PrevModalPrice")))
        .select(
            "StockCode",
            "Year",
            "Month",
            "PrevModalPrice",
            "ModalPrice",
            pct_change("ModalPrice", "PrevModalPrice").alias("ChangePct"),
        )
        .orderBy(F.asc_nulls_last("StockCode"), "Year", "Month")
    )
