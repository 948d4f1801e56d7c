"""Calendar breakdowns over clean fact rows: country-months, days, weekday-hours, rolling and
year-over-year views.

Windows here always run over aggregated rows (a country's days or months, a month's years), never
over lines, so their partitions are bounded by the calendar.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import invoice_month, invoice_year
from tillroll.functions.money import money_sum, pct_change


def _months():
    return [invoice_year().alias("Year"), invoice_month().alias("Month")]


def country_monthly_sales(facts: DataFrame) -> DataFrame:
    return (
        facts.groupBy("Country", *_months())
        .agg(
            money_sum("Revenue").alias("TotalRevenue"),
            F.count_distinct("InvoiceNo").alias("Invoices"),
            F.count_distinct("CustomerID").alias("Customers"),
        )
        .orderBy(F.asc_nulls_last("Country"), F.asc_nulls_first("Year"), F.asc_nulls_first("Month"))
    )


def mom_growth_by_country(country_months: DataFrame) -> DataFrame:
    """Growth of each country-month against that country's previous month present."""
    order = [F.asc_nulls_first("Year"), F.asc_nulls_first("Month")]
    prev = F.lag("TotalRevenue").over(Window.partitionBy("Country").orderBy(*order))
    return country_months.select(
        "Country", "Year", "Month", "TotalRevenue", pct_change("TotalRevenue", prev).alias("MoM_Growth_Pct")
    ).orderBy(F.asc_nulls_last("Country"), *order)


def year_over_year_growth(monthly: DataFrame) -> DataFrame:
    """Each dated month against the same month one year earlier (exactly Year - 1)."""
    last_year = Window.partitionBy("Month").orderBy("Year").rangeBetween(-1, -1)
    rows = monthly.where(F.col("Year").isNotNull() & F.col("Month").isNotNull())
    with_prev = rows.withColumn("PrevYearRevenue", F.max("TotalRevenue").over(last_year))
    return with_prev.select(
        "Year",
        "Month",
        "TotalRevenue",
        "PrevYearRevenue",
        pct_change("TotalRevenue", "PrevYearRevenue").alias("YoY_Growth_Pct"),
    ).orderBy("Year", "Month")


def rolling_30day_revenue(facts: DataFrame, days: int = 30) -> DataFrame:
    """Daily revenue per country and its trailing ``days``-calendar-day total."""
    daily = (
        facts.where(F.col("InvoiceDate").isNotNull())
        .groupBy("Country", F.to_date("InvoiceDate").alias("Day"))
        .agg(money_sum("Revenue").alias("rev"))
    )
    trailing = (
        Window.partitionBy("Country")
        .orderBy(F.unix_date(F.col("Day")))
        .rangeBetween(-(days - 1), Window.currentRow)
    )
    return daily.select(
        "Country",
        "Day",
        F.col("rev").alias("DayRevenue"),
        money_sum("rev", over=trailing).alias("Rolling30Revenue"),
    ).orderBy(F.asc_nulls_last("Country"), "Day")


def daily_sales(facts: DataFrame) -> DataFrame:
    return (
        facts.where(F.col("InvoiceDate").isNotNull())
        .groupBy(F.to_date("InvoiceDate").alias("Day"))
        .agg(
            money_sum("Revenue").alias("Revenue"),
            F.count_distinct("InvoiceNo").alias("Invoices"),
            F.count(F.lit(1)).alias("Lines"),
            F.count_distinct("CustomerID").alias("Customers"),
        )
        .orderBy("Day")
    )


def weekday_hour_sales(facts: DataFrame) -> DataFrame:
    """Weekday 1 (Monday) to 7 (Sunday) and hour 0-23 of the wall-clock time."""
    return (
        facts.where(F.col("InvoiceDate").isNotNull())
        .groupBy(
            (F.weekday("InvoiceDate") + 1).cast("int").alias("Weekday"),
            F.hour("InvoiceDate").cast("int").alias("Hour"),
        )
        .agg(
            money_sum("Revenue").alias("Revenue"),
            F.count_distinct("InvoiceNo").alias("Invoices"),
            F.count(F.lit(1)).alias("Lines"),
        )
        .orderBy("Weekday", "Hour")
    )


def product_monthly_sales(facts: DataFrame) -> DataFrame:
    return (
        facts.groupBy("Description", *_months())
        .agg(money_sum("Revenue").alias("TotalRevenue"), F.sum("Quantity").cast("long").alias("Units"))
        .orderBy(F.asc_nulls_last("Description"), F.asc_nulls_first("Year"), F.asc_nulls_first("Month"))
    )


def revenue_change_drivers(facts: DataFrame) -> DataFrame:
    """What changed each month's revenue against the latest earlier month with lines.

    Products (exact stock codes, null being one) sold in only one of the two months are new or dropped.
    For the others, the change splits into units at the earlier price and price at the later units. The
    four parts add up to the change. Only lines with a price and a date count.
    """
    sold = facts.where(F.col("InvoiceDate").isNotNull() & F.col("UnitPrice").isNotNull())
    products = sold.groupBy(F.trunc("InvoiceDate", "month").alias("month"), "StockCode").agg(
        money_sum("Revenue").alias("revenue"), F.sum("Quantity").alias("units")
    )
    months = products.select("month").distinct()
    order = Window.orderBy("month")
    months = months.select("month", F.lag("month").over(order).alias("before"), F.lead("month").over(order).alias("after"))
    # Each product's month counts twice: as the later one of a comparison and as the earlier one of the next.
    sides = F.array(*[F.struct(F.col(of).alias("of"), F.lit(later).alias("later")) for of, later in (("month", True), ("after", False))])
    placed = products.join(months, "month").where("before IS NOT NULL OR after IS NOT NULL")
    placed = placed.select("StockCode", "revenue", "units", "before", F.inline(sides)).where("of IS NOT NULL AND (before IS NOT NULL OR NOT later)")
    side = lambda value, later: F.max(F.when(F.col("later") == later, F.col(value)))
    pairs = placed.groupBy("of", "StockCode").agg(
        side("revenue", True).alias("r1"), side("units", True).alias("u1"), side("revenue", False).alias("r0"), side("units", False).alias("u0")
    )
    r1, u1, r0, u0 = (F.col(c) for c in ("r1", "u1", "r0", "u0"))
    total = lambda value: F.coalesce(F.sum(value), F.lit(0.0))
    return (
        pairs.groupBy(F.year("of").alias("Year"), F.month("of").alias("Month"))
        .agg(
            (total(r1) - total(r0)).alias("RevenueChange"),
            total(F.when(u0.isNull(), r1)).alias("NewProducts"),
            (-total(F.when(u1.isNull(), r0))).alias("DroppedProducts"),
            total((u1 - u0) * (r0 / u0)).alias("UnitsEffect"),
            total((r1 / u1 - r0 / u0) * u1).alias("PriceEffect"),
        )
        .orderBy("Year", "Month")
    )
