"""Chart-ready tables derived from the published reports.

Each table carries what a plotting step needs and nothing to compute: a 'YYYY-MM' period for the
monthly series, a bar position for the top-ten charts (1 for the smallest bar) and display labels.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.labels import count_label, money_label, percent_label, period_label
from tillroll.operators.ranking import bar_order, top_k

def month_order():
    """Year, then Month, ascending, nulls first."""
    return [F.asc_nulls_first("Year"), F.asc_nulls_first("Month")]
BARS = 10


def chart_monthly_revenue(monthly: DataFrame) -> DataFrame:
    return monthly.orderBy(*month_order()).select(
        period_label().alias("Period"),
        "TotalRevenue",
        money_label("TotalRevenue", 0).alias("Label"),
    )


def chart_avg_order_value(aov: DataFrame) -> DataFrame:
    return aov.orderBy(*month_order()).select(
        period_label().alias("Period"),
        "AvgOrderValue",
        money_label("AvgOrderValue", 2).alias("Label"),
    )


def direction(c="MoM_Growth_Pct"):
    """'up' for growth at or above zero, 'down' below it."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col >= 0, F.lit("up")).when(col < 0, F.lit("down"))


def defined_growth(growth: DataFrame) -> DataFrame:
    """Drop months whose growth is undefined (the first month, after a zero month, null totals)."""
    return growth.na.drop(subset=["MoM_Growth_Pct"])


def chart_mom_growth(growth: DataFrame) -> DataFrame:
    """Months with defined growth only."""
    return (
        defined_growth(growth)
        .orderBy(*month_order())
        .select(
            period_label().alias("Period"),
            "MoM_Growth_Pct",
            direction().alias("Direction"),
            percent_label("MoM_Growth_Pct").alias("Label"),
        )
    )


def _bars(ranked: DataFrame, measure: str, key: str, label, k: int = BARS) -> DataFrame:
    top = top_k(ranked, measure, key, k)
    return (
        bar_order(top, measure, key)
        .select("Position", key, measure, label.alias("Label"))
        .orderBy("Position")
    )


def chart_top_products(top_products: DataFrame) -> DataFrame:
    return _bars(top_products, "TotalRevenue", "Description", money_label("TotalRevenue", 0))


def chart_country_revenue(country_sales: DataFrame, k: int = BARS) -> DataFrame:
    return _bars(country_sales, "TotalRevenue", "Country", money_label("TotalRevenue", 0), k)


def chart_customer_count(customer_count: DataFrame, k: int = BARS) -> DataFrame:
    return _bars(customer_count, "UniqueCustomers", "Country", count_label("UniqueCustomers"), k)


def chart_top_customers(top_customers: DataFrame) -> DataFrame:
    return _bars(top_customers, "TotalRevenue", "CustomerID", money_label("TotalRevenue", 0))
