"""Products that customers buy one after another on later visits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.patterns import frequent_patterns


def purchase_sequences(facts: DataFrame, least: float = 0.05) -> DataFrame:
    """Sequences of two or more stock codes that at least the share ``least`` of all customers bought
    in order, each on a later day than the one before, with their ``Customers`` and ``Support``.

    Only lines with a code and a date count. Repeated lines change nothing.
    """
    bought = facts.where("StockCode IS NOT NULL AND InvoiceDate IS NOT NULL")
    day = F.datediff(F.to_date("InvoiceDate"), F.lit("0001-01-01").cast("date")).cast("long")
    found, customers = frequent_patterns(bought, "CustomerID", "StockCode", least, day)
    rows = [([*items], n, n / customers) for items, n in found.items() if len(items) > 1]
    return facts.sparkSession.createDataFrame(rows, "Items array<string>, Customers long, Support double")
