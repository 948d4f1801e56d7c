"""Matching cancelled lines to the sales they take back.

For each cancellation the latest earlier sale with enough units is wanted. The lines of one customer and
product are swept in time order while a stack holds only the sales that no later one equals or exceeds
in units; a binary search in it answers each cancellation. Lines are dealt to tasks by ranges of
customer, product and time, so a large account is split. What a task cannot settle for the product it
starts in, and the stack of the one it ends in, meet in a second, much smaller sweep.
"""

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_invoice_date
from tillroll.operators.cleaning import clean_lines, is_cancellation
from tillroll.sources.workspace import checkpoint_root

KEY = ["CustomerID", "StockCode"]
ORDER = [*KEY, "micros", "cancels", "InvoiceNo"]
SWEPT = "InvoiceNo string, CustomerID string, StockCode string, Quantity int, UnitPrice double, micros long, cancels boolean, SaleInvoiceNo string, sale_micros long, open boolean"


def _sweep(last: bool):
    """Adds the sale of each cancellation. Unless this is the ``last`` sweep, ``open`` marks
    cancellations that an earlier task may settle, and sales that a later task may need."""
    names = [field.split()[0] for field in SWEPT.split(", ")]
    schema = pa.schema([(n, t) for n, t in zip(names, [pa.string()] * 3 + [pa.int32(), pa.float64(), pa.int64(), pa.bool_(), pa.string(), pa.int64(), pa.bool_()])])

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, started_here = None, last
        units: list[int] = []  # negative, so that the list ascends; the latest sale is at the end
        sales: list[tuple] = []
        for rows in batches:
            out = []
            for row in zip(*(rows.column(n).to_pylist() for n in names[:7])):
                invoice, customer, code, quantity, _, micros, cancels = row
                if (customer, code) != key:
                    started_here = last or key is not None
                    key, units, sales = (customer, code), [], []
                if cancels:
                    at = bisect_right(units, quantity) - 1
                    sale = (sales[at][0], sales[at][5]) if at >= 0 else (None, None)
                    out.append((*row, *sale, at < 0 and not started_here))
                else:
                    while units and units[-1] >= -quantity:
                        units.pop()
                        sales.pop()
                    units.append(-quantity)
                    sales.append(row)
            if out:
                yield batch(out)
        if sales and not last:
            yield batch([(*row, None, None, True) for row in sales])

    return sweep


def match_cancellations(raw: DataFrame) -> DataFrame:
    """One row per cancelled line of a known customer, with the sale it takes back.

    The sale is the latest clean line of the same customer and product that is not after the
    cancellation and has at least its units; at the same time, that with the greatest invoice number.
    The sale's columns are null without one, and for lines without a product or a readable time.
    """
    checkpoint_root(raw.sparkSession)
    columns = ["InvoiceNo", "CustomerID", "StockCode", "Quantity", "UnitPrice", F.unix_micros(parse_invoice_date("InvoiceDate")).alias("micros")]
    placed = F.col("StockCode").isNotNull() & F.col("micros").isNotNull()
    cancelled = raw.where(is_cancellation() & (F.col("Quantity") < 0) & F.col("CustomerID").isNotNull()).select(*columns, F.lit(True).alias("cancels"))
    asked = cancelled.where(placed)
    sold = clean_lines(raw).select(*columns, F.lit(False).alias("cancels")).where(placed)
    sold = sold.join(asked.select(*KEY).distinct(), KEY, "left_semi").select(*asked.columns)

    def swept(rows: DataFrame, last: bool) -> DataFrame:
        return rows.sortWithinPartitions(*ORDER).mapInArrow(_sweep(last), SWEPT)

    first = swept(sold.union(asked).repartitionByRange(*ORDER), last=False).checkpoint()
    second = swept(first.where("open").select(*asked.columns).repartition(*KEY), last=True)
    nothing = cancelled.where(~placed).select("*", F.lit(None).alias("SaleInvoiceNo"), F.lit(None).alias("sale_micros"), F.lit(False).alias("open"))
    cancel_time, sale_time = F.timestamp_micros("micros"), F.timestamp_micros("sale_micros")
    return first.where("NOT open").union(second).union(nothing).select(
        "InvoiceNo", "CustomerID", "StockCode", "Quantity", "UnitPrice",
        cancel_time.alias("CancelTime"), "SaleInvoiceNo", sale_time.alias("SaleTime"),
        F.date_diff(cancel_time.cast("date"), sale_time.cast("date")).alias("DaysToCancel"),
    )
