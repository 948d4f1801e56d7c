"""Cleaning raw invoice lines into facts, and accounting for what cleaning drops.

A raw line is clean when its InvoiceNo is present and does not start with an upper-case 'C'
(a cancellation; a lower-case 'c' is kept), its Quantity is above zero and it has a CustomerID.
Nothing else is checked: repeated lines all stay, and zero, negative or null prices pass.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_invoice_date
from tillroll.functions.money import money_sum
from tillroll.schema import FACT_COLUMNS, RAW_COLUMNS

CANCEL_PREFIX = "C"

# Reasons a raw line is dropped, in the order they are tested.
REJECTION_REASONS = ["no_invoice", "cancelled", "bad_quantity", "no_customer"]


def is_cancellation(prefix: str = CANCEL_PREFIX) -> Column:
    return F.col("InvoiceNo").startswith(prefix)


def is_clean(prefix: str = CANCEL_PREFIX) -> Column:
    """True exactly for lines that survive cleaning (never null)."""
    return F.coalesce(
        F.col("InvoiceNo").isNotNull()
        & ~is_cancellation(prefix)
        & (F.col("Quantity") > 0)
        & F.col("CustomerID").isNotNull(),
        F.lit(False),
    )


def drop_cancelled(df: DataFrame, prefix: str = CANCEL_PREFIX) -> DataFrame:
    """Drop cancellations; a null InvoiceNo is dropped too."""
    return df.where(F.col("InvoiceNo").isNotNull() & ~is_cancellation(prefix))


def positive_quantity(df: DataFrame) -> DataFrame:
    return df.where(F.col("Quantity") > 0)


def known_customer(df: DataFrame) -> DataFrame:
    return df.where(F.col("CustomerID").isNotNull())


def clean_lines(raw: DataFrame, prefix: str = CANCEL_PREFIX) -> DataFrame:
    """The three cleaning filters; they merge into one predicate pushed to the scan."""
    return known_customer(positive_quantity(drop_cancelled(raw, prefix)))


def line_revenue(c_qty="Quantity", c_price="UnitPrice") -> Column:
    """Quantity times unit price, null when either is null."""
    return F.col(c_qty) * F.col(c_price)


def to_facts(clean: DataFrame, keep: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Type the date and add Revenue; Country goes last. Input must already be clean.

    ``keep`` names extra columns (such as a file name and line number) to carry in front.
    """
    return clean.select(
        *keep,
        *[
            parse_invoice_date("InvoiceDate").alias("InvoiceDate")
            if c == "InvoiceDate"
            else line_revenue().alias("Revenue")
            if c == "Revenue"
            else F.col(c)
            for c in FACT_COLUMNS
        ]
    )


def fact_lines(raw: DataFrame) -> DataFrame:
    """Raw lines to clean fact rows."""
    return to_facts(clean_lines(raw))


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """One row: all raw rows and the clean ones, counted in a single scan."""
    return raw.agg(
        F.count(F.lit(1)).alias("RawRows"),
        F.count_if(is_clean()).alias("CleanRows"),
    )


def rejection_reason() -> Column:
    """The first cleaning rule a raw line fails, or null for a clean line."""
    inv, qty, cust = F.col("InvoiceNo"), F.col("Quantity"), F.col("CustomerID")
    return (
        F.when(inv.isNull(), F.lit("no_invoice"))
        .when(inv.startswith(CANCEL_PREFIX), F.lit("cancelled"))
        .when(qty.isNull() | (qty <= 0), F.lit("bad_quantity"))
        .when(cust.isNull(), F.lit("no_customer"))
    )


def rejected_lines(raw: DataFrame) -> DataFrame:
    """Raw lines that cleaning drops, unchanged, each with the first rule it fails."""
    return raw.select(*RAW_COLUMNS, rejection_reason().alias("Reason")).where(
        F.col("Reason").isNotNull()
    )


def rejection_counts(raw: DataFrame) -> DataFrame:
    """Dropped rows and their raw value per rule."""
    return (
        rejected_lines(raw)
        .groupBy("Reason")
        .agg(F.count(F.lit(1)).alias("Rows"), money_sum(line_revenue()).alias("RawValue"))
        .orderBy("Reason")
    )


def dedup_lines(raw: DataFrame) -> DataFrame:
    """One row per distinct raw line (nulls equal), with the number of copies.

    Few lines repeat, so counting them before the shuffle would only hold nearly every line of a file
    split in memory.
    """
    return raw.repartition(*RAW_COLUMNS).groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("Copies"))


def date_parse_failures(clean: DataFrame) -> DataFrame:
    """Date texts of clean raw lines that the date rule cannot read, with lines and revenue."""
    return (
        clean.where(parse_invoice_date("InvoiceDate").isNull())
        .groupBy("InvoiceDate")
        .agg(F.count(F.lit(1)).alias("Lines"), money_sum(line_revenue()).alias("Revenue"))
        .orderBy(F.desc("Lines"), F.asc_nulls_first("InvoiceDate"))
    )
