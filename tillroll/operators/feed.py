"""The delivered-file feed: stored CSV lines of store uploads, parsed into raw invoice lines.

A delivery is one (file_name, arrived_at). The same file may be delivered again later, and a
stored row may appear twice; rows equal in (arrived_at, file_name, line_no) are copies.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.csvline import (
    decimal_number,
    field_count,
    field_texts,
    raw_fields,
    strip_trailing_cr,
    typed_raw_columns,
    whole_int,
)
from tillroll.functions.dates import invoice_month, invoice_year, parse_invoice_date_utc
from tillroll.functions.money import money_sum
from tillroll.operators.cleaning import clean_lines, to_facts
from tillroll.schema import FEED_HEADER, RAW_COLUMNS

KEY = ["file_name", "line_no"]


def with_text(feed: DataFrame) -> DataFrame:
    """Add ``text``: the stored line without one trailing carriage return."""
    return feed.withColumn("text", strip_trailing_cr("line"))


def is_data_line():
    """Not the header line and not empty."""
    return (F.col("line_no") != 1) & (F.col("text") != F.lit(""))


def with_fields(rows: DataFrame) -> DataFrame:
    """Add ``_fields``: the field texts of ``text``.

    Exploding an array of one element keeps the optimizer from repeating the split in every
    expression and filter that uses a field.
    """
    return rows.select("*", F.explode(F.array(raw_fields(F.col("text")))).alias("_fields"))


def parse_lines(feed: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Data lines split into the eight raw columns, bound by position, InvoiceDate still text."""
    carry = carry if carry is not None else ["file_name", "arrived_at", "line_no"]
    split = with_fields(with_text(feed).where(is_data_line()))
    return split.select(*carry, *typed_raw_columns(F.col("_fields")))


def latest_deliveries(feed: DataFrame) -> DataFrame:
    """Rows of each file's latest delivery, one per (file_name, line_no).

    The latest arrival per file comes from a partial aggregate, and rows are kept with a semi-join
    on (file_name, arrived_at), so even a file holding a large share of all rows is split over
    many tasks.
    """
    latest = feed.groupBy("file_name").agg(F.max("arrived_at").alias("arrived_at"))
    return feed.join(latest, ["file_name", "arrived_at"], "left_semi").dropDuplicates(KEY)


def feed_facts(parsed: DataFrame, carry: list[str]) -> DataFrame:
    """Clean, typed fact rows of parsed feed lines, with the ``carry`` columns in front."""
    return to_facts(clean_lines(parsed), keep=carry)


def delivery_audit(feed: DataFrame) -> DataFrame:
    """Per delivery: its number for the file, header check, data and malformed lines, and lag.

    Stored copies count once. The lag is the arrival time minus the newest invoice time on the
    file, with invoice wall-clock times read as UTC.
    """
    rows = with_fields(with_text(feed.dropDuplicates(["file_name", "arrived_at", "line_no"])))
    texts = field_texts(F.col("_fields"))
    qty, price, date = texts[3], texts[5], texts[4]
    malformed = (
        (field_count(F.col("text")) != len(RAW_COLUMNS))
        | (qty.isNotNull() & whole_int(qty).isNull())
        | (price.isNotNull() & decimal_number(price).isNull())
    )
    data = is_data_line()
    per = rows.groupBy("file_name", "arrived_at").agg(
        F.coalesce(
            F.max(F.when(F.col("line_no") == 1, F.col("text") == F.lit(FEED_HEADER))), F.lit(False)
        ).alias("HeaderOk"),
        F.count_if(data).alias("DataLines"),
        F.count_if(data & malformed).alias("BadLines"),
        F.max(F.when(data, parse_invoice_date_utc(date))).alias("LatestInvoiceTime"),
    )
    delivery = F.dense_rank().over(Window.partitionBy("file_name").orderBy("arrived_at"))
    lag_hours = (F.unix_micros("arrived_at") - F.unix_micros("LatestInvoiceTime")) / F.lit(3.6e9)
    return per.select(
        "file_name",
        "arrived_at",
        delivery.cast("int").alias("Delivery"),
        "HeaderOk",
        "DataLines",
        "BadLines",
        "LatestInvoiceTime",
        lag_hours.alias("LagHours"),
    )


def late_file_summary(feed: DataFrame, late_days: int = 2) -> DataFrame:
    """Per store and month of the upload day: files, re-deliveries and files whose first delivery
    landed more than ``late_days`` days after their day ended (UTC).

    Store and day come from the file name (``storeNNN`` and the ``yyyy/MM/dd`` folder); files
    without them form null groups. Deliveries are distinct (file_name, arrived_at) pairs.
    """
    deliveries = feed.select("file_name", "arrived_at").distinct()
    per_file = deliveries.groupBy("file_name").agg(
        F.min("arrived_at").alias("first_at"), F.count(F.lit(1)).alias("deliveries")
    )
    day_text = F.regexp_extract("file_name", r"(\d{4}/\d{2}/\d{2})", 1)
    day = F.when(day_text != "", F.try_to_timestamp(day_text, F.lit("yyyy/MM/dd"))).cast("date")
    store = F.regexp_extract("file_name", r"store(\d+)", 1)
    day_end_micros = (F.unix_date(F.col("day")) + 1).cast("long") * F.lit(86_400_000_000)
    late = (F.unix_micros("first_at") - day_end_micros) > F.lit(late_days * 86_400_000_000)
    placed = per_file.select(
        F.when(store != "", store).alias("Store"),
        F.col("deliveries"),
        "first_at",
        day.alias("day"),
    )
    return (
        placed.groupBy(
            "Store",
            F.year("day").cast("int").alias("Year"),
            F.month("day").cast("int").alias("Month"),
        )
        .agg(
            F.count(F.lit(1)).alias("Files"),
            (F.sum("deliveries") - F.count(F.lit(1))).alias("Redeliveries"),
            F.count_if(F.coalesce(late, F.lit(False))).alias("LateFiles"),
        )
        .withColumn("LateSharePct", F.col("LateFiles") / F.col("Files") * F.lit(100.0))
        .orderBy(F.asc_nulls_last("Store"), F.asc_nulls_first("Year"), F.asc_nulls_first("Month"))
    )


def store_day_completeness(feed: DataFrame) -> DataFrame:
    """Per store and calendar day: whether its upload arrived, its invoices, and the store's usual count.

    Store and day come from file names like ``drops/2023/06/24/store004-012.csv``; other files are
    left out. A store's days run from its first upload day to the latest of any store. Invoices are
    the distinct invoice numbers, cancellations included, in the file's latest delivery; the usual
    count is their median over the store's uploaded days.
    """
    name = r"^drops/(\d{4}/\d{2}/\d{2})/([^/]+)\.csv\z"
    day = F.try_to_timestamp(F.regexp_extract("file_name", name, 1), F.lit("yyyy/MM/dd")).cast("date")
    named = feed.where(F.col("file_name").rlike(name) & day.isNotNull())
    counts = parse_lines(latest_deliveries(named)).groupBy("file_name").agg(
        F.count_distinct("InvoiceNo").alias("n")
    )
    uploads = (
        named.select("file_name").distinct().join(counts, "file_name", "left")
        .select(F.regexp_extract("file_name", name, 2).alias("Store"), day.alias("Day"), F.coalesce("n", F.lit(0)).alias("n"))
    )
    stores = uploads.groupBy("Store").agg(F.min("Day").alias("first"), F.median("n").alias("UsualInvoices"))
    last = uploads.agg(F.max("Day")).scalar()
    calendar = stores.withColumn("last", last).select(
        "Store", "UsualInvoices", F.explode(F.sequence("first", "last")).alias("Day")
    )
    return calendar.join(uploads, ["Store", "Day"], "left").select(
        "Store",
        "Day",
        F.col("n").isNotNull().alias("Uploaded"),
        F.coalesce("n", F.lit(0)).alias("Invoices"),
        "UsualInvoices",
        (F.try_divide(F.coalesce("n", F.lit(0)).cast("double"), F.col("UsualInvoices")) * 100.0).alias("PctOfUsual"),
    )


def revenue_as_known(feed: DataFrame) -> DataFrame:
    """Monthly revenue as the feed showed it at the end of each month of arrivals (UTC).

    A delivery counts from the month it arrived in until the month before the next delivery of its
    file. Revenue is summed per such span first, so each delivery is parsed once, however many
    months it stays valid.
    """
    month = F.trunc(F.to_date(F.to_utc_timestamp("arrived_at", F.current_timezone())), "month")
    # The last delivery of a file in each month; earlier ones were never the state at a month's end.
    ends = feed.groupBy("file_name", month.alias("from")).agg(F.max("arrived_at").alias("arrived_at"))
    following = F.lead("from").over(Window.partitionBy("file_name").orderBy("from"))
    spans = ends.withColumn("until", F.add_months(following, -1))
    lines = feed.join(spans, ["file_name", "arrived_at"]).dropDuplicates(["file_name", "arrived_at", "line_no"])
    span = ["from", "until"]
    months = [invoice_year().alias("Year"), invoice_month().alias("Month")]
    sums = feed_facts(parse_lines(lines, span), span).groupBy(*span, *months).agg(
        money_sum("Revenue").alias("rev"), F.count(F.lit(1)).alias("n")
    )
    last = feed.agg(F.max(month)).scalar()
    known = sums.withColumn("until", F.coalesce("until", last)).withColumn(
        "as_of", F.explode(F.sequence("from", "until", F.expr("INTERVAL 1 MONTH")))
    )
    return (
        known.groupBy(F.date_format("as_of", "yyyy-MM").alias("AsOfMonth"), "Year", "Month")
        .agg(money_sum("rev").alias("TotalRevenue"), F.sum("n").alias("Lines"))
        .orderBy("AsOfMonth", F.asc_nulls_first("Year"), F.asc_nulls_first("Month"))
    )
