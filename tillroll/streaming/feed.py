"""Continuous processing of the delivered-file feed.

Delivered lines (``file_name, arrived_at, line_no, line``) land as Parquet files in a folder and
are read as a file stream in arrival order. Every micro-batch goes through ``foreachBatch``:

1. **First delivery only.** Each (file_name, line_no) is taken once, from its earliest delivery.
   Within a batch the earliest copy wins; keys taken by earlier batches are removed with an
   anti-join against the ``seen`` table, read only for the upload days of this batch's files.
2. **Outputs** depend on the job: the first deliveries themselves, typed fact rows, or event-time
   revenue with a lateness rule.

A batch writes only partitions and folders of its own and reads only what earlier batches wrote.
When a run stops part-way, Spark replays the unfinished batch with the same id and the same input,
which writes the same output again: results neither lose nor repeat lines across restarts, and a
stop during a write cannot harm earlier batches. Running totals are kept in two folders that
batches use in turn, so the state of a long-running job stays small. Progress (source offsets) is
kept in the query's checkpoint folder.

Lateness. A line is late when its event time is more than ``lateness`` before the greatest event
time among kept lines that arrived strictly earlier. The rule depends on arrival order only, not
on batch boundaries; between batches it needs three values: the latest arrival time seen, the
greatest event time at that arrival, and the greatest event time before it.
"""

import datetime
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tillroll.functions.dates import invoice_month, invoice_year
from tillroll.functions.money import money_sum
from tillroll.operators.feed import feed_facts, parse_lines
from tillroll.operators.upsert import UPSERT_SCHEMA
from tillroll.schema import FEED_SCHEMA
from tillroll.sources.workspace import join_path

KEY = ["file_name", "line_no"]
PART = "file_part"
BATCH = "batch"
LATENESS = datetime.timedelta(days=7)

SEEN_SCHEMA = StructType(
    [
        FEED_SCHEMA["file_name"],
        FEED_SCHEMA["line_no"],
        StructField(PART, StringType(), True),
        StructField(BATCH, LongType(), True),
    ]
)
MONTHS = "Year int, Month int, rev double, n long"
DAYS = "WindowStart timestamp, Country string, rev double, n long"
PURCHASES = "CustomerID string, At timestamp, rev double, settled boolean"
ALERTS = "CustomerID string, LastPurchase timestamp, LapsedAt timestamp, RevenueToDate double"
#: Hours without a purchase after which a customer has lapsed.
LAPSE_HOURS = 90 * 24
ARRIVALS = "batch long, last_arrival timestamp, max_at_last timestamp, max_before_last timestamp"


def feed_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder as a stream of feed rows, oldest files first."""
    reader = spark.readStream.schema(FEED_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def write_batch(df: DataFrame, path: str, batch_id: int, by: tuple[str, ...] = ()) -> None:
    """Replace this batch's partitions of a table (and nothing else)."""
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by, BATCH)
        .parquet(path)
    )


def read_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A stored table under its declared schema; no rows if nothing has been written yet."""
    empty = spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*empty.columns) if path_exists(spark, path) else empty


def upload_day(file_name: str = "file_name"):
    """The upload's day folder (``yyyy/MM/dd``) inside the file name, or 'other'."""
    day = F.regexp_extract(file_name, r"(\d{4}/\d{2}/\d{2})", 1)
    return F.when(day != "", F.translate(day, "/", "-")).otherwise(F.lit("other"))


def first_deliveries(spark: SparkSession, batch: DataFrame, seen_path: str, batch_id: int) -> DataFrame:
    """Rows of keys never taken before, each from its earliest delivery in this batch.

    Taken keys are kept in the ``seen`` table, partitioned by upload day and batch. A batch reads
    the days of its own files only, so the lookup grows with the batch, not with the history. It
    counts earlier batches only, which makes a replayed batch produce the same rows again. The keys of
    a day are brought together before they are written, or each task would add a file to every day.
    """
    earliest = (
        batch.repartition(*KEY).groupBy(*KEY)
        .agg(F.min_by(F.struct("arrived_at", "line"), "arrived_at").alias("r"))
        .select(*KEY, "r.arrived_at", "r.line", upload_day().alias(PART))
    )
    days = [r[0] for r in batch.select(upload_day()).distinct().collect()]
    stored = [p for day in days if path_exists(spark, p := join_path(seen_path, f"{PART}={day}"))]
    if stored:
        seen = spark.read.schema(SEEN_SCHEMA).option("basePath", seen_path).parquet(*stored)
        earliest = earliest.join(seen.where(F.col(BATCH) < batch_id), KEY, "left_anti")
    taken = earliest.checkpoint()
    write_batch(taken.select(*KEY, PART).hint("rebalance", PART), seen_path, batch_id, by=(PART,))
    return taken.drop(PART)


def kept_lines(taken: DataFrame) -> DataFrame:
    """Parsed, clean and dated fact rows of first deliveries."""
    carry = ["file_name", "line_no", "arrived_at"]
    facts = feed_facts(parse_lines(taken, carry), carry)
    return facts.where(F.col("InvoiceDate").isNotNull())


@dataclass
class ArrivalState:
    """What the lateness rule needs from earlier batches."""

    last_arrival: datetime.datetime | None = None
    max_at_last: datetime.datetime | None = None
    max_before_last: datetime.datetime | None = None


def _max(*vals):
    vals = [v for v in vals if v is not None]
    return max(vals) if vals else None


def mark_late(kept: DataFrame, state: ArrivalState, lateness: datetime.timedelta = LATENESS):
    """Add ``late``; return the marked rows and the state after this batch.

    The greatest earlier event time is a running maximum over the batch's distinct arrival times
    (one row per delivery in the batch), combined with the state of earlier batches.
    """
    per_arrival = kept.groupBy("arrived_at").agg(F.max("InvoiceDate").alias("m")).checkpoint()
    before = Window.orderBy("arrived_at").rowsBetween(Window.unboundedPreceding, -1)
    prior_all = _max(state.max_at_last, state.max_before_last)
    prior = (
        F.when(F.col("arrived_at") == F.lit(state.last_arrival), F.lit(state.max_before_last))
        if state.last_arrival is not None
        else F.lit(None)
    )
    if state.last_arrival is not None:
        prior = prior.otherwise(F.lit(prior_all))
    thresholds = per_arrival.select(
        "arrived_at",
        F.greatest(F.max("m").over(before), prior.cast("timestamp")).alias("threshold"),
    )
    marked = kept.join(F.broadcast(thresholds), "arrived_at", "left").withColumn(
        "late",
        F.coalesce(F.col("InvoiceDate") < F.col("threshold") - F.expr(f"INTERVAL {lateness.days} DAYS"), F.lit(False)),
    )
    summary = per_arrival.agg(
        F.max("arrived_at").alias("last"), F.max_by("m", "arrived_at").alias("m_last")
    ).first()
    if summary["last"] is None:
        return marked, state
    last, m_last = summary["last"], summary["m_last"]
    before_last = per_arrival.where(F.col("arrived_at") < F.lit(last)).agg(F.max("m")).first()[0]
    if state.last_arrival is not None and last == state.last_arrival:
        new = ArrivalState(last, _max(m_last, state.max_at_last), _max(before_last, state.max_before_last))
    elif state.last_arrival is not None and last < state.last_arrival:
        new = ArrivalState(state.last_arrival, state.max_at_last, _max(state.max_before_last, m_last, before_last))
    else:
        new = ArrivalState(last, m_last, _max(before_last, prior_all))
    return marked, new


def lapses(times: DataFrame, horizon: datetime.datetime | None) -> DataFrame:
    """Purchase times (CustomerID, At, rev, settled) with the end of the lapse time after each, whether
    that is ``due`` (before the horizon, so no more lines can come), whether the customer ``lapsed``,
    and the revenue up to then. A customer's open times are few: they span the lapse time and a week."""
    ordered = Window.partitionBy("CustomerID").orderBy("At")
    until = F.col("At") + F.expr(f"INTERVAL {LAPSE_HOURS} HOURS")
    following = F.lead("At").over(ordered)
    return times.select(
        "*",
        until.alias("until"),
        (F.lit(False) if horizon is None else until < F.lit(horizon)).alias("due"),
        (following.isNull() | (following > until)).alias("lapsed"),
        money_sum("rev", over=ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("to_date"),
    )


def alerts(times: DataFrame) -> DataFrame:
    """Alerts of the times that are due and were not settled before."""
    return times.where("due AND lapsed AND NOT settled").select("CustomerID", F.col("At").alias("LastPurchase"), F.col("until").alias("LapsedAt"), F.col("to_date").alias("RevenueToDate"))


class FeedJob:
    """One streaming job's ``foreachBatch`` handler and its folders under ``base``."""

    def __init__(self, spark: SparkSession, base: str, kind: str, lateness: datetime.timedelta = LATENESS):
        self.spark = spark
        self.base = base
        self.kind = kind
        self.lateness = lateness

    def path(self, name: str) -> str:
        return join_path(self.base, name)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        taken = first_deliveries(spark, batch, self.path("seen"), batch_id)
        if self.kind == "dedup":
            write_batch(taken, self.path("lines"), batch_id)
            return
        if self.kind == "ingest":
            carry = ["file_name", "line_no", "arrived_at"]
            write_batch(feed_facts(parse_lines(taken, carry), carry), self.path("facts"), batch_id, by=("Country",))
            return
        state = self._arrival_state(batch_id)
        marked, new_state = mark_late(kept_lines(taken).checkpoint(), state, self.lateness)
        write_batch(marked.where("late").drop("late", "threshold"), self.path("late"), batch_id)
        on_time = marked.where(~F.col("late"))
        if self.kind == "monthly":
            self._monthly(on_time, batch_id)
        elif self.kind == "lapse":
            self._lapses(on_time, batch_id, new_state)
        else:
            self._daily(on_time, batch_id, new_state)
        arrivals = (batch_id, new_state.last_arrival, new_state.max_at_last, new_state.max_before_last)
        self._keep("arrivals", spark.createDataFrame([arrivals], ARRIVALS), batch_id)

    def _slot(self, name: str, batch_id: int) -> str:
        """Folder of a batch's running state: two for each name, used in turn."""
        return self.path(f"{name}/slot-{batch_id % 2}")

    def _keep(self, name: str, df: DataFrame, batch_id: int) -> None:
        df.coalesce(1).write.mode("overwrite").parquet(self._slot(name, batch_id))

    def _previous(self, name: str, schema: str, batch_id: int) -> DataFrame:
        """The running state that the batch before ``batch_id`` kept; batch ids have no gaps."""
        if batch_id == 0:
            return self.spark.createDataFrame([], schema)
        return read_table(self.spark, self._slot(name, batch_id - 1), schema)

    def _arrival_state(self, batch_id: int) -> ArrivalState:
        r = self._previous("arrivals", ARRIVALS, batch_id).first()
        return ArrivalState() if r is None else ArrivalState(r["last_arrival"], r["max_at_last"], r["max_before_last"])

    def _latest(self, name: str, schema: str) -> DataFrame:
        """The running state after the last finished batch."""
        slots = [read_table(self.spark, self._slot("arrivals", i), ARRIVALS).first() for i in (0, 1)]
        return self._previous(name, schema, max((r[BATCH] + 1 for r in slots if r is not None), default=0))

    def _monthly(self, on_time: DataFrame, batch_id: int) -> None:
        """Cumulative revenue and lines per event month, kept as running state."""
        part = on_time.groupBy(invoice_year().alias("Year"), invoice_month().alias("Month")).agg(
            money_sum("Revenue").alias("rev"), F.count(F.lit(1)).alias("n")
        )
        part = part.unionByName(self._previous("totals", MONTHS, batch_id))
        totals = part.groupBy("Year", "Month").agg(money_sum("rev").alias("rev"), F.sum("n").alias("n"))
        self._keep("totals", totals, batch_id)

    def _daily(self, on_time: DataFrame, batch_id: int, state: ArrivalState) -> None:
        """Per event day and country; a day is emitted once the lateness rule closes it.

        More lines of the latest delivery may come with the next batch. They are measured against
        deliveries before it, so only those can close a day.
        """
        part = on_time.groupBy(
            F.date_trunc("day", "InvoiceDate").alias("WindowStart"), "Country"
        ).agg(money_sum("Revenue").alias("rev"), F.count(F.lit(1)).alias("n"))
        part = part.unionByName(self._previous("open_days", DAYS, batch_id))
        days = part.groupBy("WindowStart", "Country").agg(money_sum("rev").alias("rev"), F.sum("n").alias("n"))
        if state.max_before_last is None:
            closed = F.lit(False)
        else:
            horizon = state.max_before_last - self.lateness
            closed = F.col("WindowStart") + F.expr("INTERVAL 1 DAY") <= F.lit(horizon)
        days = days.withColumn("closed", closed).checkpoint()
        write_batch(days.where("closed").drop("closed"), self.path("emitted_days"), batch_id)
        self._keep("open_days", days.where(~F.col("closed")).drop("closed"), batch_id)

    def _lapses(self, on_time: DataFrame, batch_id: int, state: ArrivalState) -> None:
        """Alerts for purchases that no later line can follow within the lapse time any more.

        The state holds one row per customer and time of purchase. Settled times are folded into one
        row per customer, which keeps the revenue so far, so the state does not grow with the history.
        """
        part = on_time.select("CustomerID", F.col("InvoiceDate").alias("At"), F.col("Revenue").alias("rev"), F.lit(False).alias("settled"))
        part = part.unionByName(self._previous("purchases", PURCHASES, batch_id))
        times = part.groupBy("CustomerID", "At").agg(money_sum("rev").alias("rev"), F.bool_or("settled").alias("settled"))
        times = lapses(times, self._horizon(state.max_before_last)).checkpoint()
        write_batch(alerts(times), self.path("alerts"), batch_id)
        done = F.col("settled") | F.col("due")
        folded = times.where(done).groupBy("CustomerID").agg(F.max("At").alias("At"), money_sum("rev").alias("rev"), F.lit(True).alias("settled"))
        self._keep("purchases", folded.unionByName(times.where(~done).select(*folded.columns)), batch_id)

    def _horizon(self, greatest: datetime.datetime | None) -> datetime.datetime | None:
        """The event time before which no line counts any more, given the greatest so far."""
        return None if greatest is None else greatest - self.lateness

    # Results, read back from the job's tables.

    def deduplicated(self) -> DataFrame:
        fields = [FEED_SCHEMA[c] for c in ("file_name", "line_no", "arrived_at", "line")]
        return read_table(self.spark, self.path("lines"), StructType(fields))

    def facts(self) -> DataFrame:
        return read_table(self.spark, self.path("facts"), UPSERT_SCHEMA)

    def monthly_revenue(self) -> DataFrame:
        return (
            self._latest("totals", MONTHS)
            .select("Year", "Month", F.col("rev").alias("TotalRevenue"), F.col("n").alias("Lines"))
            .orderBy("Year", "Month")
        )

    def closed_days(self) -> DataFrame:
        """Days that no later line can change."""
        return read_table(self.spark, self.path("emitted_days"), DAYS)

    def daily_country_revenue(self) -> DataFrame:
        return (
            self.closed_days()
            .unionByName(self._latest("open_days", DAYS))
            .select("WindowStart", "Country", F.col("rev").alias("Revenue"), F.col("n").alias("Lines"))
            .orderBy("WindowStart", F.asc_nulls_last("Country"))
        )

    def lapse_alerts(self) -> DataFrame:
        """Every alert so far, with those that lines of the latest delivery could still take back."""
        slots = [read_table(self.spark, self._slot("arrivals", i), ARRIVALS).first() for i in (0, 1)]
        last = max((r for r in slots if r is not None), key=lambda r: r[BATCH], default=None)
        greatest = None if last is None else _max(last["max_at_last"], last["max_before_last"])
        pending = alerts(lapses(self._latest("purchases", PURCHASES), self._horizon(greatest)))
        return self.settled_alerts().unionByName(pending)

    def settled_alerts(self) -> DataFrame:
        """Alerts that no later line can take back."""
        return read_table(self.spark, self.path("alerts"), ALERTS)

    def late_lines(self) -> DataFrame:
        return read_table(self.spark, self.path("late"), UPSERT_SCHEMA)


def run_available(
    spark: SparkSession,
    landing_dir: str,
    job: FeedJob,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process everything that has landed so far, then stop; a later call resumes from ``checkpoint``."""
    query = (
        feed_stream(spark, landing_dir, max_files_per_trigger)
        .writeStream.foreachBatch(job)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def start_continuous(
    spark: SparkSession,
    landing_dir: str,
    job: FeedJob,
    checkpoint: str,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
):
    """Start processing files as they land, one micro-batch per ``interval``; returns the query."""
    return (
        feed_stream(spark, landing_dir, max_files_per_trigger)
        .writeStream.foreachBatch(job)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=interval)
        .start()
    )
