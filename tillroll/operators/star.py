"""A star schema over the invoice lines: account, product, market and date dimensions and a fact table.

Lines name accounts, products and countries as typed. Each text is resolved once, exactly or else in its
repaired form, and lines without a match refer to the unknown member of the dimension, whose key is 0.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_invoice_date
from tillroll.functions.money import money_sum
from tillroll.operators.cleaning import clean_lines, line_revenue
from tillroll.operators.ranking import global_positions
from tillroll.sources.workspace import join_path, work_dir

UNKNOWN = 0
#: Key column of each dimension.
KEYS = {"account": "AccountKey", "product": "ProductKey", "market": "MarketKey", "date": "DateKey"}
#: With more members, a stored dimension, or the texts that lines have for it, are too large to send to every task.
MANY_MEMBERS = 500_000
MANY_NAMED = 100_000


def repaired_account(text: str) -> Column:
    """An account number without spaces at both ends and then without one final ``.0``."""
    return F.regexp_replace(F.trim(text), r"\.0\z", "")


def market(country: str = "Country") -> Column:
    """A country in upper case without spaces at both ends; null if nothing is left."""
    name = F.upper(F.trim(country))
    return F.when(name != "", name)


def _with_unknown(members: DataFrame, key: str) -> DataFrame:
    nothing = [F.lit(UNKNOWN if c == key else None).cast(t).alias(c) for c, t in members.dtypes]
    return members.union(members.sparkSession.range(1).select(*nothing))


def numbered(members: DataFrame, name: str, key: str) -> DataFrame:
    """A dimension: every value of ``name`` once, numbered from 1 in its order, and the unknown member.
    Of several rows with one name, that with the smallest other columns counts."""
    rest = [c for c in members.columns if c != name]
    once = members.where(F.col(name).isNotNull()).groupBy(name).agg(F.min(F.struct(F.lit(0), *rest)).alias("_rest"))
    placed = global_positions(once.select(name, *[F.col(f"_rest.{c}").alias(c) for c in rest]), [F.col(name)], key)
    return _with_unknown(placed.select(key, name, *rest), key)


def date_dimension(days: DataFrame, name: str = "SaleDate") -> DataFrame:
    """Every day once under the key yyyymmdd, with its calendar columns, and the unknown member."""
    day = F.col(name)
    known = days.where(day.isNotNull()).select(name).distinct()
    return _with_unknown(
        known.select(date_key(day).alias(KEYS["date"]), name, F.year(day).alias("Year"), F.month(day).alias("Month"), (F.weekday(day) + 1).alias("Weekday")),
        KEYS["date"],
    )


def date_key(day: Column) -> Column:
    return F.coalesce((F.year(day) * 10000 + F.month(day) * 100 + F.day(day)).cast("int"), F.lit(UNKNOWN))


def matches(lines: DataFrame, text: str, members: DataFrame, name: str, key: str, repaired: Column) -> DataFrame:
    """For each distinct ``text`` of the lines, the ``key`` of the member whose ``name`` equals it, else
    of the one that equals its repaired form, else null."""
    texts = lines.where(F.col(text).isNotNull()).select(text, repaired.alias("_repaired")).distinct()
    exact = members.select(F.col(name).alias(text), F.col(key).alias("_exact"))
    close = members.select(F.col(name).alias("_repaired"), F.col(key).alias("_close"))
    return texts.join(exact, text, "left").join(close, "_repaired", "left").select(text, F.coalesce("_exact", "_close").alias(key))


def looked_up(side: DataFrame, members: DataFrame, many: int) -> DataFrame:
    """The side of a join with sales that holds a dimension's keys, to be kept in hash tables if the
    dimension has more than ``many`` members. Sales then stream past it; a sort would hold all lines of a
    large account in one task."""
    return side.hint("shuffle_hash") if members.count() > many else side


def resolve(lines: DataFrame, text: str, members: DataFrame, name: str, key: str, repaired: Column) -> DataFrame:
    """Lines with the key of the member that :func:`matches` finds, else the unknown member's."""
    found = matches(lines, text, members.where(F.col(name).isNotNull()), name, key, repaired)
    return lines.join(looked_up(found, members, MANY_NAMED), text, "left").withColumn(key, F.coalesce(key, F.lit(UNKNOWN)))


def dimensions(raw: DataFrame, accounts: DataFrame, products: DataFrame) -> dict[str, DataFrame]:
    """The four dimensions: all accounts and products on file, and the markets and days of clean lines."""
    clean = clean_lines(raw)
    return {
        "account": numbered(accounts.select(F.col("CustomerID").alias("AccountID"), "segment"), "AccountID", KEYS["account"]),
        "product": numbered(products.select(F.col("StockCode").alias("ProductCode"), "category"), "ProductCode", KEYS["product"]),
        "market": numbered(clean.select(market().alias("Market")), "Market", KEYS["market"]),
        "date": date_dimension(clean.select(parse_invoice_date("InvoiceDate").cast("date").alias("SaleDate"))),
    }


def fact_table(raw: DataFrame, stored: dict[str, DataFrame]) -> DataFrame:
    """One row per clean line with its keys into the stored dimensions."""
    lines = clean_lines(raw)
    lines = resolve(lines, "CustomerID", stored["account"], "AccountID", KEYS["account"], repaired_account("CustomerID"))
    lines = resolve(lines, "StockCode", stored["product"], "ProductCode", KEYS["product"], F.upper("StockCode"))
    lines = resolve(lines, "Country", stored["market"], "Market", KEYS["market"], market())
    day = parse_invoice_date("InvoiceDate").cast("date")
    return lines.select("InvoiceNo", date_key(day).alias(KEYS["date"]), *list(KEYS.values())[:3], "Quantity", "UnitPrice", line_revenue().alias("Revenue"))


def missing_keys(facts: DataFrame, stored: dict[str, DataFrame]) -> dict[str, int]:
    """For each dimension, how many keys of the fact table it lacks; only those with any."""
    lacking = {n: facts.select(k).distinct().join(stored[n], k, "left_anti").count() for n, k in KEYS.items()}
    return {n: count for n, count in lacking.items() if count}


def star_rows(facts: DataFrame, stored: dict[str, DataFrame]) -> DataFrame:
    """Every sale with what its dimensions say."""
    for name, key in KEYS.items():
        facts = facts.join(looked_up(stored[name], stored[name], MANY_MEMBERS), key)
    return facts.select("InvoiceNo", "SaleDate", "AccountID", "segment", "ProductCode", "category", "Market", "Quantity", "UnitPrice", "Revenue")


CUBE = ["Month", "Market", "segment", "category"]


def sales_cube(sales: DataFrame) -> DataFrame:
    """Revenue, lines and exact numbers of invoices and accounts for every subset of month, market,
    segment and category, and every combination of their values (null is one).

    ``GroupedBy`` names the subset, as in ``Month+category``; columns outside it are null. Revenue and lines
    are summed per finest combination first. An invoice or account lists each row of the result that it
    belongs to once, so that numbers of invoices and accounts are plain counts and no line is multiplied.
    """
    spark, folder = sales.sparkSession, work_dir(sales.sparkSession, "cube")
    keyed = sales.withColumn("Month", F.date_format("SaleDate", "yyyy-MM"))
    summed = keyed.groupBy(*CUBE, "InvoiceNo", "AccountID").agg(money_sum("Revenue").alias("Revenue"), F.count("*").alias("Lines"))
    summed.write.parquet(join_path(folder, "summed"))
    summed = spark.read.parquet(join_path(folder, "summed"))
    finest = summed.groupBy(*CUBE).agg(money_sum("Revenue").alias("Revenue"), F.sum("Lines").alias("Lines"))
    rows = finest.cube(*CUBE).agg(
        F.concat_ws("+", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in CUBE]).alias("GroupedBy"),
        money_sum("Revenue").alias("TotalRevenue"),
        F.sum("Lines").alias("Lines"),
    )
    rows.withColumn("row", F.monotonically_increasing_id()).write.parquet(join_path(folder, "rows"))
    rows = spark.read.parquet(join_path(folder, "rows"))

    subsets = [s for n in range(len(CUBE) + 1) for s in combinations(CUBE, n)]
    wider = F.array(*[F.struct(F.lit("+".join(s)).alias("GroupedBy"), *[F.when(F.lit(c in s), F.col(c)).alias(c) for c in CUBE]) for s in subsets])
    named = rows.select("row", F.struct("GroupedBy", *CUBE).alias("wider"))
    belongs = finest.select(F.struct(*CUBE).alias("cell"), F.explode(wider).alias("wider")).join(named, "wider").groupBy("cell").agg(F.collect_list("row").alias("rows"))

    def members(name: str, count: str) -> DataFrame:
        """How many different values of a column belong to each row of the result."""
        each = summed.where(F.col(name).isNotNull()).select(name, F.struct(*CUBE).alias("cell")).join(belongs, "cell")
        once = each.groupBy(name).agg(F.array_distinct(F.flatten(F.collect_set("rows"))).alias("rows"))
        return once.select(F.explode("rows").alias("row")).groupBy("row").agg(F.count("*").alias(count))

    counted = rows.join(members("InvoiceNo", "Invoices"), "row", "left").join(members("AccountID", "Accounts"), "row", "left")
    return counted.fillna(0, ["Invoices", "Accounts"]).select("GroupedBy", *CUBE, "TotalRevenue", "Lines", "Invoices", "Accounts")
