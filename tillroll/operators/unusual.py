"""Days on which a market's revenue is far from what its trend and season suggest.

What is expected of a day is the median of the days around it, itself left out, after taking out the
pattern of the week. Medians ignore single odd days, so neither a lost upload nor a mistyped price bends
what is expected nearby. How far is unusual depends on how much the market's revenue varies anyway.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import money_sum
from tillroll.operators.star import market

#: Days before and after that count as the surroundings of a day.
AROUND = 14
#: A day is unusual beyond this many standard deviations, or this ratio if that is less ...
SIGMAS, RATIO = 4.0, 9.0
#: ... and only if no more than this share of the market's days lie as far on the same side.
MOST = 0.01


def daily_revenue(facts: DataFrame) -> DataFrame:
    """Revenue per market and day, from the market's first day with lines to the last of any market;
    0 for days without."""
    sums = facts.where("InvoiceDate IS NOT NULL").groupBy(market().alias("Market"), F.to_date("InvoiceDate").alias("Day")).agg(money_sum("Revenue").alias("TotalRevenue"))
    last = sums.agg(F.max("Day")).scalar()
    days = sums.groupBy("Market").agg(F.min("Day").alias("first")).withColumn("last", last)
    days = days.select(F.col("Market").alias("_market"), F.explode(F.sequence("first", "last")).alias("_day"))
    return days.join(sums, F.col("_market").eqNullSafe(F.col("Market")) & (F.col("_day") == F.col("Day")), "left").select(
        F.col("_market").alias("Market"), F.col("_day").alias("Day"), F.coalesce("TotalRevenue", F.lit(0.0)).alias("TotalRevenue")
    )


def _median_around(value: str) -> Column:
    """Median of the surrounding days, the day itself left out; null without any."""
    days = Window.partitionBy("Market").orderBy("Day")
    near = F.concat(F.collect_list(value).over(days.rowsBetween(-AROUND, -1)), F.collect_list(value).over(days.rowsBetween(1, AROUND)))
    middle = lambda a: (F.try_element_at(a, F.floor((F.size(a) + 1) / 2).cast("int")) + F.try_element_at(a, F.floor(F.size(a) / 2 + 1).cast("int"))) / 2
    return F.when(F.size(near) > 0, middle(F.array_sort(near)))


def unusual_days(daily: DataFrame) -> DataFrame:
    """Adds ``ExpectedRevenue`` and ``Unusual`` to daily revenue per market.

    A day without revenue is unusual in markets that rarely have one.
    """
    revenue, expected = F.col("TotalRevenue"), F.col("ExpectedRevenue")
    weekday, whole = Window.partitionBy("Market", F.weekday("Day")), Window.partitionBy("Market")
    level = daily.withColumn("level", _median_around("TotalRevenue"))
    factor = F.median(F.when(F.col("level") > 0, revenue / F.col("level"))).over(weekday)
    weekly = level.withColumn("factor", F.when(factor > 0, factor).otherwise(1.0)).withColumn("even", revenue / F.col("factor"))
    guess = F.coalesce(_median_around("even") * F.col("factor"), revenue)
    days = weekly.withColumn("ExpectedRevenue", F.greatest(guess, F.lit(0.0)))

    off = F.when((revenue > 0) & (expected > 0), F.ln(revenue / expected))
    days = days.withColumn("off", off)
    usual = F.least(F.median(F.abs("off")).over(whole) * 1.4826 * SIGMAS, F.ln(F.lit(RATIO)))
    bound = lambda side: F.greatest(usual, F.percentile(side, F.lit(1 - MOST)).over(whole))
    days = days.select("*", bound(F.col("off")).alias("above"), bound(-F.col("off")).alias("below"), F.avg((revenue <= 0).cast("int")).over(whole).alias("empty"))
    unusual = F.when(revenue <= 0, (F.col("empty") <= 2 * MOST) & (expected > 0)).otherwise((F.col("off") > F.col("above")) | (-F.col("off") > F.col("below")))
    return days.select("Market", "Day", "TotalRevenue", "ExpectedRevenue", F.coalesce(unusual, F.lit(False)).alias("Unusual"))


def planted_days_found(daily: DataFrame, one_in: int = 300) -> DataFrame:
    """How well unusual days are found: one row with the number of days ``Planted``, the share of them
    ``Found``, and the share of other days ``OthersMarked``.

    In markets that sell on nearly all of at least 300 days, about one day in ``one_in`` loses its
    revenue or gets ten times the market's highest.
    """
    whole, revenue = Window.partitionBy("Market"), F.col("TotalRevenue")
    steady = daily.select("*", F.max(revenue).over(whole).alias("highest"), F.count("*").over(whole).alias("n"), F.avg((revenue > 0).cast("int")).over(whole).alias("sold"))
    steady = steady.where("n >= 300 AND sold >= 0.99")
    drawn = F.pmod(F.xxhash64("Market", "Day"), F.lit(2 * one_in))
    changed = steady.withColumn("TotalRevenue", F.when(drawn == 0, 0.0).when(drawn == 1, 10 * F.col("highest")).otherwise(revenue))
    marked = unusual_days(changed.select("Market", "Day", "TotalRevenue")).withColumn("planted", drawn <= 1)
    share = lambda planted: F.avg(F.when(F.col("planted") == planted, F.col("Unusual").cast("int")))
    return marked.agg(F.count_if("planted").alias("Planted"), share(True).alias("Found"), share(False).alias("OthersMarked"))
