"""Product names that are probably spellings of one product.

Names are compared by their fragments of three letters. Two names that share at least a given part of all
their fragments must share one of the rarest fragments of each, so names meet only by those, and
the pairs that meet are then compared in full.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import money_sum
from tillroll.operators.cleaning import line_revenue
from tillroll.sources.workspace import checkpoint_root

FRAGMENT = 3


def plain_name(text: str = "Description") -> Column:
    """A name in upper case with single spaces and none at its ends; null if nothing is left."""
    name = F.trim(F.regexp_replace(F.upper(text), " +", " "))
    return F.when(name != "", name)


def fragments(name: str) -> Column:
    """Distinct runs of three letters of a name; a shorter name is its own only fragment."""
    runs = F.transform(F.sequence(F.lit(1), F.length(name) - FRAGMENT + 1), lambda at: F.substring(name, at, F.lit(FRAGMENT)))
    return F.when(F.length(name) < FRAGMENT, F.array(name)).otherwise(F.array_distinct(runs))


def similar_names(clean: DataFrame, least: float = 0.8) -> DataFrame:
    """Pairs of names whose shared fragments are at least ``least`` of the fragments in either, with
    the revenue of each. ``NameA`` comes first in code-point order."""
    checkpoint_root(clean.sparkSession)
    named = clean.select(plain_name().alias("name"), line_revenue().alias("Revenue")).where("name IS NOT NULL")
    names = named.groupBy("name").agg(money_sum("Revenue").alias("revenue")).withColumn("fragments", fragments("name")).checkpoint()

    # A name whose n fragments are sorted by rarity shares one of the first n - need + 1 with each
    # similar name, as it shares at least ``need`` of them all.
    each = names.select("name", F.explode("fragments").alias("fragment"))
    often = each.groupBy("fragment").agg(F.count("*").alias("often"))
    by_rarity = each.join(often, "fragment").groupBy("name").agg(F.array_sort(F.collect_list(F.struct("often", "fragment"))).alias("sorted"))
    size = F.size("sorted")
    need = F.ceil(size * least - 1e-9)
    rare = by_rarity.select("name", size.alias("n"), F.explode(F.slice("sorted", F.lit(1), (size - need + 1).cast("int"))).alias("rare")).select("name", "n", "rare.fragment")

    a, b = rare.alias("a"), rare.alias("b")
    sizes_fit = (F.least("a.n", "b.n") >= F.greatest("a.n", "b.n") * least - 1e-9) & (F.col("a.name") < F.col("b.name"))
    met = a.join(b, (F.col("a.fragment") == F.col("b.fragment")) & sizes_fit).select(F.col("a.name").alias("NameA"), F.col("b.name").alias("NameB")).distinct()

    of = lambda x: names.select(F.col("name").alias(f"Name{x}"), F.col("revenue").alias(f"Revenue{x}"), F.col("fragments").alias(f"fragments{x}"))
    shared = F.size(F.array_intersect("fragmentsA", "fragmentsB"))
    similarity = shared / (F.size("fragmentsA") + F.size("fragmentsB") - shared)
    pairs = met.join(of("A"), "NameA").join(of("B"), "NameB").withColumn("Similarity", similarity)
    return pairs.where(F.col("Similarity") >= least).select("NameA", "NameB", "Similarity", "RevenueA", "RevenueB")
