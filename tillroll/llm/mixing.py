"""Mixing the sources of a corpus to target weights.

Each source has a target number of words. Documents are taken whole: every document first gets the
copies that are certain, then Pareto order sampling (Rosen, 1997) picks those that get one more.
It ranks documents by their random odds over the odds of their inclusion and takes a fixed number
from the top.

The samples are drawn from strata of documents of one source and similar size, the largest first.
What a stratum takes above or below its share goes into the inclusion odds of the next, so a
source ends close to its target however long its longest documents are.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.sources.workspace import checkpoint_root

#: Documents whose sizes agree to a quarter of a power of two share a stratum.
BANDS_PER_DOUBLING = 4
#: Random numbers are cut into so many slices to find the last document taken.
SLICES = 4096


WHITE = r"\x20\x09-\x0D"


def word_count(text: str) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    trimmed = F.rtrim(F.col(text), F.lit(" \t\n\x0b\x0c\r"))
    marks = F.regexp_replace(trimmed, f"[{WHITE}]*[^{WHITE}]+", "x")
    return F.coalesce(F.length(marks), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], max_epochs: float = 3.0) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    Sources in order of their name, null last, take ``weights`` in turn and share the total size.
    No target exceeds ``max_epochs`` times its source: what lies above is shared out again by
    weight among the others, until nothing does. The windows see one row per source.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    before, rest = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    # A common level of words per weight fills the sources in order of limit / weight. The level
    # left for a source once all before it are full is highest where the filling stops.
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    return (
        sizes.withColumn("turn", ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("turn")))
        .withColumn("limit", F.lit(float(max_epochs)) * F.col("source_size"))
        .withColumn("level", left / F.sum("weight").over(rest))
        .withColumn("target", F.least("limit", F.max("level").over(everything) * F.col("weight")))
        .select("source", "source_size", "target")
    )


#: Walks the strata of a source from the largest documents down. ``copies`` is what a stratum must
#: take per document to meet its share and what is carried over; its whole part is certain, the
#: rest is the inclusion probability of one more copy for ``extra`` of its documents. ``share`` is
#: the target in copies of the whole source.
PLAN_STRATA = """
aggregate(
  reverse(array_sort(collect_list(named_struct('band', band, 'docs', docs, 'words', words)))),
  named_struct('carry', 0D, 'plan', cast(array() AS array<struct<band: int, certain: int, inclusion: double, extra: bigint>>)),
  (state, s) -> transform(
    array(if(s.words = 0, 0D, greatest(0D, least({max_epochs}D, share + state.carry / s.words)))),
    copies -> named_struct(
      'carry', state.carry + s.words * share
        - s.words * (floor(copies) + round((copies - floor(copies)) * s.docs) / s.docs),
      'plan', concat(state.plan, array(named_struct(
        'band', s.band, 'certain', cast(floor(copies) AS int), 'inclusion', copies - floor(copies),
        'extra', cast(round((copies - floor(copies)) * s.docs) AS bigint))))
    ))[0],
  state -> state.plan)
"""


def mix(
    docs: DataFrame,
    weights: list[float],
    id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    max_epochs: float = 3.0,
    seed: int = 1,
) -> DataFrame:
    """The documents with their ``size`` in words, their source's ``source_size`` and ``target``,
    the whole ``copies`` that the mix takes and the words ``taken`` by them.

    The choice depends only on ids and ``seed``, so reruns agree. Null and blank texts have size
    0 and no copies; a null source is a source like any other. Rows that share an id share their
    luck, and may take a source past its target together. Columns of these names are replaced;
    all others stay.
    """
    checkpoint_root(docs.sparkSession)
    chance = (F.shiftrightunsigned(F.xxhash64(id, F.lit(seed)), 11) + 0.5) / F.lit(2.0**53)
    band = F.when(F.col("size") > 0, F.floor(F.log2("size") * BANDS_PER_DOUBLING)).otherwise(-1).cast("int")
    named = {"__source": F.col(source), "size": word_count(text), "__chance": chance}
    sized = docs.withColumns(named).withColumn("__band", band)
    slim = sized.select(
        F.col("__source").alias("source"), F.col("__band").alias("band"), "size", F.col("__chance").alias("chance")
    ).checkpoint()

    strata = slim.groupBy("source", "band").agg(F.count("*").alias("docs"), F.sum("size").alias("words"))
    targets = source_targets(strata.groupBy("source").agg(F.sum("words").alias("source_size")), weights, max_epochs)
    plan = (
        strata.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .withColumn("share", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
        .groupBy("source", "source_size", "target", "share")
        .agg(F.expr(PLAN_STRATA.format(max_epochs=float(max_epochs))).alias("plan"))
        .select("source", "source_size", "target", F.inline("plan"))
    ).checkpoint()
    cuts = _last_taken(slim, plan)
    strata_plan = plan.join(cuts, _same(plan, cuts, "source", "band"), "left").select(
        plan["source"].alias("__of"), plan["band"].alias("__of_band"), plan["source_size"], plan["target"],
        plan["certain"].alias("__certain"), plan["inclusion"].alias("__inclusion"), cuts["cut"].alias("__cut"),
    )
    extra = F.coalesce(_rank_key("__chance", "__inclusion") <= F.col("__cut"), F.lit(False)).cast("int")
    out = sized.drop("source_size", "target", "copies", "taken").join(
        strata_plan, F.col("__source").eqNullSafe(F.col("__of")) & (F.col("__band") == F.col("__of_band"))
    )
    return (
        out.withColumn("copies", F.col("__certain") + extra)
        .withColumn("taken", F.col("copies") * F.col("size"))
        .drop(*[c for c in out.columns if c.startswith("__")])
    )


def _same(a: DataFrame, b: DataFrame, *names: str) -> Column:
    """Equal in all columns, nulls included."""
    equal = [a[n].eqNullSafe(b[n]) for n in names]
    return equal[0] if len(equal) == 1 else equal[0] & _same(a, b, *names[1:])


def _rank_key(chance: str, inclusion: str) -> Column:
    """Random odds over inclusion odds; the smallest are taken. Null where nothing is drawn."""
    u, p = F.col(chance), F.col(inclusion)
    return F.when((p > 0) & (p < 1), (u / (1 - u)) / (p / (1 - p)))


def _last_taken(slim: DataFrame, plan: DataFrame) -> DataFrame:
    """``cut``: the key of the last document that each stratum takes (source, band).

    Counts per slice of the random numbers find the slice in which the sample ends, so only the
    few documents in it are sorted, however large the stratum.
    """
    sliced = slim.withColumn("slice", F.floor(F.col("chance") * SLICES).cast("int"))
    counts = sliced.groupBy("source", "band", "slice").agg(F.count("*").alias("n"))
    so_far = Window.partitionBy("source", "band").orderBy("slice")
    ends = counts.withColumn("upto", F.sum("n").over(so_far)).alias("c").join(
        plan.where("extra > 0").alias("p"),
        F.expr("c.source <=> p.source AND c.band = p.band AND upto >= extra AND upto - n < extra"),
    ).select("c.source", "c.band", "c.slice", "inclusion", (F.col("extra") - F.col("upto") + F.col("n")).alias("place"))
    in_slice = Window.partitionBy("e.source", "e.band", "e.slice").orderBy("key")
    return (
        sliced.alias("s")
        .join(ends.alias("e"), F.expr("s.source <=> e.source AND s.band = e.band AND s.slice = e.slice"))
        .withColumn("key", _rank_key("chance", "inclusion"))
        .withColumn("row", F.row_number().over(in_slice))
        .where("row = place")
        .select("e.source", "e.band", F.col("key").alias("cut"))
    )
