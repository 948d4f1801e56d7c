"""Dropping boilerplate lines that recur across documents, variable fields included.

Lines are parsed by a tree of fixed depth, as log parsers do: the first level is the number of tokens, the
second the leading tokens, where runs of digits count as one sign. Lines of one leaf may share templates.
A template leaves two of six stretches of the further tokens open for fields, and at most a third of a
line may be fields, numbers included. So text that is mostly its own never matches.

Every distinct line then belongs to one template only, the most frequent of those it fits. Each template
keeps its first line, so nothing that is dropped lacks a kept line like it. Only hashes are shuffled until
the documents are put together again, and lines are counted first, so common ones cost no more than others.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.sources.workspace import checkpoint_root

LEADING = 3
STRETCHES = 6
#: Templates with fields recur from three lines on, and long ones, which cannot agree by chance, from two.
LINES, LONG_LINES, LONG = 3, 2, 20


def _parsed() -> Column:
    """The line's leaf in the tree, its stretches, and what decides which templates it may have."""
    size, rest = F.size("tokens"), F.greatest(F.size("tokens") - LEADING, F.lit(0))
    bounds = [(F.floor(rest * k / STRETCHES) + LEADING + 1).cast("int") for k in range(STRETCHES + 1)]
    return F.struct(
        size.alias("size"),
        F.xxhash64(size, F.slice("tokens", 1, LEADING)).alias("leaf"),
        F.array(*[F.xxhash64(F.slice("tokens", a, b - a)) for a, b in zip(bounds, bounds[1:])]).alias("s"),
        F.size(F.filter("tokens", lambda t: F.contains(t, F.lit("#")))).alias("numbers"),
    )


def _kept_in(lines: DataFrame, least_tokens: int) -> DataFrame:
    """For each distinct line (a hash) that has to go somewhere, the document in which it may stay."""
    distinct = (
        lines.groupBy("line")
        .agg(F.min("id").alias("first"), F.max("id").alias("last"), F.count("*").alias("n"), F.any_value("parsed").alias("parsed"))
        .select("line", "first", "last", "n", "parsed.*")
        .where(F.col("size") >= least_tokens)
        .checkpoint()
    )
    shared = distinct.groupBy("leaf").agg(F.count("*").alias("lines")).where("lines > 1")
    width = [F.floor((F.col("size") - LEADING) * (k + 1) / STRETCHES) - F.floor((F.col("size") - LEADING) * k / STRETCHES) for k in range(STRETCHES)]
    templates = F.array_compact(F.array(*[
        F.when(
            3 * (F.greatest(width[i] + width[j], F.lit(0)) + F.col("numbers")) <= F.col("size"),
            F.xxhash64("leaf", F.lit(i), F.lit(j), *[F.col("s")[k] for k in range(STRETCHES) if k not in (i, j)]),
        )
        for i, j in combinations(range(STRETCHES), 2)
    ]))
    crowded = distinct.join(shared, "leaf", "left_semi").select("line", "first", "last", "n", "size", templates.alias("templates")).checkpoint()
    fits = crowded.select("line", "first", "last", "n", "size", F.explode("templates").alias("template"))
    enough = (F.col("n") >= F.when(F.col("size") >= LONG, LONG_LINES).otherwise(LINES)) & (F.col("first") < F.col("last"))
    grouped = lambda rows, *more: rows.groupBy("template", "size").agg(F.sum("n").alias("n"), F.min("first").alias("first"), F.max("last").alias("last"), *more).where(enough)
    common = grouped(fits, F.count("*").alias("variants")).where("variants > 1").select("template", F.col("n").alias("often"))
    best = fits.select("line", "template").join(common, "template").groupBy("line").agg(F.max(F.struct("often", "template")).alias("best"))
    chosen = crowded.drop("templates").join(best, "line").select("*", "best.template").drop("best").checkpoint()
    heads = grouped(chosen).select("template", F.col("first").alias("kept"))
    varied = chosen.join(heads, "template").select("line", "kept")
    return distinct.join(varied, "line", "left").where("kept IS NOT NULL OR first < last").select("line", F.coalesce("kept", "first").alias("kept"))


def drop_recurring_lines(docs: DataFrame, id: str = "doc_id", text: str = "text", least_tokens: int = 3) -> DataFrame:
    """The documents with recurring lines taken out of ``text``, and their number in ``dropped_lines``.

    Tokens are separated by single spaces. A line that recurs stays in the document with the smallest id
    and goes from all others; so do lines that differ from it only in the fields of their common
    template. Lines of fewer than ``least_tokens`` tokens always stay, as they carry layout more often
    than boilerplate. Rows that share an id count as one document, so lines repeated within it
    stay. Documents whose id is null are compared with none and stay whole, as do null texts. A
    document may be left empty; no row is dropped. Other columns stay.
    """
    checkpoint_root(docs.sparkSession)
    lines = docs.select(F.col(id).alias("id"), F.xxhash64(text).alias("content"), F.posexplode(F.split(text, "\n")).alias("place", "text")).where("id IS NOT NULL")
    tokens = F.split(F.regexp_replace("text", "[0-9]+", "#"), " ")
    hashed = lines.withColumn("tokens", tokens).select("id", "content", "place", F.xxhash64("text").alias("line"), _parsed().alias("parsed")).checkpoint()
    kept_in = _kept_in(hashed, least_tokens)
    # Flags by line number, built before the join so that each line then takes one look-up.
    places = F.array_sort(F.collect_set("place"))
    gaps = F.zip_with("places", F.concat(F.array(F.lit(-1)), F.slice("places", F.lit(1), F.size("places") - 1)), lambda at, before: at - before - 1)
    flags = F.flatten(F.transform(gaps, lambda gap: F.concat(F.array_repeat(F.lit(False), gap), F.array(F.lit(True)))))
    dropped = (
        hashed.select("id", "content", "place", "line")
        .join(kept_in, "line")
        .where("id <> kept")
        .groupBy("id", "content")
        .agg(places.alias("places"))
        .select(F.col("id").alias("__id"), F.col("content").alias("__of"), F.size("places").alias("__count"), flags.alias("__flags"))
    )
    keyed = docs.withColumn("__content", F.xxhash64(text))
    joined = keyed.join(dropped, (F.col(id) == F.col("__id")) & (F.col("__content") == F.col("__of")), "left")
    kept = F.array_join(F.filter(F.split(text, "\n"), lambda line, k: ~F.coalesce(F.get("__flags", k), F.lit(False))), "\n")
    return (
        joined.withColumn(text, F.when(F.col("__flags").isNull(), F.col(text)).otherwise(kept))
        .withColumn("dropped_lines", F.coalesce("__count", F.lit(0)))
        .drop("__content", "__id", "__of", "__count", "__flags")
    )
