import pytest
from pyspark.sql import functions as F

from tillroll.llm.mixing import mix, source_targets, word_count


def plain_targets(sizes, weights, most):
    """Shares out the total again and again until no source lies above its limit."""
    total, full = sum(sizes), set()
    while True:
        rest = total - sum(most * sizes[k] for k in full)
        weight = sum(weights[k] for k in range(len(sizes)) if k not in full)
        share = [most * s if k in full else rest * weights[k] / weight for k, s in enumerate(sizes)]
        over = {k for k, s in enumerate(sizes) if k not in full and share[k] > most * s}
        if not over:
            return share
        full |= over


def test_targets(spark):
    sizes = [900, 5, 40, 0, 300, 7, 1]
    rows = [(f"s{k}" if k < 6 else None, s) for k, s in enumerate(sizes)]
    got = source_targets(spark.createDataFrame(rows, "source string, source_size long"), [1.0, 2.0, 3.0])
    found = {r.source: r.target for r in got.collect()}
    expected = plain_targets(sizes, [1, 2, 3, 1, 2, 3, 1], 3)
    assert [found[n] for n, _ in rows] == pytest.approx(expected)


def test_mix_meets_its_targets(spark):
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") % 7 < 5, "big").when(F.col("id") % 7 == 5, "small").alias("source"),
        F.expr("repeat('word\t', cast(if(id = 700, 20000, 5 + id % 97) as int))").alias("text"),
        F.lit(1).alias("band"),
    ).union(spark.createDataFrame([(5000, "big", None, 1), (None, "big", " \n", 1), (5001, "big", "a b", 1), (5001, "big", "a b", 1)], "doc_id long, source string, text string, band int"))
    got = mix(docs, [1.0, 2.0, 3.0]).toPandas()
    assert list(got.columns[:4]) == docs.columns and len(got) == 3004
    for _, group in got.groupby("source", dropna=False):
        assert group["taken"].sum() == pytest.approx(group["target"].iloc[0], rel=0.01)
        assert group["size"].sum() == group["source_size"].iloc[0]
    assert (got["taken"] <= 3 * got["size"]).all() and got["copies"].max() > 1
    again = mix(docs.repartition(5), [1.0, 2.0, 3.0]).toPandas()
    assert sorted(zip(got.doc_id.fillna(-1), got.copies)) == sorted(zip(again.doc_id.fillna(-1), again.copies))
    assert mix(docs.limit(0), [1.0]).count() == 0


def test_source_of_blank_texts(spark):
    rows = [(1, "blank", " \n"), (2, "blank", None), *[(k, "full", "some words here") for k in range(3, 13)]]
    got = mix(spark.createDataFrame(rows, "doc_id long, source string, text string"), [1.0, 1.0]).collect()
    assert {r.doc_id: (r.target, r.copies) for r in got} == {1: (0, 0), 2: (0, 0)} | {k: (30, 1) for k in range(3, 13)}


def test_word_count(spark):
    texts = [None, "", " \t", "a", " a  b\n\x0bc ", "a b c"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(word_count("text")).collect()
    assert [r[0] for r in rows] == [0, 0, 0, 1, 3, 2]
