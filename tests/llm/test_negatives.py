import numpy as np
from pyspark.sql import functions as F

from tillroll.llm import negatives


def plain(rows, is_anchor, positives=5, limit=10):
    """All pairs scored in Python integers."""
    out = set()
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    for a, (label, v) in rows.items():
        if not is_anchor(a):
            continue
        same = sorted((-score(v, w), b) for b, (other, w) in rows.items() if other == label and b != a and len(v) == len(w))
        rest = sorted((-score(v, w), b) for b, (other, w) in rows.items() if other != label and len(v) == len(w))
        for p, b in same[:positives]:
            fits = [(s, c) for s, c in rest if 30 * -p <= 100 * -s <= 90 * -p]
            out |= {(a, b, k + 1, c, -p, -s) for k, (s, c) in enumerate(fits[:limit])}
    return out


def test_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(negatives, "SMALL", 100)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 12))
    x = np.concatenate([centres[k % 6] + rng.normal(size=12) * 0.4 for k in range(600)]).reshape(-1, 12).astype("float32")
    x[50:90] = x[50]  # ties
    listed = [(k, int(k % 5), v.tolist()) for k, v in enumerate(x)] + [(1000, 1, [2.5e5] * 12), (1001, 2, [2e5] * 12), (1010, 3, [0.0] * 12), (1020, 1, [-1.0, 2.0]), (1021, 1, [-1.0, 1.0]), (1022, 2, [-1.0, 0.5])]
    rows = {k: (label, [int(np.floor(256 * c)) for c in v]) for k, label, v in listed}
    nan, inf = float("nan"), float("inf")
    odd = [(2000, None, [1.0] * 12), (2010, 1, None), (2020, 1, []), (2030, 1, [nan] * 12), (2040, 1, [inf] * 12), (2050, 1, [None] * 12), (None, 1, [1.0] * 12), (0, 0, listed[0][2])]
    table = spark.createDataFrame(listed + odd, "vec_id long, label int, embedding array<float>").withColumn("score", F.lit("clash"))
    found = [tuple(r) for r in negatives.mine(table, F.col("vec_id") % 10 == 0).collect()]
    expected = plain(rows, lambda k: k % 10 == 0)
    assert set(found) == expected and len(found) == len(expected) > 1000
    assert negatives.mine(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_search_stops_before_the_lists_end():
    rng = np.random.default_rng(6)
    rows = (rng.normal(size=(20_000, 4)) * 1000).astype(np.int64)

    class Counted(np.ndarray):
        read = 0

        def __getitem__(self, key):
            if isinstance(key, np.ndarray):
                Counted.read += len(key)
            return np.asarray(super().__getitem__(key))

    lists = negatives.Lists(rows)
    lists.rows = rows.view(Counted)
    anchor = np.array([3, -2, 1, 0])
    (places, scores), = lists.top(anchor, np.ones(len(rows), bool), [(-(1 << 62), 1 << 62)], 10)
    assert places.tolist() == np.argsort(-(rows @ anchor), kind="stable")[:10].tolist() and (scores == rows[places] @ anchor).all()
    assert Counted.read < 10_000
