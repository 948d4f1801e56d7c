import numpy as np

from tests.llm.test_simhash import plain_components
from tillroll.llm.vectors import near_duplicates


def test_against_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 24))
    x = np.concatenate([centres + rng.normal(size=centres.shape) * s for s in (0, 0.1, 0.2, 0.25, 0.3)]).astype("float32")
    x = np.concatenate([x, x[:5] * 2, x[:5], x[:1] + rng.normal(size=(150, 24)).astype("float32") * 0.05])
    rows = [(100 + k, v.tolist(), None) for k, v in enumerate(x)]
    nan, inf = float("nan"), float("inf")
    odd = [(1, None, 1), (2, [], 1), (3, [0.0] * 24, 1), (4, [nan] + [1.0] * 23, 1), (5, [inf] + [1.0] * 23, 1), (6, [None] + [1.0] * 23, 1), (7, [1.0, 2.0], 1), (8, [2.0, 4.0], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, links int")
    got = {r.vec_id: r for r in near_duplicates(table).collect()}

    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1)[:, None]
    close = np.argwhere(np.triu(unit @ unit.T >= 0.95, 1)) + 100
    expected = plain_components(range(100, 100 + len(x)), close.tolist())
    assert {k: got[k].component_id for k in expected} == expected
    degree = np.bincount(close.ravel(), minlength=100 + len(x))
    assert all(got[k].n_links == degree[k] for k in expected) and degree.sum() > 1000
    assert all(r.kept == (r.component_id == r.vec_id) for r in got.values())
    assert [(got[k].component_id, got[k].n_links) for k in range(1, 9)] == [(k, 0) for k in range(1, 7)] + [(7, 1), (7, 1)]
    assert near_duplicates(table.limit(0)).count() == 0


def test_cell_larger_than_a_tile(spark):
    rng = np.random.default_rng(4)
    x = 1 + rng.normal(size=(2500, 8)) * 0.01
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)], "vec_id long, embedding array<float>")
    assert {(r.component_id, r.n_links) for r in near_duplicates(table).collect()} == {(0, 2499)}
