import pytest

from tests.oracle import assert_matches
from tillroll.operators.names import similar_names
from tillroll.plans import catalog
from tillroll.schema import RAW_SCHEMA


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_matches_sql(spark, request, folder):
    data = request.getfixturevalue(folder)
    df = catalog.similar_product_names(spark, data)
    assert df.count() > 0
    assert_matches(df, data, catalog.SIMILAR_PRODUCT_NAMES_SQL)


def test_small_names(spark):
    names = ["Red  mug", "RED MUG", " red mug ", "AB", "ab", "CAFÉ MUG SMALL BLUE", "CAFE MUG SMALL BLUE", "CAFÉ MUG SMALL BLUES", "", " ", None]
    lines = spark.createDataFrame([("1", "A", n, 1, None, 2.0, "7", None) for n in names], RAW_SCHEMA)
    got = [(r.NameA, r.NameB, round(r.Similarity, 3)) for r in similar_names(lines).collect()]
    assert got == [("CAFÉ MUG SMALL BLUE", "CAFÉ MUG SMALL BLUES", 0.944)]
    assert similar_names(lines.limit(0)).count() == 0
