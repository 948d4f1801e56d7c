from datetime import date

import pytest

from tests.oracle import assert_matches
from tillroll.operators import star
from tillroll.plans import star as plans
from tillroll.schema import RAW_SCHEMA
from tillroll.sources.versions import latest_version, new_version, publish_version


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_star_matches_sql(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert_matches(plans.build_sales_star(spark, data), data, plans.BUILD_SALES_STAR_SQL)


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_cube_matches_sql(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert_matches(plans.build_sales_cube(spark, data), data, plans.BUILD_SALES_CUBE_SQL)


def test_dimensions_and_keys(spark, tmp_path):
    """Invented lines whose accounts, codes and countries need repair, or have no match."""
    line = lambda code, who, where: ("1", code, None, 1, "1/2/2023 8:00", 2.0, who, where)
    raw = spark.createDataFrame([line("A1", "7", "North"), line("a1", "7.0", " NORTH "), line("zz", "7 ", " "), line(None, "8", None), line("A1", "9.0", "x")], RAW_SCHEMA)
    accounts = spark.createDataFrame([("7", "retail"), ("9", "a"), ("9.0", "b")], "CustomerID string, segment string")
    products = spark.createDataFrame([("A1", "mugs"), ("A1", "mugs"), ("B", None)], "StockCode string, category string")
    folder = plans.write_star(spark, raw, accounts, products, str(tmp_path))
    stored = {name: spark.read.parquet(f"{folder}/{name}") for name in star.KEYS}
    for name, key in star.KEYS.items():
        keys = [r[0] for r in stored[name].select(key).collect()]
        assert len(keys) == len(set(keys)) and star.UNKNOWN in keys
    assert sorted(tuple(r) for r in stored["market"].collect()) == [(0, None), (1, "NORTH"), (2, "X")]
    rows = sorted(((r.AccountID, r.segment, r.ProductCode, r.category, r.Market) for r in plans.read_star(spark, str(tmp_path)).collect()), key=str)
    assert rows == sorted([("7", "retail", "A1", "mugs", "NORTH")] * 2 + [("7", "retail", None, None, None), (None,) * 5, ("9.0", "b", "A1", "mugs", "X")], key=str)
    sales = spark.read.parquet(f"{folder}/sales")
    assert star.missing_keys(sales, stored | {"market": stored["market"].where("MarketKey = 0")}) == {"market": 2}


def test_readers_see_whole_versions_only(spark, tmp_path):
    root = str(tmp_path)
    assert latest_version(spark, root) is None
    first, second = new_version(spark, root), new_version(spark, root)
    spark.range(3).write.parquet(f"{first}/t")
    publish_version(spark, root, first)
    spark.range(4).write.parquet(f"{second}/t")
    assert latest_version(spark, root) == first
    publish_version(spark, root, second)
    assert latest_version(spark, root) == second and spark.read.parquet(f"{first}/t").count() == 3


def test_cube_counts_without_multiplying_lines(spark, capsys):
    """Invented sales: one invoice spans two categories and one account is unknown."""
    sale = lambda invoice, account, category: (invoice, date(2024, 1, 5), account, None, category, "X", 1.0)
    sales = spark.createDataFrame([sale("1", "a", "mugs"), sale("1", "a", "bags"), sale("2", None, "bags"), sale("3", "a", None)], "InvoiceNo string, SaleDate date, AccountID string, segment string, category string, Market string, Revenue double")
    cube = star.sales_cube(sales)
    cube.explain()
    assert "Expand" not in capsys.readouterr().out
    rows = {(r.GroupedBy, r.category): (r.TotalRevenue, r.Lines, r.Invoices, r.Accounts) for r in cube.collect()}
    assert len(rows) == 8 + 8 * 3 and rows["", None] == (4.0, 4, 3, 1)
    assert [rows["category", c] for c in ("bags", "mugs", None)] == [(2.0, 2, 2, 1), (1.0, 1, 1, 1), (1.0, 1, 1, 1)]


def test_lines_are_not_sorted_for_large_dimensions(spark, tmp_path, monkeypatch, capsys):
    """Invented lines, most of them of one account. Every dimension counts as large."""
    monkeypatch.setattr(star, "MANY_MEMBERS", 0)
    monkeypatch.setattr(star, "MANY_NAMED", 0)
    raw = spark.createDataFrame([(str(i), "A1", None, 1, "1/2/2023 8:00", 2.0, "7" if i else "8", "X") for i in range(50)], RAW_SCHEMA)
    accounts = spark.createDataFrame([("7", "retail")], "CustomerID string, segment string")
    products = spark.createDataFrame([("A1", "mugs")], "StockCode string, category string")
    folder = plans.write_star(spark, raw, accounts, products, str(tmp_path))
    sales = plans.read_star(spark, str(tmp_path))
    assert sorted((r.InvoiceNo, r.AccountID) for r in sales.collect()) == sorted((str(i), "7" if i else None) for i in range(50))
    star.resolve(raw, "CustomerID", spark.read.parquet(f"{folder}/account"), "AccountID", "AccountKey", star.repaired_account("CustomerID")).explain()
    assert "ShuffledHashJoin [CustomerID" in capsys.readouterr().out
    sales.explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
