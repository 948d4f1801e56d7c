"""Approximate and basket jobs against exact brute-force answers over the same lines."""

import itertools
import math

import pytest

from tests.oracle import duckdb_rows
from tillroll.operators.baskets import basket_pair_counts
from tillroll.plans import approx
from tillroll.plans.sql import CLEAN_LINES_CTE


def _exact(data_dir, sql):
    return duckdb_rows(data_dir, f"WITH {CLEAN_LINES_CTE} {sql}")[1]


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_approx_customer_count_within_five_percent(spark, request, folder):
    d = request.getfixturevalue(folder)
    exact = dict(_exact(d, "SELECT Country, count(DISTINCT CustomerID) FROM clean GROUP BY ALL"))
    got = {r.Country: r.ApproxCustomers for r in approx.approx_customer_count(spark, d).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())


def test_approx_monthly_customers_within_two_percent(spark, data_dir):
    rows = _exact(
        data_dir,
        "SELECT year(InvoiceTime), month(InvoiceTime), count(DISTINCT CustomerID) FROM clean GROUP BY ALL",
    )
    exact = {(y, m): n for y, m, n in rows}
    got = {(r.Year, r.Month): r.ApproxCustomers for r in approx.approx_monthly_active_customers(spark, data_dir).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - v) <= 0.02 * v for k, v in exact.items())


def test_quantiles_within_rank_error(spark, data_dir):
    rows = _exact(
        data_dir,
        """SELECT year(InvoiceTime) y, month(InvoiceTime) m, InvoiceNo, sum(Revenue) v FROM clean
           WHERE InvoiceTime IS NOT NULL GROUP BY ALL HAVING sum(Revenue) IS NOT NULL""",
    )
    values = {}
    for y, m, _, v in rows:
        values.setdefault((y, m), []).append(v)
    got = approx.approx_order_value_quantiles(spark, data_dir).collect()
    assert {(r.Year, r.Month) for r in got} == set(values)
    for r in got:
        vs = values[(r.Year, r.Month)]
        assert r.Invoices == len(vs)
        for q, est in [(0.5, r.P50), (0.9, r.P90)]:
            assert any(math.isclose(est, v, rel_tol=1e-9, abs_tol=1e-6) for v in vs)
            at_or_below = sum(v <= est + 1e-9 for v in vs) / len(vs)
            below = sum(v < est - 1e-9 for v in vs) / len(vs)
            assert at_or_below >= q - 0.01 and below <= q + 0.01


def test_heavy_hitters(spark, odd_dir):
    rows = _exact(odd_dir, "SELECT StockCode, count(*) FROM clean GROUP BY ALL")
    n = sum(c for _, c in rows)
    got = {r.StockCode: r.EstimatedLines for r in approx.heavy_hitter_products(spark, odd_dir).collect()}
    true = dict(rows)
    assert {k for k, c in true.items() if c > 0.01 * n} <= set(got)
    assert all(true[k] > 0.009 * n and abs(true[k] - v) <= 0.001 * n for k, v in got.items())


def _baskets(data_dir):
    rows = _exact(data_dir, "SELECT InvoiceNo, list(DISTINCT StockCode) FILTER (StockCode IS NOT NULL) FROM clean GROUP BY ALL")
    return [frozenset(items or []) for _, items in rows]


def _brute_itemsets(baskets, min_support=0.01):
    n = len(baskets)
    need = min_support * n
    counts, level = {}, [frozenset([i]) for i in {i for b in baskets for i in b}]
    while level:
        found = {}
        for s in level:
            c = sum(1 for b in baskets if s <= b)
            if c >= need:
                found[s] = c
        counts.update(found)
        keys = list(found)
        level = list({a | b for a, b in itertools.combinations(keys, 2) if len(a | b) == len(a) + 1})
    return counts, n


def test_frequent_itemsets_pairs_and_rules(spark, data_dir):
    counts, n = _brute_itemsets(_baskets(data_dir))
    got = {frozenset(r.Items): (r.Invoices, r.Support, r.Size) for r in approx.frequent_itemsets(spark, data_dir).collect()}
    assert set(got) == set(counts)
    assert all(got[k][0] == c and math.isclose(got[k][1], c / n) and got[k][2] == len(k) for k, c in counts.items())
    pairs = {(r.ItemA, r.ItemB): r.Invoices for r in approx.basket_pair_counts(spark, data_dir).collect()}
    assert pairs == {tuple(sorted(k)): c for k, c in counts.items() if len(k) == 2}
    rules = {(tuple(r.Antecedent), r.Consequent): r for r in approx.association_rules(spark, data_dir).collect()}
    expected = {}
    for s, c in counts.items():
        if len(s) < 2:
            continue
        for item in s:
            ante = s - {item}
            conf = c / counts[ante]
            if conf >= 0.2:
                expected[(tuple(sorted(ante)), item)] = (c / n, conf, conf / (counts[frozenset([item])] / n))
    assert set(rules) == set(expected)
    for k, (sup, conf, lift) in expected.items():
        r = rules[k]
        assert math.isclose(r.Support, sup) and math.isclose(r.Confidence, conf) and math.isclose(r.Lift, lift)


def test_pairs_do_not_need_the_larger_sets(spark):
    """Invented baskets that all hold the same 40 codes, and so share 2**40 sets."""
    lines = spark.range(200).selectExpr("string(id % 5) InvoiceNo", "string(id div 5) StockCode")
    pairs = basket_pair_counts(lines).collect()
    assert len(pairs) == 40 * 39 / 2 and {(r.Invoices, r.Support) for r in pairs} == {(5, 1.0)}
