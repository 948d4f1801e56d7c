import os

import pytest

from tillroll.operators.sequences import purchase_sequences
from tillroll.plans import tables
from tillroll.sources.workspace import checkpoint_root


def follows(days, items):
    """Whether a customer (code to days) bought the items in order, each on a later day."""
    end = None
    for item in items:
        later = [d for d in days.get(item, ()) if end is None or d > end]
        if not later:
            return False
        end = min(later)
    return True


@pytest.mark.parametrize("folder,least", [("small_dir", 0.1), ("odd_dir", 0.1), ("data_dir", 0.08)])
def test_against_all_customers(spark, request, folder, least):
    facts = tables.facts(spark, request.getfixturevalue(folder))
    customers = {}
    for r in facts.where("StockCode IS NOT NULL AND InvoiceDate IS NOT NULL").select("CustomerID", "StockCode", "InvoiceDate").collect():
        customers.setdefault(r.CustomerID, {}).setdefault(r.StockCode, set()).add(r.InvoiceDate.date())
    count = lambda items: sum(follows(days, items) for days in customers.values())
    enough = lambda n: n >= least * len(customers)
    single = [code for code in {c for days in customers.values() for c in days} if enough(count((code,)))]
    expected, level = {}, [(c,) for c in single]
    while level:
        level = [longer for items in level for c in single if enough(n := count(longer := (*items, c))) and not expected.update({longer: n})]
    got = {tuple(r.Items): r.Customers for r in purchase_sequences(facts, least).collect()}
    assert got == expected and len(got) > 10
    assert purchase_sequences(facts.limit(0)).count() == 0


def test_disk_does_not_grow_with_what_customers_follow(spark):
    """Invented purchases: ten customers buy 60 products on each of three days, and follow 219,600 sequences."""
    sales = spark.range(10 * 60 * 3).selectExpr("string(id % 10) CustomerID", "string(id div 10 % 60) StockCode", "timestamp(date_add(date'2024-01-01', int(id div 600))) InvoiceDate")
    stored = lambda: sum(os.path.getsize(os.path.join(top, f)) for top, _, files in os.walk(checkpoint_root(spark).removeprefix("file:")) for f in files)
    before = stored()
    assert purchase_sequences(sales).count() == 60**2 + 60**3
    assert stored() - before < 1_000_000
