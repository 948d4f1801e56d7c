"""Market baskets: which products are bought together.

A basket is the set of distinct non-null stock codes on the clean lines of one invoice. Sets are counted
one size after another, and only sets whose parts are frequent are tried.
"""

from pyspark.sql import DataFrame

from tillroll.operators.patterns import frequent_patterns

MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.2


def itemsets(facts: DataFrame, min_support: float, longest: int | None = None) -> tuple[dict[tuple[str, ...], int], int]:
    """Every set of up to ``longest`` codes contained in at least ``min_support`` of the baskets, sorted,
    with its number of baskets; and the number of all baskets, those without a known code included."""
    return frequent_patterns(facts, "InvoiceNo", "StockCode", min_support, longest=longest)


def frequent_itemsets(facts: DataFrame, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Every set of codes contained in at least ``min_support`` of the baskets."""
    sets, baskets = itemsets(facts, min_support)
    rows = [([*items], len(items), n, n / baskets) for items, n in sets.items()]
    return facts.sparkSession.createDataFrame(rows, "Items array<string>, Size int, Invoices long, Support double")


def basket_pair_counts(facts: DataFrame, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Pairs of codes bought together in at least ``min_support`` of the baskets."""
    sets, baskets = itemsets(facts, min_support, longest=2)
    rows = [(*items, n, n / baskets) for items, n in sets.items() if len(items) == 2]
    return facts.sparkSession.createDataFrame(rows, "ItemA string, ItemB string, Invoices long, Support double")


def association_rules(
    facts: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Rules with one consequent whose union is frequent and whose confidence is high enough."""
    sets, baskets = itemsets(facts, min_support)
    rules = []
    for items, n in sets.items():
        for i, consequent in enumerate(items if len(items) > 1 else ()):
            antecedent = items[:i] + items[i + 1 :]
            confidence = n / sets[antecedent]
            if confidence >= min_confidence:
                rules.append(([*antecedent], consequent, n / baskets, confidence, confidence / (sets[consequent,] / baskets)))
    return facts.sparkSession.createDataFrame(rules, "Antecedent array<string>, Consequent string, Support double, Confidence double, Lift double")
