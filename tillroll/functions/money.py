"""Money arithmetic.

Line revenue is a double (quantity times price). Sums of money are taken in ``decimal(28,8)`` and
cast back to double: a double sum depends on the order rows reach the aggregate, so the same data
would give slightly different totals under different partitionings. The decimal sum is exact for
every price with up to eight decimals and gives the same total however the work is split.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

MONEY_SUM_TYPE = "decimal(28,8)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_sum(c="Revenue", over: WindowSpec | None = None) -> Column:
    """Sum of a money column, nulls skipped; null when every value is null.

    Amounts that decimals cannot hold to nine digits (huge, tiny, infinite or not a number) make
    it a plain double sum, so they count like any other. With ``over`` it is a window sum. Sums of
    sums may be taken in stages.
    """
    value = _col(c).cast("double")
    exact = value.try_cast(MONEY_SUM_TYPE)
    fits = F.coalesce(F.abs(value - exact.cast("double")) <= F.abs(value) * 1e-9, value.isNull())
    parts = [F.bool_or(~fits), F.sum(value), F.sum(exact)]
    unfit, plain, total = parts if over is None else [p.over(over) for p in parts]
    return F.when(unfit, plain).otherwise(total.cast("double"))


def pct_change(cur, prev) -> Column:
    """(cur - prev) / prev * 100, unrounded; null when prev is 0 or either side is null."""
    cur, prev = _col(cur), _col(prev)
    return F.try_divide(cur - prev, prev) * F.lit(100.0)


def safe_ratio(num, den) -> Column:
    """num / den as double, null when den is 0 or null."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))
