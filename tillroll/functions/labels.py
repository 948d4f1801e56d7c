"""Display labels for chart tables.

``format_number`` rounds half to even on the exact binary value of the double, so 2.5 gives '2',
2.675 gives '2.67' and 0.25 gives '0.2'. A null value gives a null label.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

CURRENCY_SYMBOL = "£"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_label(c, places: int = 0, symbol: str = CURRENCY_SYMBOL) -> Column:
    """'£' plus the value with ``places`` decimals and comma thousands separators."""
    return F.concat(F.lit(symbol), F.format_number(_col(c), places))


def percent_label(c) -> Column:
    """The value with one decimal, no thousands separator, followed by '%'."""
    return F.concat(F.call_function("format_number", _col(c), F.lit("0.0")), F.lit("%"))


def count_label(c) -> Column:
    """A count as plain decimal digits."""
    return _col(c).cast("string")


def period_label(year="Year", month="Month") -> Column:
    """Zero-padded 'YYYY-MM'; null when either part is null."""
    y, m = _col(year), _col(month)
    return F.concat(F.lpad(y.cast("string"), 4, "0"), F.lit("-"), F.lpad(m.cast("string"), 2, "0"))
