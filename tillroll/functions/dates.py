"""The invoice date rule.

Invoice times are wall-clock text written ``M/d/yyyy H:mm``: one or two digits for month, day and
hour, four for the year, two for the minutes, and nothing else around them. Any other text, a
seconds part or an impossible date (2/30, 13/1, 24:00) gives null and the line is kept.

The rule is a regular-expression shape check (the datetime parser alone would accept longer digit
runs) followed by ``try_to_timestamp``, which rejects impossible dates and never raises, whatever
the session's ANSI setting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month / day / four-digit year, space, hour : two-digit minutes; \z so a trailing newline fails.
INVOICE_DATE_SHAPE = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


INVOICE_DATE_FORMAT = "M/d/yyyy H:mm"


def parse_invoice_date(c="InvoiceDate", fmt: str = INVOICE_DATE_FORMAT, strict: bool = False) -> Column:
    """Timestamp of an ``M/d/yyyy H:mm`` text in the session time zone, or null if it does not read.

    ``fmt`` reads another datetime pattern (the digit-count shape check applies to the default
    pattern only). ``strict`` makes text that does not read an error in an ANSI session instead
    of a null, for loads that must stop on bad dates.
    """
    c = _col(c)
    if strict:
        return F.to_timestamp(c, F.lit(fmt))
    parsed = F.try_to_timestamp(c, F.lit(fmt))
    return F.when(c.rlike(INVOICE_DATE_SHAPE), parsed) if fmt == INVOICE_DATE_FORMAT else parsed


def parse_invoice_date_utc(c="InvoiceDate") -> Column:
    """Like :func:`parse_invoice_date`, but the wall clock is read as UTC whatever the session zone.

    The session-zone parse is shifted by the session zone's offset at that wall-clock time.
    """
    return F.from_utc_timestamp(parse_invoice_date(c), F.current_timezone())


def invoice_year(ts="InvoiceDate") -> Column:
    return F.year(_col(ts)).cast("int")


def invoice_month(ts="InvoiceDate") -> Column:
    return F.month(_col(ts)).cast("int")
