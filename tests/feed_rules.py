"""A plain-Python statement of the feed rules, line by line, used to check the Spark jobs."""

import datetime
import re

FIELDS = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country"]
HEADER = ",".join(FIELDS)
DATE = re.compile(r"(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})")


def split_line(s):
    fields, cur, inq, i = [], [], False, 0
    while i < len(s):
        ch = s[i]
        if inq:
            if ch == '"':
                if i + 1 < len(s) and s[i + 1] == '"':
                    cur.append('"')
                    i += 1
                else:
                    inq = False
            else:
                cur.append(ch)
        elif ch == '"':
            inq = True
        elif ch == ",":
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
        i += 1
    fields.append("".join(cur))
    return fields


def strip_cr(s):
    return s[:-1] if s.endswith("\r") else s


def to_int(t):
    if t is None or not re.fullmatch(r"[+-]?\d+", t):
        return None
    v = int(t)
    return v if -(2**31) <= v < 2**31 else None


def to_float(t):
    if t is None or not re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", t):
        return None
    return float(t)


def parse(line):
    f = split_line(strip_cr(line))
    f = (f + [None] * 8)[:8]
    f = [None if v == "" else v for v in f]
    f[3] = to_int(f[3])
    f[5] = to_float(f[5])
    return tuple(f)


def parse_date(t):
    if t is None:
        return None
    m = DATE.fullmatch(t)
    if not m:
        return None
    mo, d, y, h, mi = map(int, m.groups())
    try:
        return datetime.datetime(y, mo, d, h, mi)
    except ValueError:
        return None


def is_clean(r):
    inv, qty, cust = r[0], r[3], r[6]
    return inv is not None and not inv.startswith("C") and qty is not None and qty > 0 and cust is not None


def fact(r):
    rev = None if r[3] is None or r[5] is None else r[3] * r[5]
    return (r[0], r[1], r[2], r[3], parse_date(r[4]), r[5], r[6], rev, r[7])
