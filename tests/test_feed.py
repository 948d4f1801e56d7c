"""Feed jobs against a line-by-line Python statement of the same rules."""

import datetime
import math
import os
import re
import statistics
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import feed_rules as ref
from tillroll.operators import feed, upsert
from tillroll.plans import feed as feed_jobs


def _rows(data_dir):
    t = pq.read_table(os.path.join(data_dir, "line_files.parquet")).to_pylist()
    for r in t:
        r["arrived_at"] = r["arrived_at"].astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return t


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-9)
    return a == b


def _eq_rows(got, exp):
    assert len(got) == len(exp)
    for g, e in zip(got, exp):
        assert len(g) == len(e) and all(_same(x, y) for x, y in zip(g, e)), (g, e)


def _latest(rows):
    latest = {}
    for r in rows:
        latest[r["file_name"]] = max(latest.get(r["file_name"], r["arrived_at"]), r["arrived_at"])
    out = {}
    for r in rows:
        if r["arrived_at"] == latest[r["file_name"]]:
            out[(r["file_name"], r["line_no"])] = r
    return out


def _row_key(t):
    return (t[0], t[1], t[2], repr(t[3:]))


def test_parse_csv_lines(spark, odd_dir):
    got = feed_jobs.parse_csv_lines(spark, odd_dir).collect()
    exp = []
    for r in _rows(odd_dir):
        if r["line_no"] == 1 or ref.strip_cr(r["line"]) == "":
            continue
        exp.append((r["file_name"], r["arrived_at"], r["line_no"], *ref.parse(r["line"])))
    _eq_rows(sorted([tuple(r) for r in got], key=_row_key), sorted(exp, key=_row_key))


def test_ingest_csv_feed(spark, odd_dir):
    got = feed_jobs.ingest_csv_feed(spark, odd_dir).collect()
    exp = []
    for (name, no), r in _latest(_rows(odd_dir)).items():
        if no == 1 or ref.strip_cr(r["line"]) == "":
            continue
        p = ref.parse(r["line"])
        if ref.is_clean(p):
            exp.append((name, no, *ref.fact(p)))
    exp = [e[:-1] + (None if e[-1] == "" else e[-1],) for e in exp]
    _eq_rows(sorted([tuple(r) for r in got], key=lambda t: (t[0], t[1])), sorted(exp, key=lambda t: (t[0], t[1])))


def test_file_arrival_audit(spark, odd_dir):
    got = {(r.file_name, r.arrived_at): r for r in feed_jobs.file_arrival_audit(spark, odd_dir).collect()}
    deliveries = {}
    for r in _rows(odd_dir):
        deliveries.setdefault((r["file_name"], r["arrived_at"]), {})[r["line_no"]] = r["line"]
    assert set(got) == set(deliveries)
    order = {}
    for name, at in sorted(deliveries):
        order[(name, at)] = sum(1 for n, a in deliveries if n == name and a <= at)
    for key, lines in deliveries.items():
        g = got[key]
        data = [ref.strip_cr(t) for n, t in lines.items() if n != 1 and ref.strip_cr(t) != ""]
        bad = 0
        latest = None
        for t in data:
            f = ref.split_line(t)
            q = f[3] if len(f) > 3 and f[3] != "" else None
            p = f[5] if len(f) > 5 and f[5] != "" else None
            if len(f) != 8 or (q is not None and ref.to_int(q) is None) or (p is not None and ref.to_float(p) is None):
                bad += 1
            d = ref.parse_date(f[4] if len(f) > 4 and f[4] != "" else None)
            if d is not None and (latest is None or d > latest):
                latest = d
        assert g.Delivery == order[key]
        assert g.HeaderOk == (ref.strip_cr(lines.get(1, "\0")) == ref.HEADER)
        assert (g.DataLines, g.BadLines, g.LatestInvoiceTime) == (len(data), bad, latest), key
        if latest is not None:
            assert math.isclose(g.LagHours, (key[1] - latest).total_seconds() / 3600, abs_tol=1e-6)


def test_upsert_matches_latest_delivery_and_is_idempotent(spark, odd_dir):
    got = feed_jobs.upsert_redelivered_files(spark, odd_dir, batches=3)
    facts = feed_jobs.ingest_csv_feed(spark, odd_dir)
    a = sorted(tuple(r) for r in got.drop("arrived_at").collect())
    b = sorted(tuple(r) for r in facts.collect())
    assert a == b
    # Re-applying an old span of deliveries changes nothing.
    lines = spark.read.parquet(os.path.join(odd_dir, "line_files.parquet"))
    path = tempfile.mkdtemp(prefix="upsert-") + "/t"
    upsert.merge_in_order(spark, lines, 2, path)
    before = sorted(tuple(r) for r in upsert.read_upserted(spark, path).collect())
    # Deliveries are applied whole: cut by arrival time, never inside a delivery.
    cut = lines.select(F.percentile_approx("arrived_at", 0.5)).first()[0]
    upsert.merge_deliveries(spark, path, lines.where(F.col("arrived_at") < F.lit(cut)), merge=2)
    after = sorted(tuple(r) for r in upsert.read_upserted(spark, path).collect())
    assert before == after
    assert len(before) == len(a)
    upsert.compact(spark, path, path + "-compact")
    assert before == sorted(tuple(r) for r in upsert.read_upserted(spark, path + "-compact").collect())


def test_latest_deliveries_one_row_per_key(spark, odd_dir):
    lines = spark.read.parquet(os.path.join(odd_dir, "line_files.parquet"))
    latest = feed.latest_deliveries(lines)
    assert latest.count() == latest.select("file_name", "line_no").distinct().count()
    assert latest.where(F.col("line_no") == 1).count() == lines.select("file_name").distinct().count()


def _feed(spark, rows):
    return spark.createDataFrame(rows, "file_name string, arrived_at timestamp, line_no int, line string")


def test_upsert_redelivery_that_empties_a_day(spark):
    """Invented deliveries: a file replaced by a version whose only line is cancelled."""
    t1 = datetime.datetime(2023, 6, 25, 3, 0)
    t2 = datetime.datetime(2023, 6, 28, 3, 0)
    name = "drops/2023/06/24/store001-000.csv"
    header = ",".join(ref.FIELDS)
    first = _feed(spark, [
        (name, t1, 1, header),
        (name, t1, 2, "9001,A1,RED MUG,2,6/24/2023 9:00,5.0,10001,Albarre"),
        (name, t1, 3, "9001,B2,BLUE MUG,1,6/24/2023 9:00,4.0,10001,Albarre"),
    ])
    second = _feed(spark, [
        (name, t2, 1, header),
        (name, t2, 2, "C9001,A1,RED MUG,-2,6/24/2023 9:00,5.0,10001,Albarre"),
    ])
    path = tempfile.mkdtemp(prefix="upsert-") + "/t"
    upsert.merge_deliveries(spark, path, first, merge=0)
    assert upsert.read_upserted(spark, path).count() == 2
    upsert.merge_deliveries(spark, path, second, merge=1)
    assert upsert.read_upserted(spark, path).count() == 0
    # The older delivery applied again after the newer one changes nothing.
    upsert.merge_deliveries(spark, path, first, merge=2)
    assert upsert.read_upserted(spark, path).count() == 0
    # Both deliveries in one batch: the later one wins.
    both = tempfile.mkdtemp(prefix="upsert-") + "/t"
    upsert.merge_deliveries(spark, both, first.unionByName(second), merge=0)
    assert upsert.read_upserted(spark, both).count() == 0


def test_fields_are_split_once_per_line(spark, odd_dir):
    """The cleaning filter tests parsed columns; it does not parse the line again."""
    lines = spark.read.parquet(os.path.join(odd_dir, "line_files.parquet"))
    facts = feed.feed_facts(feed.parse_lines(lines), ["file_name", "line_no"])
    plan = facts._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 1, plan


def test_late_file_summary_matches_sql(spark, odd_dir, data_dir):
    from tests.oracle import assert_matches

    for d in (data_dir, odd_dir):
        assert_matches(feed_jobs.late_file_summary(spark, d), d, feed_jobs.LATE_FILE_SUMMARY_SQL, ordered=True)


def _parsed(lines):
    """Parsed data lines of a {(file_name, line_no): row} mapping, by file."""
    return [
        (name, ref.parse(r["line"])) for (name, no), r in lines.items() if no != 1 and ref.strip_cr(r["line"]) != ""
    ]


def test_store_day_completeness(spark, odd_dir):
    latest = _latest(_rows(odd_dir))
    invoices = {}
    for name, _ in latest:
        m = re.fullmatch(r"drops/(\d{4})/(\d{2})/(\d{2})/([^/]+)\.csv", name)
        if m:
            invoices[name] = (m[4], datetime.date(*map(int, m.groups()[:3])), set())
    for name, p in _parsed(latest):
        if name in invoices and p[0] is not None:
            invoices[name][2].add(p[0])
    counts = {(store, day): len(numbers) for store, day, numbers in invoices.values()}
    end = max(day for _, day in counts)
    exp = {}
    for store in {s for s, _ in counts}:
        own = {d: n for (s, d), n in counts.items() if s == store}
        usual, day = statistics.median(own.values()), min(own)
        while day <= end:
            n = own.get(day, 0)
            exp[store, day] = (day in own, n, usual, n / usual * 100 if usual else None)
            day += datetime.timedelta(days=1)
    got = feed_jobs.store_day_completeness(spark, odd_dir).collect()
    assert len(got) == len(exp)
    for r in got:
        assert tuple(r)[2:5] == exp[r.Store, r.Day][:3]
        assert r.PctOfUsual == pytest.approx(exp[r.Store, r.Day][3])


def test_revenue_as_known(spark, odd_dir):
    rows = _rows(odd_dir)
    months = sorted({(r["arrived_at"].year, r["arrived_at"].month) for r in rows})
    (year, month), exp = months[0], {}
    while (year, month) <= months[-1]:
        seen = [r for r in rows if (r["arrived_at"].year, r["arrived_at"].month) <= (year, month)]
        for _, p in _parsed(_latest(seen)):
            if ref.is_clean(p):
                f = ref.fact(p)
                key = (f"{year:04d}-{month:02d}", f[4] and f[4].year, f[4] and f[4].month)
                total, n = exp.get(key, (None, 0))
                exp[key] = (total if f[7] is None else (total or 0.0) + f[7], n + 1)
        year, month = (year + month // 12, month % 12 + 1)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in feed_jobs.revenue_as_known(spark, odd_dir).collect()}
    assert set(got) == set(exp)
    for key, (total, n) in exp.items():
        assert got[key][1] == n and got[key][0] == pytest.approx(total), key
