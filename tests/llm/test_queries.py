"""Digest columns of the corpus queries against plain Python over the test tables."""

import hashlib
import os
import re

from tillroll.llm import queries

PATTERNS = {
    "assign": re.compile(r"""(?ai:(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+))"""),
    "access": re.compile("AKIA[A-Z0-9]+"),
    "hex": re.compile("[0-9a-f]+"),
}
LEAST = {"access": 20, "hex": 24}


def test_secret_spans(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet")).collect()
    got = {r.doc_id: r for r in queries.secret_spans(spark, data_dir).collect()}
    total = 0
    for doc in docs:
        found = []
        for kind, pattern in PATTERNS.items():
            for m in pattern.finditer(doc.text or ""):
                if len(m[2]) >= 6 if kind == "assign" else len(m[0]) >= LEAST[kind]:
                    found.append((m.start(), list(PATTERNS).index(kind), f"{kind}:{m.start()}:{m.end()}"))
        row, listed = got[doc.doc_id], ",".join(x[2] for x in sorted(found))
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(x[1] == k for x in found) for k in range(3)]
        total += len(found)
    assert total > 10 and len(got) == len(docs)


def test_every_record_has_its_row(spark, data_dir, odd_dir):
    for folder in (data_dir, odd_dir):
        for query, name in ((queries.without_recurring_lines, "documents"), (queries.source_mixture, "documents"), (queries.page_texts, "pages")):
            rows = query(spark, folder).collect()
            assert len(rows) == spark.read.parquet(os.path.join(folder, f"{name}.parquet")).count()
