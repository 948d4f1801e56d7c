"""Near-duplicate groups against brute force over all pairs."""

import itertools
import random

import xxhash

from tillroll.llm.components import connected_components
from tillroll.llm.simhash import fingerprint_links, keep_one, near_duplicates, simhash


def plain_simhash(text, width=3):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
    shingles = [" ".join(words[k : k + width]) for k in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(items, linked):
    label = {i: i for i in items}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_fingerprint_is_the_majority_of_shingle_bits():
    for text in (None, "", " \n ", "One", "a B", "a b c", "The cat sat on the mat. The CAT sat on the mat É é", "x " * 30_000):
        assert simhash(text) % 2**64 == plain_simhash(text)


def test_links_connect_exactly_the_close_fingerprints(spark):
    rng = random.Random(5)
    prints = {0, 2**64 - 1}
    for _ in range(60):
        centre = rng.getrandbits(64)
        prints.add(centre)
        for _ in range(rng.randrange(8)):
            prints.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 6))))
    dense = rng.getrandbits(64)  # one crowded neighbourhood, larger than a leaf of the tree
    prints |= {dense ^ (1 << a) ^ (1 << b) ^ (1 << c) for a, b, c in itertools.product(range(14), range(14, 28), range(28, 36))}
    signed = [p - 2**64 if p >= 2**63 else p for p in prints]
    links = fingerprint_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"))
    got = {r.node: r.component for r in connected_components(links).collect()}
    close = [(a, b) for a, b in itertools.combinations(signed, 2) if ((a ^ b) % 2**64).bit_count() <= 3]
    assert {p: got.get(p, p) for p in signed} == plain_components(signed, close)


def test_odd_documents(spark):
    text = "one two three four five six seven eight nine ten " * 5
    rows = [(7, text, 1), (3, text + "eleven", 2), (3, text + "eleven", 2), (9, None, 3), (5, "", 4), (None, " ", 5), (8, "alone here entirely now", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component long")
    found = sorted((r.doc_id or 0, r.component_id) for r in near_duplicates(docs).collect())
    close = (simhash(text) ^ simhash(text + "eleven")) % 2**64
    assert close.bit_count() <= 3
    assert found == [(0, 5), (3, 3), (3, 3), (5, 5), (7, 3), (8, 8), (9, 5)]
    kept = keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 5, 8]
    assert near_duplicates(docs.limit(0)).count() == 0 == keep_one(docs.limit(0)).count()
