import random

import pytest
import xxhash

from ledgerflow.llm.components import components
from ledgerflow.llm.near_duplicates import fingerprint, near_duplicate_groups, near_links, segments


def plain_fingerprint(text, k=4):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
    for space in "\t\n\x0b\x0c\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return bits - (1 << 64) if bits >= 1 << 63 else bits


def groups(nodes, near):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for i, a in enumerate(nodes):
        for b in nodes[:i]:
            if near(a, b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {n: find(n) for n in nodes}


def test_fingerprint_equals_plain_version():
    texts = ["", "  \n ", "One", "a b c", "A\tb  C d", "é\xa0x É y z \x1c w", "w " * 70000 + "end"]
    assert [fingerprint(t) for t in texts] == [plain_fingerprint(t) for t in texts]


@pytest.mark.parametrize("max_bits", range(6))
def test_segments_leave_no_near_pair_out(max_bits):
    parts = segments(max_bits)
    assert sum(width for _, width, _ in parts) == 64
    assert sum(allowed + 1 for _, _, allowed in parts) > max_bits


@pytest.mark.parametrize("crowded", [16384, 5])
def test_links_connect_what_brute_force_connects(spark, crowded):
    rng = random.Random(7)
    nodes = {0, -1}
    for _ in range(25):
        at = rng.getrandbits(64) - (1 << 63)
        for _ in range(rng.choice([1, 3, 40])):
            for bit in rng.sample(range(63), rng.choice([1, 2, 3, 4])):
                at ^= 1 << bit
            nodes.add(at)
    nodes = sorted(nodes)
    links = near_links(spark.createDataFrame([(n,) for n in nodes], "fingerprint long"), 4, crowded)
    found = {r.node: r.root for r in components(links).collect()}
    assert {n: found.get(n, n) for n in nodes} == groups(nodes, lambda a, b: (a ^ b).bit_count() <= 4 if (a ^ b) >= 0 else ((a ^ b) % (1 << 64)).bit_count() <= 4)


def test_groups_of_odd_rows(spark):
    long = " ".join(f"word{i}" for i in range(400))
    rows = [(5, long, 1), (3, long + " more", 1), (9, "something else entirely here", 1), (7, None, 1), (8, "", 1), (5, long, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    got = sorted((r.doc_id, r.component_id) for r in near_duplicate_groups(docs).collect())
    assert got == [(3, 3), (5, 3), (5, 3), (7, 7), (8, 7), (9, 9)]
    assert near_duplicate_groups(docs.limit(0)).count() == 0
