import hashlib
import random

from ledgerflow.llm.repeated_passages import remove_repeated


def plain(docs):
    """Every 100-byte string of every document, in order."""
    seen, out = set(), []
    for doc_id, text in sorted(docs, key=lambda d: d[0]):
        data = (text or "").encode()
        gone = set()
        for at in range(len(data) - 99):
            part = data[at : at + 100]
            if part in seen:
                gone.update(range(at, at + 100))
            seen.add(part)
        kept = bytes(b for i, b in enumerate(data) if i not in gone)
        spans = sum(i - 1 not in gone for i in gone)
        out.append((doc_id, len(data), len(gone), spans, hashlib.sha256(kept).hexdigest()))
    return out


def test_equals_plain_version(spark):
    rng = random.Random(3)
    some = lambda n: "".join(rng.choice("abcdé fgh") for _ in range(n))
    shared = [some(n) for n in (99, 100, 130, 700)]
    docs = [(i, "".join(rng.choice([some(rng.randrange(150)), rng.choice(shared)]) for _ in range(9))) for i in range(0, 80, 2)]
    long = some(900)
    docs += [(1, long), (7, long), (9, long[:400] + "#" + long[401:]), (11, None), (13, ""), (15, "ab" * 600), (17, "x" * 500), (19, "b" + "ab" * 100), (-5, long[50:])]
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    got = sorted(tuple(r)[:5] for r in remove_repeated(df).collect())
    assert got == plain(docs)


def test_repeated_rows_keep_their_text(spark):
    text = " ".join(map(str, range(100)))
    rows = [(None, text, 1), (4, text + "!", 2), (4, text + "!", 2), (6, "short", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    got = [(r.doc_id, r.n_removed) for r in remove_repeated(docs).orderBy("doc_id").collect()]
    assert got == [(None, 0), (4, len(text)), (4, len(text)), (6, 0)]
    assert remove_repeated(docs.limit(0)).count() == 0


def test_strings_that_repeat_within_a_few_bytes(spark):
    rng = random.Random(4)
    some = lambda n: "".join(rng.choice("abcdefgh") for _ in range(n))
    docs = [(1, "x" * 150), (2, some(40) + "-" * 120 + some(40)), (3, some(7) * 20), (4, some(60) * 3), (5, "y" * 237)]
    got = sorted(tuple(r)[:5] for r in remove_repeated(spark.createDataFrame(docs, "doc_id long, text string")).collect())
    assert got == plain(docs)
    assert all(n_removed for _, _, n_removed, *_ in got)
