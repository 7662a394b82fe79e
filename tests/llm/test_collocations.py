"""Phrases of made-up texts, against counting them one by one."""

import collections
import random
import re

from ledgerflow.llm import collocations as module
from ledgerflow.llm.collocations import Trie, _steps, collocations

SCHEMA = "doc_id long, text string, lang string, score int"
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain(rows, least, best):
    found, total = collections.defaultdict(collections.Counter), collections.Counter()
    for _, text, lang, _ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for n in range(1, 5):
                found[lang or "und"].update(zip(*(words[i:] for i in range(n))))
    out = set()
    for lang, counts in found.items():
        often = {p: n for p, n in counts.items() if len(p) > 1 and n >= least}
        inside = lambda p, q: len(p) < len(q) and any(q[i : i + len(p)] == p for i in range(len(q)))
        ranked = []
        for p, a in often.items():
            if any(inside(p, q) and 100 * n >= 80 * a for q, n in often.items()):
                continue
            score, k = min((2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        for rank, (score, a, p, l, r) in enumerate(sorted(ranked)[:best], 1):
            out.add((lang, rank, p.decode(), -a, l, r, total[lang], -score))
    return out


def made_up_rows():
    rng = random.Random(5)
    words = ["The", "of", "new", "york", "é\x01", "\x00", "ÀB", "a", " "]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t ", ". ", "\n", ";"]) for _ in range(n))
    rows = [(i, text(rng.randrange(60)), rng.choice(["en", "de", None, "und"]), i) for i in range(60)]
    rows += [(100, None, "en", 0), (None, "", None, None), (101, " \t\n", "xx", 1), (102, "new york " * 5000, "en", 2)]
    return rows + rows[:3]


def test_equals_plain_version(spark):
    rows = made_up_rows()
    got = collocations(spark.createDataFrame(rows, SCHEMA), least=4, best=30)
    assert {tuple(r) for r in got.collect()} == plain(rows, 4, 30)


def test_bursting_and_spilling_lose_nothing(spark, monkeypatch):
    monkeypatch.setattr(module, "CONTAINER_WINDOWS", 20)
    rng = random.Random(6)
    trie, expected = Trie(), collections.Counter()
    for _ in range(5):
        words = [rng.choice("abcdefgh").encode() for _ in range(400)]
        trie.add(b" ".join(words))
        expected.update(tuple(words[i : i + 4]) for i in range(400))
    assert len(trie.containers) > 10
    names, windows, counts = trie.spill()
    found = {tuple(names[rank - 1] for rank in window if rank): n for window, n in zip(windows.tolist(), counts.tolist())}
    assert found == expected and trie.size == 0


def test_long_texts_are_cut_only_at_breaks(monkeypatch):
    monkeypatch.setattr(module, "STEP_BYTES", 10)
    for text in (b"", b"a b. c d e f g h i. j", b"no break at all in here", b"a. b. c. d. e. f. g. h."):
        steps = list(_steps(text))
        assert b"".join(steps) == text and all(step.endswith(b".") for step in steps[:-1])


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    """Counts made up so that their products need more than 64 bits."""
    big = 3_000_000_000_000_007
    rows = [("en", "a b", 2, big), ("en", "a", 1, big + 1), ("en", "b", 1, 2 * big), ("en", None, 0, 4 * big)]
    monkeypatch.setattr(module, "phrase_counts", lambda docs, least: spark.createDataFrame(rows, module.COUNT_SCHEMA))
    (row,) = collocations(spark.createDataFrame([], SCHEMA)).collect()
    assert row.score == 2_000_000 * big // (3 * big + 1)


def test_windows_end_before_rare_pairs(spark):
    """Made-up texts where one phrase is frequent and all other pairs are rare."""
    rng = random.Random(7)
    rows = [(i, " ".join(["new york city", *(f"w{rng.randrange(10**6)}" for _ in range(50))]), "en", 0) for i in range(40)]
    texts = spark.createDataFrame(rows, SCHEMA).selectExpr("lang", "CAST(text AS BINARY) text")
    trie = Trie("en", module.frequent_pairs(texts, 20_000, 30))
    for _, text, _, _ in rows:
        trie.add(text.encode())
    names, windows, counts = trie.spill()
    longer = {b" ".join(names[rank - 1] for rank in window if rank): n
              for window, n in zip(windows.tolist(), counts.tolist()) if window[1]}
    assert longer[b"new york city"] == longer[b"york city"] == 40
    assert len(longer) < 50 and counts.sum() == 40 * 53
