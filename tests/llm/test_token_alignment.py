"""Texts made up for these tests, odd ones included, against lining tokens up one by one."""

import collections
import hashlib
import itertools
import random

import numpy as np

from ledgerflow.llm.queries import tokenizer_file
from ledgerflow.llm.token_alignment import ByteLevel, Pieces, align_tokenizers, merge_groups

PATHS = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
TEXTS = [
    "Hello world", "Hello world", None, "", " ", "a▁b", "<|endoftext|> and </s>", "naïve 😀 été　\n\n\t x", "\x00 zero",
    "word " * 3000, " " * 20000 + "x", "a" * 9000, "12345 ６７", "İi̇ é",
]


def grouped(a, b):
    shared = sorted(set(a) & set(b))
    return [[sum(s < end for s in shared) for end in ends] for ends in (a, b)]


def test_merge_in_pieces_of_any_size():
    rng = random.Random(4)
    for n in range(60):
        top = rng.randrange(1, 80)
        a, b = (sorted({*rng.sample(range(1, 100), rng.randrange(60)), 100 + top}) for _ in range(2))
        for piece in (1, 2, 7, 500):
            assert [g.tolist() for g in merge_groups(np.array(a), np.array(b), piece)] == grouped(a, b)


def plain(texts):
    first, second = ByteLevel(PATHS[0]), Pieces(PATHS[1])
    rows, links, holders = [], [], collections.Counter()
    for text in texts:
        ids = []
        if text:
            ids = [first.slow.encode(" " + text, add_special_tokens=False).ids, second.model.encode(text)]
            parts = [[v.pieces[i] for i in found] for v, found in zip((first, second), ids)]
            if any(b"".join(p) != (" " + text).encode() for p in parts):
                ids = []
        if not ids:
            rows.append((0, 0, 0, 0, ""))
            links.append({})
            continue
        ends = [list(itertools.accumulate(map(len, p))) for p in parts]
        shared = sorted(set(ends[0]) & set(ends[1]))
        groups = [([], []) for _ in shared]
        for side in (0, 1):
            for number, place in zip(ids[side], np.searchsorted(shared, ends[side])):
                groups[place][side].append(number)
        counted = collections.Counter(pair for group in groups for pair in itertools.product(*group))
        holders.update(counted.keys())
        links.append(counted)
        spelled = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        rows.append((len(ids[0]), len(ids[1]), len(shared), sum(counted.values()), hashlib.sha256(spelled.encode()).hexdigest()))
    top = collections.Counter()
    for (a, _), n in holders.items():
        top[a] = max(top[a], n)
    return [
        row[:4] + (sum(n for p, n in found.items() if holders[p] == top[p[0]]), sum(n * holders[p] for p, n in found.items()), row[4])
        for row, found in zip(rows, links)
    ]


def test_equals_plain_version(spark):
    docs = spark.createDataFrame([(i, text, i) for i, text in enumerate(TEXTS)], "doc_id long, text string, n_a int")
    got = {row.doc_id: tuple(row)[1:] for row in align_tokenizers(docs, *PATHS).collect()}
    assert [got[i] for i in range(len(TEXTS))] == plain(TEXTS)


def test_rows_without_ids_and_empty_table(spark):
    schema = "doc_id long, text string"
    rows = align_tokenizers(spark.createDataFrame([(None, "one"), (None, "one"), (3, None)], schema), *PATHS).collect()
    assert sorted((r.doc_id or 0, r.n_a, r.count_sum) for r in rows) == [(0, 1, 2), (0, 1, 2), (3, 0, 0)]
    assert align_tokenizers(spark.createDataFrame([], schema), *PATHS).collect() == []


def test_quick_and_plain_byte_level_ids_agree():
    rng, vocabulary = random.Random(8), ByteLevel(PATHS[0])
    pool = [chr(c) for c in [*range(128), *range(160, 600), *range(0x400, 0x440), *range(0x1F600, 0x1F620), 0x2028, 0x3000, 0x200D]]
    for _ in range(2000):
        text = "".join(rng.choice(pool[:128] if rng.random() < 0.7 else pool) for _ in range(rng.randrange(1, 50)))
        assert vocabulary._ids(text).tolist() == vocabulary.slow.encode(text, add_special_tokens=False).ids
