"""Near-duplicate documents by SimHash and multi-index hashing.

A document's fingerprint has a bit set where more than half of its word
shingles' hashes have it.  Two documents are linked when their fingerprints
differ in few bits, and the links' connected components are the groups of near
duplicates.

The index cuts fingerprints into segments.  If two fingerprints differ in at
most ``max_bits`` bits, then in at least one segment they differ in no more
bits than that segment's share, so every fingerprint is filed under its own
value of each segment and under the values within that small Hamming ball.
Fingerprints that meet under a value are compared in full.  Under one value a
spanning forest of the links is enough; all pairs are never written out.
Values shared by more fingerprints than ``crowded`` are left to a second index
whose keys are whole fingerprints with half of the allowed bits flipped: two
fingerprints share such a key exactly if they are within the distance, and a
crowd spreads over many keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.components import components
from ledgerflow.llm.staging import stage

BITS = 64


def fingerprint(text: str, shingle_words: int = 4) -> int:
    """SimHash of the word shingles of ``text`` as a signed 64-bit number; 0 without words."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    begins = np.concatenate(([0], ends[:-1] + 1))
    span = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[i:j], 42) for i, j in zip(begins[: len(words) - span].tolist(), ends[span:].tolist(), strict=True)),
        np.uint64, len(words) - span,
    )
    votes = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes)).view(">i8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """doc_id and fingerprint (long) of every row; null texts count as empty."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = [fingerprint(text or "", shingle_words) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "fingerprint": prints})

    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return source.mapInPandas(hashed, "doc_id long, fingerprint long")


def segments(max_bits: int) -> list[tuple[int, int, int]]:
    """(lowest bit, width, allowed bits) of each segment.

    With shares a_i, sum(a_i + 1) > max_bits makes sure that one segment
    differs in at most a_i bits.  Shares are 1 or 0, widths nearly equal.
    """
    count = max(1, (max_bits + 2) // 2)
    ends = [BITS * i // count for i in range(count + 1)]
    exact = 2 * count - (max_bits + 1)
    return [(ends[i], ends[i + 1] - ends[i], 0 if i < exact else 1) for i in range(count)]


def _filed_under(fingerprint: Column, max_bits: int) -> Column:
    """Array of the index keys of a fingerprint, as structs (segment, value).

    Only set bits are flipped: of two values that differ in one bit, the one
    that has it set visits the other.
    """
    keys = []
    for number, (low, width, allowed) in enumerate(segments(max_bits)):
        value = F.shiftrightunsigned(fingerprint, low).bitwiseAND(F.lit((1 << width) - 1 if width < BITS else -1))
        flips = [0, *(1 << bit for bit in range(width))] if allowed else [0]
        for flip in flips:
            here = F.lit(flip if flip < 1 << 63 else flip - (1 << 64)).cast("long")
            key = F.struct(F.lit(number).alias("segment"), value.bitwiseXOR(here).alias("value"))
            keys.append(key if not flip else F.when(value.bitwiseAND(here) != 0, key))
    return F.filter(F.array(*keys), lambda k: k.isNotNull())


def _forest(prints: np.ndarray, max_bits: int) -> tuple[list, list]:
    """Links that connect what is connected among ``prints``, one less than each tree has nodes."""
    child, parent = [], []
    rest = prints
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            node = queue.pop()
            near = np.bitwise_count(rest ^ node) <= max_bits
            found = rest[near]
            child.append(found)
            parent.append(np.full(len(found), node))
            queue.extend(found)
            rest = rest[~near]
    return child, parent


def _near_links(max_bits: int, crowded: int):
    """Links among fingerprints filed under the same key, from rows sorted by key."""
    few = 24

    def links(keys: np.ndarray, prints: np.ndarray) -> Iterator[pd.DataFrame]:
        starts = np.flatnonzero(np.concatenate(([True], (keys[1:] != keys[:-1]).any(axis=1))))
        sizes = np.diff(np.append(starts, len(keys)))
        size_of = np.repeat(sizes, sizes)
        group = np.repeat(np.arange(len(starts)), sizes)
        a, b = [], []
        small = size_of <= few
        p, g = prints[small], group[small]
        for step in range(1, min(few, int(sizes.max()))):
            near = (g[step:] == g[:-step]) & (np.bitwise_count(p[step:] ^ p[:-step]) <= max_bits)
            a.append(p[step:][near])
            b.append(p[:-step][near])
        for at, size in zip(starts[sizes > few].tolist(), sizes[sizes > few].tolist(), strict=True):
            child, parent = _forest(np.unique(prints[at : at + size]), max_bits)
            a += child
            b += parent
        if a:
            yield pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)}).astype({"b": "Int64"})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, prints, overflow = np.empty((0, 2), np.int64), np.empty(0, np.int64), None
        for batch in batches:
            new_keys = batch[["segment", "value"]].to_numpy(np.int64)
            new_prints = batch["fingerprint"].to_numpy(np.int64)
            if overflow is not None:
                same = (new_keys == overflow).all(axis=1)
                yield pd.DataFrame({"a": new_prints[same], "b": pd.array([None] * int(same.sum()), "Int64")})
                new_keys, new_prints = new_keys[~same], new_prints[~same]
                if not len(new_keys):
                    continue
                overflow = None
            keys, prints = np.concatenate((keys, new_keys)), np.concatenate((prints, new_prints))
            last = int(np.flatnonzero((keys != keys[-1]).any(axis=1))[-1]) + 1 if (keys != keys[-1]).any() else 0
            if last:
                yield from links(keys[:last], prints[:last])
                keys, prints = keys[last:], prints[last:]
            if len(keys) > crowded:
                overflow = keys[0]
                yield pd.DataFrame({"a": prints, "b": pd.array([None] * len(prints), "Int64")})
                keys, prints = keys[:0], prints[:0]
        if len(keys):
            yield from links(keys, prints)

    return run


def _crowd_links(crowd: DataFrame, max_bits: int) -> DataFrame:
    """Links of fingerprints through the keys within half of the distance."""
    flips = [sum(1 << b for b in bits) for n in range((max_bits + 1) // 2 + 1) for bits in combinations(range(BITS), n)]
    masks = F.array(*[F.lit(m - (1 << 64) if m >= 1 << 63 else m).cast("long") for m in flips])
    keyed = crowd.select("a", F.explode(masks).alias("m")).select("a", F.col("a").bitwiseXOR(F.col("m")).alias("key"))
    lowest = keyed.groupBy("key").agg(F.min("a").alias("b"), F.max("a").alias("top")).filter("b < top")
    return keyed.join(lowest, "key").filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits).select("a", "b")


def near_links(prints: DataFrame, max_bits: int = 4, crowded: int = 16384) -> DataFrame:
    """Links (a, b) that connect exactly the fingerprints connected by steps of
    at most ``max_bits`` differing bits.  ``prints``: distinct ``fingerprint``."""
    filed = prints.select("fingerprint", F.explode(_filed_under(F.col("fingerprint"), max_bits)).alias("k"))
    filed = filed.select("k.segment", "k.value", "fingerprint")
    dealt = filed.repartition("segment", "value").sortWithinPartitions("segment", "value")
    found = stage(dealt.mapInPandas(_near_links(max_bits, crowded), "a long, b long"), "near-links")
    crowd = found.filter("b IS NULL").select("a").distinct()
    return found.filter("b IS NOT NULL").unionByName(_crowd_links(crowd, max_bits))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """doc_id, fingerprint and component_id (the group's smallest doc_id) of every row.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Null
    and empty texts have fingerprint 0 and are linked like any other.  Repeated
    rows stay.  A group whose ids are all null has a null component_id.
    """
    hashed = stage(with_fingerprints(docs, shingle_words), "fingerprints")
    distinct = stage(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = components(near_links(distinct.select("fingerprint"), max_bits))
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    named = rooted.join(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "root")
    return hashed.join(named.select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )
