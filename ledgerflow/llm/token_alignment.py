"""Aligning two tokenizers: which tokens of one stand where those of the other do.

Both tokenizers cut the same bytes.  Where tokens of both end at the same byte,
a group of tokens closes; tokens of one group are linked.  To find the shared
ends, the two sorted lists of ends are merged along a merge path: binary
searches on its diagonals cut the merge into pieces of equal work, all pieces
advance side by side in numpy, and the shared ends before each piece, added up,
stitch groups that cross piece borders.  Documents differ wildly in length, but
a batch of them is one merge, so no piece is longer than another.

Links are counted over the corpus by id pair, in documents; tasks add up their
own counts first, so frequent pairs are no burden.

Texts that are null or empty, or that a tokenizer does not give back byte by
byte, have no tokens: zeros, and an empty ``groups_sha256``.  Repeated rows
count as documents of their own.  An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.staging import stage

# How byte-level tokenizers of this kind cut text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Texts are tokenized in steps of about so many characters, and merged in pieces of so many ends.
STEP_CHARS = 1 << 20
PIECE = 128
# An id pair is one number; each id takes so many bits.
ID_BITS = 20
# Groups with more links than this are counted by distinct ids instead of being written out.
WIDE_GROUP = 1 << 12
# Distinct pairs a task remembers before it passes their counts on.
REMEMBERED_PAIRS = 2_000_000
# Largest table of pair counts, in rows, that is sent to every executor (about 300 MB there).
BROADCAST_PAIRS = 4_000_000

LINK_SCHEMA = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "pairs array<long>, times array<int>"
)


class Vocabulary:
    """Encodes texts to ids and knows the bytes of every id."""

    def __init__(self, pieces: list[bytes]):
        self.pieces = pieces
        self.lengths = np.array([len(piece) for piece in pieces], np.int64)
        self.names = [str(i).encode() for i in range(len(pieces))]

    def spell(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.pieces.__getitem__, ids.tolist()))


class ByteLevel(Vocabulary):
    """A byte-level BPE tokenizer file.  Its merges make the ids in order, so the
    quicker tiktoken gives the same ids; odd texts it refuses go to the file's own."""

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer, pre_tokenizers

        self.slow = Tokenizer.from_file(path)
        self.slow.encode_special_tokens = True
        special = self.slow.get_added_tokens_decoder()
        # The alphabet writes printable bytes as themselves and the others, in order, from U+0100 on.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [byte for byte in range(256) if byte not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}
        assert set(byte_of) == set(pre_tokenizers.ByteLevel.alphabet())
        vocab = self.slow.get_vocab()
        pieces = [b""] * (max(vocab.values()) + 1)
        for token, number in vocab.items():
            pieces[number] = token.encode() if number in special else bytes(byte_of[c] for c in token)
        super().__init__(pieces)
        ranks = {piece: number for number, piece in enumerate(pieces) if number not in special}
        self.fast = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [self._ids(" " + text) for text in texts]

    def _ids(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, disallowed_special=()).astype(np.int64)
        except Exception:  # its split gives up on very long runs of white space
            return np.array(self.slow.encode(text, add_special_tokens=False).ids, np.int64)


class Pieces(Vocabulary):
    """A sentencepiece model with byte fallback; it puts a space before each text."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        super().__init__([
            bytes([int(piece[3:-1], 16)]) if self.model.is_byte(number) else piece.replace("▁", " ").encode()
            for number, piece in enumerate(map(self.model.id_to_piece, range(len(self.model))))
        ])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.int64) for ids in self.model.encode(texts, num_threads=1)]


@lru_cache(maxsize=2)
def _vocabularies(byte_level_path: str, pieces_path: str) -> tuple[ByteLevel, Pieces]:
    """Loaded once per worker."""
    return ByteLevel(byte_level_path), Pieces(pieces_path)


def merge_groups(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """For each of two rising lists of ends, how many shared ends stand before each end."""
    n, m = len(a), len(b)
    if not n or not m:
        return np.zeros(n, np.int64), np.zeros(m, np.int64)
    # The merge takes equal ends of a first.  On each diagonal, search how many of a come before it.
    diagonal = np.arange(0, n + m, piece)
    low, high = np.maximum(0, diagonal - m), np.minimum(diagonal, n)
    while (low < high).any():
        middle = (low + high) // 2
        before = a[np.minimum(middle, n - 1)] <= b[np.clip(diagonal - middle - 1, 0, m - 1)]
        open_ = low < high
        low = np.where(open_ & before, middle + 1, low)
        high = np.where(open_ & ~before, middle, high)
    i, j = low, diagonal - low
    # All pieces take one end per step.  A sentinel ends each list.
    a_end, b_end = np.append(a, a[-1] + b[-1] + 1), np.append(b, a[-1] + b[-1] + 1)
    from_a = np.empty((piece, len(diagonal)), bool)
    shared = np.empty((piece, len(diagonal)), bool)
    for step in range(piece):
        left, right = a_end[i], b_end[j]
        taken = (left <= right) & (i < n)
        from_a[step] = taken
        shared[step] = ~taken & (a_end[i - 1] == right) & (i > 0)
        i = i + taken
        j = np.minimum(j + ~taken, m)
    merged, closing = from_a.T.ravel()[: n + m], shared.T.ravel()[: n + m]
    group = np.cumsum(closing) - closing
    return group[merged], group[~merged]


def _starts(counts: np.ndarray) -> np.ndarray:
    return np.cumsum(counts) - counts


def _links(a: np.ndarray, b: np.ndarray, in_a: np.ndarray, in_b: np.ndarray, doc_of: np.ndarray) -> tuple:
    """Distinct (document, id pair) keys of all links and how often each occurs."""
    n_a, n_b = np.bincount(in_a, minlength=len(doc_of)), np.bincount(in_b, minlength=len(doc_of))
    first_a, first_b = _starts(n_a), _starts(n_b)
    pairs, docs, times = [], [], []
    links = n_a * n_b
    narrow = np.flatnonzero(links <= WIDE_GROUP)
    group = np.repeat(narrow, links[narrow])
    place = np.arange(len(group)) - np.repeat(_starts(links[narrow]), links[narrow])
    pairs.append(a[first_a[group] + place // n_b[group]] << ID_BITS | b[first_b[group] + place % n_b[group]])
    docs.append(doc_of[group])
    times.append(np.ones(len(group), np.int64))
    for wide in np.flatnonzero(links > WIDE_GROUP).tolist():
        ids_a, times_a = np.unique(a[first_a[wide] : first_a[wide] + n_a[wide]], return_counts=True)
        ids_b, times_b = np.unique(b[first_b[wide] : first_b[wide] + n_b[wide]], return_counts=True)
        pairs.append(np.add.outer(ids_a << ID_BITS, ids_b).ravel())
        docs.append(np.full(len(pairs[-1]), doc_of[wide]))
        times.append(np.multiply.outer(times_a, times_b).ravel())
    pair, doc, n = np.concatenate(pairs), np.concatenate(docs), np.concatenate(times)
    order = np.argsort(doc << 2 * ID_BITS | pair)
    pair, doc, n = pair[order], doc[order], n[order]
    firsts = np.flatnonzero(np.concatenate([[True], (pair[1:] != pair[:-1]) | (doc[1:] != doc[:-1])]))
    return pair[firsts], doc[firsts], np.add.reduceat(n, firsts)


def _spelled_groups(first: Vocabulary, second: Vocabulary, a, b, in_a, in_b) -> list[bytes]:
    """The tokens in merged order, each with the mark that follows it."""
    n = len(first.names)
    names = [name + mark for mark in (b",", b"|") for name in first.names] + [name + mark for mark in (b",", b";") for name in second.names]
    last_a, last_b = np.append(in_a[1:] != in_a[:-1], True), np.append(in_b[1:] != in_b[:-1], True)
    codes = np.empty(len(a) + len(b), np.int64)
    codes[np.arange(len(a)) + np.searchsorted(in_b, in_a, "left")] = a + n * last_a
    codes[np.arange(len(b)) + np.searchsorted(in_a, in_b, "right")] = b + 2 * n + len(second.names) * last_b
    return list(map(names.__getitem__, codes.tolist()))


def align(first: Vocabulary, second: Vocabulary, texts: list[str | None]) -> dict[str, list]:
    """One entry per text in each column of ``LINK_SCHEMA`` but ``doc_id``."""
    out = {
        "n_a": [0] * len(texts), "n_b": [0] * len(texts), "n_groups": [0] * len(texts), "n_links": [0] * len(texts),
        "groups_sha256": [""] * len(texts), "pairs": [[]] * len(texts), "times": [[]] * len(texts),
    }
    given = [(place, text) for place, text in enumerate(texts) if text]
    encoded = zip(given, first.encode([t for _, t in given]), second.encode([t for _, t in given]))
    kept = []
    for (place, text), ids_a, ids_b in encoded:
        spelled = b" " + text.encode()
        if first.spell(ids_a) == spelled == second.spell(ids_b):
            kept.append((place, ids_a, ids_b))
    if not kept:
        return out
    a, b = np.concatenate([ids for _, ids, _ in kept]), np.concatenate([ids for _, _, ids in kept])
    # Both tokenizers end each document at the same byte, so one merge serves them all.
    in_a, in_b = merge_groups(np.cumsum(first.lengths[a]), np.cumsum(second.lengths[b]))
    n_a, n_b = np.array([len(ids) for _, ids, _ in kept]), np.array([len(ids) for _, _, ids in kept])
    first_group = np.append(in_a[_starts(n_a)], in_a[-1] + 1)
    doc_of = np.repeat(np.arange(len(kept)), np.diff(first_group))
    pair, doc, times = _links(a, b, in_a, in_b, doc_of)
    cuts = np.searchsorted(doc, np.arange(len(kept) + 1))
    marked = _spelled_groups(first, second, a, b, in_a, in_b)
    begin = 0
    for number, (place, ids_a, ids_b) in enumerate(kept):
        end = begin + len(ids_a) + len(ids_b)
        mine = slice(cuts[number], cuts[number + 1])
        out["n_a"][place], out["n_b"][place] = len(ids_a), len(ids_b)
        out["n_groups"][place] = int(first_group[number + 1] - first_group[number])
        out["n_links"][place] = int(times[mine].sum())
        out["groups_sha256"][place] = hashlib.sha256(b"".join(marked[begin:end])[:-1]).hexdigest()
        out["pairs"][place], out["times"][place] = pair[mine], times[mine].astype(np.int32)
        begin = end
    return out


def _steps(texts: list[str | None]) -> Iterator[slice]:
    begin = size = 0
    for place, text in enumerate(texts):
        size += len(text or "")
        if size >= STEP_CHARS:
            yield slice(begin, place + 1)
            begin, size = place + 1, 0
    if begin < len(texts):
        yield slice(begin, len(texts))


def align_tokenizers(docs: DataFrame, byte_level_path: str, pieces_path: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each of ``docs`` (columns ``doc_id``, ``text``).

    ``byte_level_path`` is a byte-level BPE file (A), ``pieces_path`` a
    sentencepiece model (B); executors must be able to read both.  Columns:
    doc_id, n_a and n_b (tokens), n_groups, n_links (pairs of tokens that
    share a group), n_best (links to the partner id that most documents link
    to the A id), count_sum (documents holding each link's id pair, summed over the
    links) and groups_sha256 (of all groups, written like ``1,2|3;4|5``).
    """
    names = [field.split()[0] for field in LINK_SCHEMA.split(", ")]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = _vocabularies(byte_level_path, pieces_path)
        kinds = [pa.int64()] * 5 + [pa.string(), pa.list_(pa.int64()), pa.list_(pa.int32())]
        pairs, seen = np.zeros(0, np.int64), np.zeros(0, np.int64)

        def counts() -> pa.RecordBatch:
            """What this task counted, as a row without a document."""
            row = [None, None, None, None, None, None, pairs, seen.astype(np.int32)]
            return pa.record_batch([pa.array([value], kind) for value, kind in zip(row, kinds)], names)

        for batch in batches:
            texts, ids = batch["text"].to_pylist(), batch["doc_id"]
            for step in _steps(texts):
                found = align(first, second, texts[step])
                columns = [pa.array(found[name], kind) for name, kind in zip(names[1:], kinds[1:])]
                yield pa.record_batch([ids.slice(step.start, step.stop - step.start), *columns], names)
                new, times = np.unique(np.concatenate([[], *found["pairs"]]).astype(np.int64), return_counts=True)
                pairs, place = np.unique(np.concatenate([pairs, new]), return_inverse=True)
                seen = np.bincount(place, np.concatenate([seen, times]), len(pairs)).astype(np.int64)
                if len(pairs) > REMEMBERED_PAIRS:
                    yield counts()
                    pairs, seen = pairs[:0], seen[:0]
        yield counts()

    linked = stage(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .mapInArrow(link, LINK_SCHEMA).withColumn("row", F.monotonically_increasing_id()),
        "token-links",
    )
    per_doc = linked.filter("n_a IS NOT NULL")
    unpacked = lambda rows, *keep: rows.select(*keep, F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
        *keep, F.col("link.pairs").alias("pair"), F.col("link.times").alias("times")
    )
    partners = Window.partitionBy(F.shiftright("pair", ID_BITS))
    counted = stage(
        unpacked(linked.filter("n_a IS NULL")).groupBy("pair").agg(F.sum("times").alias("holders"))
        .withColumn("best", F.col("holders") == F.max("holders").over(partners)),
        "pair-counts",
    )
    lookup = F.broadcast(counted) if counted.count() <= BROADCAST_PAIRS else counted
    sums = unpacked(per_doc, "row").join(lookup, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("holders")).alias("count_sum"),
    )
    none = lambda name: F.coalesce(F.col(name), F.lit(0)).alias(name)
    return per_doc.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", none("n_best"), none("count_sum"), "groups_sha256"
    )
