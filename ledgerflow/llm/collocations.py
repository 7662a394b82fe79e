"""Collocations: phrases of two to four words that stand together more than apart.

A phrase is never more frequent than the pairs of words in it.  So a first pass
finds which pairs may be frequent enough, by adding up hashes of all pairs, and
keeps them as a table of bits of limited size.  Pairs that share a bit with a
frequent one cost time but change no result.

Counting uses a shallow trie of word numbers with hash containers below it.
Every task slides a window of four words over its texts, ends it before the first
rare pair, and counts the windows;
a container covers a range of two-word prefixes and bursts into two when it
grows too large.  When there is no more room, the largest languages' subtrees
are spilled as sorted runs, cut by prefix into as many parts as there are
merging tasks.  A merging task adds up the runs of its part: windows meet there
by their first three words, so a very common pair is shared out among many
tasks, while the counts of single words and pairs, summed before, travel on
their own.  All counts are exact.

Texts without words, null or empty, add nothing.  A null language counts as
``und``.  Repeated rows are counted as often as they occur.  An empty table
gives an empty result.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.staging import stage

WIDTH = 4
# What ends a piece of text; phrases do not reach across.
BREAKS = b".,;:!?\n\x0b\x0c\r"
# Breaks become full stops, A-Z becomes a-z.
_PLAIN = bytes.maketrans(BREAKS + bytes(range(65, 91)), b"." * len(BREAKS) + bytes(range(97, 123)))
# Text is taken in steps of about so many bytes.
STEP_BYTES = 1 << 20
# Windows in a container before it bursts, and in the whole trie before it spills (about 100 MB).
CONTAINER_WINDOWS = 1 << 15
TRIE_WINDOWS = 750_000
# Text whose windows one merging task adds up, and rows it gathers between two merges.
MERGED_BYTES = 10 << 20
GATHERED_ROWS = 800_000

# Pairs whose hashes are added up at once, bits in a row of the table of frequent pairs, and most rows (16 MB).
GATHERED_PAIRS = 3_000_000
ROW_BITS = 1 << 15
MOST_ROWS = 1 << 12
_MIX = np.uint64(0x9E3779B97F4A7C15)

PAIRS_SCHEMA = "part int, n int, pairs binary"
BITS_SCHEMA = "place int, bits binary"
RUN_SCHEMA = "part int, lang string, rows long, id_bytes int, bytes long, run binary"
COUNT_SCHEMA = "lang string, phrase string, words int, n long"


class Words:
    """Numbers words as they appear, with a hash of each; 0 stands for a break."""

    def __init__(self) -> None:
        self.numbers: dict[bytes, int] = defaultdict(count().__next__)
        self.marks = np.zeros(self.numbers[b"."] + 1, np.uint64)

    def read(self, text: bytes) -> np.ndarray:
        """The numbers of the words of a text whose breaks are full stops."""
        words = text.replace(b".", b" . ").split()
        ids = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        new = islice(self.numbers, len(self.marks), None)
        marks = np.fromiter(map(xxhash.xxh64_intdigest, new), np.uint64, len(self.numbers) - len(self.marks))
        self.marks = np.concatenate([self.marks, marks])
        return ids

    def pairs(self, lang: str, ids: np.ndarray) -> np.ndarray:
        """A hash of each word with the one after it."""
        marks = self.marks[ids]
        return ((marks[:-1] ^ np.uint64(xxhash.xxh64_intdigest(lang))) * _MIX ^ marks[1:]) * _MIX


class Trie:
    """Counts windows of four words of one language; 0 stands for no further word.

    ``frequent`` has a bit for each hash of a pair, by its upper bits; windows end
    before pairs without one.
    """

    def __init__(self, lang: str = "", frequent: np.ndarray | None = None) -> None:
        self.lang, self.frequent = lang, frequent
        self.words = Words()
        self.alone = np.zeros(1, np.int64)  # how often each word was a window of its own
        self.starts = np.zeros(1, np.uint64)  # the first prefix of each container
        self.containers: list[Counter] = [Counter()]
        self.size = 0

    def add(self, text: bytes) -> None:
        """Counts the windows of a text whose breaks are full stops."""
        known = len(self.words.marks)
        ids = self.words.read(text)
        self.size += len(self.words.marks) - known
        go_on = np.zeros(len(ids) + WIDTH - 1, bool)  # whether the next word may follow in a window
        go_on[: max(len(ids) - 1, 0)] = (ids[:-1] > 0) & (ids[1:] > 0)
        if self.frequent is not None and len(ids) > 1:
            places = self.words.pairs(self.lang, ids) >> np.uint64(65 - len(self.frequent).bit_length() - 3)
            go_on[: len(ids) - 1] &= self.frequent[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1 > 0
        alone = ids[~go_on[: len(ids)]]
        self.alone = np.pad(self.alone, (0, len(self.words.marks) - len(self.alone)))
        self.alone += np.bincount(alone, minlength=len(self.alone))
        begins = np.flatnonzero(go_on)
        ids = np.concatenate([ids, np.zeros(WIDTH, np.int64)])
        windows = np.zeros((len(begins), WIDTH), ">u4")
        windows[:, 0] = ids[begins]
        reaches = np.ones(len(begins), bool)
        for place in range(1, WIDTH):
            reaches &= go_on[begins + place - 1]
            windows[:, place] = ids[begins + place] * reaches
        home = np.searchsorted(self.starts, _prefixes(windows), "right") - 1
        order = np.argsort(home, kind="stable")
        keys = np.ascontiguousarray(windows[order]).view("V16").ravel().tolist()
        cuts = np.searchsorted(home[order], np.arange(len(self.containers) + 1))
        for container, begin, end in zip(tuple(self.containers), cuts[:-1].tolist(), cuts[1:].tolist()):
            if begin < end:
                self.size -= len(container)
                container.update(keys[begin:end])
                self.size += len(container)
        self._burst()

    def _burst(self) -> None:
        """Splits containers that are too large at the middle of their prefixes."""
        starts, containers = [], []
        for start, container in zip(self.starts.tolist(), self.containers):
            middle = start
            if len(container) > CONTAINER_WINDOWS:
                prefixes = _prefixes(_windows(container))
                middle = int(np.partition(prefixes, len(prefixes) // 2)[len(prefixes) // 2])
            if middle == start:  # small, or all under one prefix
                starts.append(start)
                containers.append(container)
                continue
            edge = middle.to_bytes(8, "big")
            starts += [start, middle]
            containers.append(Counter({key: n for key, n in container.items() if key[:8] < edge}))
            containers.append(Counter({key: n for key, n in container.items() if key[:8] >= edge}))
        self.starts, self.containers = np.array(starts, np.uint64), containers

    def spill(self) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """Empties the trie: its words in order, then the windows as places in that
        list plus one, and their counts."""
        taken = self.containers
        self.alone[0] = 0
        alone = np.flatnonzero(self.alone)
        single = np.zeros((len(alone), WIDTH), ">u4")
        single[:, 0] = alone
        counts = np.concatenate([self.alone[alone], np.fromiter(chain.from_iterable(c.values() for c in taken), np.int64)])
        names = list(self.words.numbers)
        used, windows = np.unique(np.concatenate([single, *map(_windows, taken)]), return_inverse=True)
        words = [names[number] for number in used.tolist() if number]
        order = sorted(range(len(words)), key=words.__getitem__)
        ranks = np.zeros(len(used), np.int32)
        ranks[np.array(order, np.int64) + len(used) - len(words)] = np.arange(1, len(words) + 1)
        self.__init__(self.lang, self.frequent)
        return [words[place] for place in order], ranks[windows.reshape(-1, WIDTH)], counts


def _windows(container: Counter) -> np.ndarray:
    return np.frombuffer(b"".join(container), ">u4").reshape(-1, WIDTH)


def _prefixes(windows: np.ndarray) -> np.ndarray:
    return windows[:, 0].astype(np.uint64) << np.uint64(32) | windows[:, 1].astype(np.uint64)


def _added_up(windows: np.ndarray, counts: np.ndarray, depth: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """Sorted windows cut to ``depth`` words, each once, with the sums of their counts."""
    if not len(windows):
        return windows, counts
    changed = (windows[1:, :depth] != windows[:-1, :depth]).any(axis=1)
    firsts = np.concatenate([[0], np.flatnonzero(changed) + 1])
    heads = np.zeros((len(firsts), WIDTH), windows.dtype)
    heads[:, :depth] = windows[firsts, :depth]
    return heads, np.add.reduceat(counts, firsts)


def _in_order(windows: np.ndarray) -> np.ndarray:
    pair = lambda place: windows[:, place].astype(np.int64) << 32 | windows[:, place + 1]
    return np.lexsort((pair(2), pair(0)))


def _runs(lang: str, words: list[bytes], windows: np.ndarray, counts: np.ndarray, parts: int) -> Iterator[tuple]:
    """A spilled run, cut into one row for each merging part."""
    order = _in_order(windows)
    windows, counts = windows[order], counts[order]
    singles, pairs = _added_up(windows, counts, 1), _added_up(windows, counts, 2)
    with_second, with_third = pairs[0][:, 1] > 0, windows[:, 2] > 0
    windows = np.concatenate([singles[0], pairs[0][with_second], windows[with_third]])
    counts = np.concatenate([singles[1], pairs[1][with_second], counts[with_third]])
    marks = np.array([0] + [xxhash.xxh64_intdigest(word) for word in words], np.uint64)
    mixed = np.full(len(windows), xxhash.xxh64_intdigest(lang), np.uint64)
    for place in range(3):
        mixed = (mixed ^ marks[windows[:, place]]) * _MIX
    part = ((mixed >> np.uint64(33)) % np.uint64(parts)).astype(np.min_scalar_type(parts))
    order = np.argsort(part, kind="stable")
    windows, counts = windows[order], counts[order]
    cuts = np.concatenate([[0], np.cumsum(np.bincount(part, minlength=parts))]).tolist()
    local = np.zeros(len(words) + 1, "<i4")
    for number, (begin, end) in enumerate(zip(cuts[:-1], cuts[1:])):
        if begin < end:
            mine = windows[begin:end]
            local[mine] = 1
            local[0] = 0
            used = np.flatnonzero(local)
            local[used] = np.arange(1, len(used) + 1)
            id_bytes = 2 if len(used) < 1 << 16 else 4
            data = b"".join([
                _planes(counts[begin:end].astype("<i8")), _planes(local[mine].T.astype(f"<u{id_bytes}")),
                b" ".join([words[rank - 1] for rank in used.tolist()]),
            ])
            local[used] = 0
            yield number, lang, end - begin, id_bytes, len(data), pa.compress(data, "zstd", asbytes=True)


def _planes(numbers: np.ndarray) -> bytes:
    """All first bytes, then all second bytes, and so on, which compresses better."""
    return np.ascontiguousarray(numbers).reshape(-1, 1).view("u1").T.tobytes()


def _from_planes(data: bytes, kind: str, n: int, offset: int = 0) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, "u1", n * width, offset).reshape(width, n).T).view(kind).ravel()


def _opened(rows: int, id_bytes: int, size: int, run: bytes) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    data = pa.decompress(run, size, "zstd", asbytes=True)
    windows = _from_planes(data, f"<u{id_bytes}", rows * WIDTH, rows * 8).reshape(WIDTH, rows).T
    return data[rows * (8 + id_bytes * WIDTH) :].split(b" "), windows, _from_planes(data, "<i8", rows)


def _merged(runs: list[tuple]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """One run with the counts of several added up."""
    words = sorted(set().union(*(names for names, _, _ in runs)))
    place = {word: rank for rank, word in enumerate(words, 1)}
    windows = np.concatenate([
        np.array([0, *map(place.__getitem__, names)], np.int32)[windows] for names, windows, _ in runs
    ])
    order = _in_order(windows)
    return words, *_added_up(windows[order], np.concatenate([counts for _, _, counts in runs])[order])


def _steps(text: bytes) -> Iterator[bytes]:
    """A text in steps that end at breaks, so that no phrase is cut."""
    begin = 0
    while len(text) - begin > STEP_BYTES:
        end = text.rfind(b".", begin, begin + STEP_BYTES)
        end = text.find(b".", begin + STEP_BYTES) if end < 0 else end
        if end < 0:
            break
        yield text[begin : end + 1]
        begin = end + 1
    yield text[begin:]


def _queued(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Texts of one language at a time, joined by breaks to a length worth a step."""
    waiting: dict[str, list[bytes]] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), _values(batch["text"])):
            queue = waiting.setdefault(lang, [])
            for step in _steps(text.translate(_PLAIN)):
                queue.append(step)
                if sum(map(len, queue)) >= STEP_BYTES // 4:
                    yield lang, b".".join(queue)
                    queue.clear()
    for lang, queue in waiting.items():
        yield lang, b".".join(queue)


def _summed_pairs(pairs: np.ndarray, most: int) -> np.ndarray:
    """Sorted pairs, each once, with the sums of their counts, none above ``most``.

    A pair is the upper 48 bits of its hash and a count in the lower 16.
    """
    pairs = np.sort(pairs)
    hashes = pairs >> np.uint64(16)
    firsts = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])[: len(pairs)])
    sums = np.add.reduceat(pairs & np.uint64(0xFFFF), firsts) if len(pairs) else pairs
    return hashes[firsts] << np.uint64(16) | np.minimum(sums, np.uint64(most))


def frequent_pairs(texts: DataFrame, size: int, least: int) -> np.ndarray:
    """A bit for each hash of a pair of words, by its upper bits: set for all pairs that
    occur at least ``least`` times in a language of ``texts`` and for few others."""
    rows = min(MOST_ROWS, 1 << (size // 8 // ROW_BITS).bit_length())
    parts = min(rows, 1 + size // MERGED_BYTES)
    most = min(least, 0xFFFF)
    row_shift = np.uint64(65 - rows.bit_length())

    def row_of(pairs: np.ndarray) -> np.ndarray:
        return (pairs >> np.uint64(1) >> (row_shift - np.uint64(1))).astype(np.int64)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, found, gathered = Words(), [], 0

        def runs() -> Iterator[pa.RecordBatch]:
            pairs = _summed_pairs(np.concatenate(found), most)
            cuts = np.searchsorted(row_of(pairs) * parts // rows, np.arange(parts + 1)).tolist()
            yield _batch([
                (part, end - begin, pa.compress(_planes(pairs[begin:end]), "zstd", asbytes=True))
                for part, (begin, end) in enumerate(zip(cuts[:-1], cuts[1:])) if begin < end
            ], PAIRS_SCHEMA)

        for lang, text in _queued(batches):
            ids = words.read(text)
            hashes = words.pairs(lang, ids)[(ids[:-1] > 0) & (ids[1:] > 0)]
            found.append(hashes & ~np.uint64(0xFFFF) | np.uint64(1))
            gathered += len(hashes)
            if gathered > GATHERED_PAIRS:
                yield from runs()
                words, found, gathered = Words(), [], 0
        if gathered:
            yield from runs()

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, gathered, limit = [np.zeros(0, np.uint64)], 0, GATHERED_PAIRS
        for batch in batches:
            for _, n, run in zip(*map(_values, batch.columns)):
                found.append(_from_planes(pa.decompress(run, 8 * n, "zstd", asbytes=True), "<u8", n))
                gathered += n
                if gathered > limit:
                    found = [_summed_pairs(np.concatenate(found), most)]
                    gathered = len(found[0])
                    limit = max(GATHERED_PAIRS, 2 * gathered)
        pairs = _summed_pairs(np.concatenate(found), most)
        pairs = pairs[pairs & np.uint64(0xFFFF) >= most]
        row = row_of(pairs)
        places = (pairs >> (row_shift - np.uint64(15))).astype(np.int64) % ROW_BITS
        for number in np.unique(row).tolist():
            bits = np.zeros(ROW_BITS, bool)
            bits[places[row == number]] = True
            yield _batch([(number, np.packbits(bits, bitorder="little").tobytes())], BITS_SCHEMA)

    counted = texts.mapInArrow(add_up, PAIRS_SCHEMA).repartitionById(int(parts), "part").mapInArrow(set_bits, BITS_SCHEMA)
    table = np.zeros((rows, ROW_BITS // 8), np.uint8)
    for place, bits in stage(counted, "frequent-pairs").collect():
        table[place] = np.frombuffer(bits, np.uint8)
    return table.ravel()


def phrase_counts(docs: DataFrame, least: int = 30) -> DataFrame:
    """How often each phrase of one to four words occurs in each language of ``docs``
    (columns ``text``, ``lang``), if at least ``least`` times.

    Columns: lang, phrase (words joined by spaces), words, n.  Rows with 0
    words hold the number of all words of a language, in several parts.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // MERGED_BYTES
    texts = docs.select(
        F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").cast("binary").alias("text")
    ).filter("text IS NOT NULL")
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_pairs(texts, size, least))

    def count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tries: dict[str, Trie] = {}

        def spilled(keep: int) -> Iterator[pa.RecordBatch]:
            """The largest tries, until ``keep`` windows stay in the others."""
            for lang, trie in sorted(tries.items(), key=lambda item: -item[1].size):
                if trie.size and sum(t.size for t in tries.values()) > keep:
                    yield _batch(list(_runs(lang, *trie.spill(), parts)), RUN_SCHEMA)

        for lang, text in _queued(batches):
            if lang not in tries:
                tries[lang] = Trie(lang, frequent.value)
            tries[lang].add(text)
            if sum(t.size for t in tries.values()) > TRIE_WINDOWS:
                yield from spilled(TRIE_WINDOWS // 2)
        yield from spilled(0)

    def merge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: dict[str, list[tuple]] = {}
        gathered, limit = 0, GATHERED_ROWS
        for batch in batches:
            for _, lang, rows, *run in zip(*map(_values, batch.columns)):
                runs.setdefault(lang, []).append(_opened(rows, *run))
                gathered += rows
                if gathered > limit:
                    runs = {lang: [_merged(found)] for lang, found in runs.items()}
                    gathered = sum(len(found[0][2]) for found in runs.values())
                    limit = max(GATHERED_ROWS, 2 * gathered)
        for lang, found in runs.items():
            words, windows, counts = _merged(found)
            yield _batch(list(_frequent(lang, words, windows, counts, least)), COUNT_SCHEMA)

    return texts.mapInArrow(count_windows, RUN_SCHEMA).repartitionById(int(parts), "part").mapInArrow(merge_runs, COUNT_SCHEMA)


def _frequent(lang: str, words: list[bytes], windows: np.ndarray, counts: np.ndarray, least: int) -> Iterator[tuple]:
    """Phrases of a merged part that are frequent enough, and its number of words."""
    depth = (windows > 0).sum(axis=1)
    yield lang, None, 0, int(counts[depth == 1].sum())
    threes = _added_up(windows[depth > 2], counts[depth > 2], 3)
    for found, sums in ((windows[depth != 3], counts[depth != 3]), threes):
        often = sums >= least
        for window, n in zip(found[often].tolist(), sums[often].tolist()):
            phrase = [words[rank - 1] for rank in window if rank]
            yield lang, b" ".join(phrase).decode("utf-8", "replace"), len(phrase), n


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    types = {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = [field.split() for field in schema.split(", ")]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.record_batch(
        [pa.array(column, types[kind]) for column, (_, kind) in zip(columns, fields)], [name for name, _ in fields]
    )


def _values(column: pa.Array) -> Iterator:
    """One value at a time, so that large ones are not all held twice."""
    return (value.as_py() for value in column)


def _part(words: Column, begin: Column | int, length: Column) -> Column:
    return F.array_join(F.slice(words, begin, length), " ")


def _inner_phrases(phrase: Column, n: Column) -> Column:
    """All shorter phrases of at least two words inside a phrase of ``n`` words."""
    words = F.split(phrase, " ")
    return F.flatten(F.transform(
        F.sequence(F.lit(2), n - 1),
        lambda length: F.transform(F.sequence(F.lit(1), n - length + 1), lambda begin: _part(words, begin, length)),
    ))


def collocations(docs: DataFrame, least: int = 30, best: int = 2000, absorbed_percent: int = 80) -> DataFrame:
    """The ``best`` phrases of each language by how firmly their parts stick together.

    A phrase found ``a`` times and cut into parts found ``l`` and ``r`` times
    scores the millionths 2000000 a / (l + r), rounded down, at its weakest
    cut.  A phrase is left out when a longer one around it has at least
    ``absorbed_percent`` of its occurrences.  Columns: lang, rank, phrase, a,
    l, r, n (all words of the language), score.
    """
    counts = stage(phrase_counts(docs, least), "phrase-counts")
    phrases = counts.filter("words > 1").select("lang", "phrase", F.col("n").alias("a"), "words")
    part = lambda name, n: counts.filter("words > 0").select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    words = F.split("phrase", " ")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", _part(words, 1, F.col("k")).alias("first"),
        _part(words, F.col("k") + 1, F.col("words") - F.col("k")).alias("rest"),
    )
    score = F.expr("CAST(2000000 AS DECIMAL(7,0)) * CAST(a AS DECIMAL(19,0)) DIV (CAST(l AS DECIMAL(19,0)) + CAST(r AS DECIMAL(19,0)))")
    weakest = (
        cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    )
    around = (
        phrases.filter("words > 2")
        .select("lang", F.col("a").alias("longer"), F.explode(_inner_phrases(F.col("phrase"), F.col("words"))).alias("phrase"))
        .groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    )
    kept = weakest.join(around, ["lang", "phrase"], "left").filter(
        F.col("longer").isNull() | (100 * F.col("longer") < absorbed_percent * F.col("a"))
    ).select("lang", "phrase", "a", "cut.*")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # Ranked in slices first, so that no task sorts all phrases of a language.
    piece = F.pmod(F.xxhash64("phrase"), F.lit(256))
    first = kept.withColumn("_slice", piece).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "_slice").orderBy(*order)))
    ranked = first.filter(F.col("rank") <= best).withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    totals = counts.filter("words = 0").groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.filter(F.col("rank") <= best).join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )
