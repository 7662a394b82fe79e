"""Packing documents into fixed-length training sequences with bounded space.

Every partition keeps a fixed number of open windows.  The next piece of a
document goes to the window it fits best (the one it leaves with the least
room).  When it fits none, it tops up the fullest window, which is emitted,
and the rest of the piece goes on.  What is still open at the end of a
partition is shipped, token ids included, to a few merging tasks that pack it
again, so at most one sequence of each merging task needs padding.

Pieces only ever split documents that do not fit whole.  Empty and null texts
are documents of one closing id.  Repeated rows are packed as often as they
occur.  An empty table gives an empty result.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from struct import pack

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.staging import stage

PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, ids binary"
)
# Open windows of so many partitions are merged by one task.
MERGED_PER_TASK = 64
# Words remembered per worker, about 200 MB.
REMEMBERED_WORDS = 1_000_000


class WordIds(dict):
    """Token ids, as little-endian bytes, of words between ASCII white space.

    For tokenizers that drop white space and split there, a text's ids are
    those of its words in a row, so a worker encodes each distinct word once.
    """

    # Lower-case Latin words, maybe with a closing mark: what the normaliser
    # leaves as it is and the pre-tokenizer parts only before the mark.
    PLAIN = re.compile("([a-zß-öø-ÿ]+)([.,]?)")

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.level = {c: level.pre_tokenize_str(chr(c))[0][0] for c in range(0xC0, 0x100)}
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.special = {token.content[:2] for token in added}

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        text = word.decode()
        if plain := self.PLAIN.fullmatch(text):
            ids = [t.id for part in plain.groups() if part for t in self.model.tokenize(part.translate(self.level))]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        self[word] = found = pack(f"<{len(ids)}I", *ids)
        return found

    def encode(self, text: str) -> bytes:
        if any(mark in text for mark in self.special):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            return pack(f"<{len(ids)}I", *ids)
        # The tokenizer lower-cases too, so doing it first for A-Z changes no id.
        return b"".join(map(self.__getitem__, text.encode("utf-8", "replace").lower().split()))


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """The words a worker has met in all its tasks."""
    return WordIds(path)


class Windows:
    """Open windows of one task; ``rows`` collects the pieces of emitted ones."""

    def __init__(self, size: int, open_windows: int, first_id: int):
        self.size, self.limit, self.next_id = size, open_windows, first_id
        self.open: list[tuple[int, list]] = []
        self.rows: list[tuple] = []

    def _emit(self, pieces: list) -> None:
        offset = 0
        for doc, start, ids, total in pieces:
            length = len(ids) // 4
            self.rows.append((doc, start, length, zlib.crc32(ids), total, self.next_id, offset, None))
            offset += length
        self.next_id += 1

    def add(self, doc, start: int, ids: bytes, total: int) -> None:
        while ids:
            length = len(ids) // 4
            if length >= self.size:
                self._emit([(doc, start, ids[: self.size * 4], total)])
                start, ids = start + self.size, ids[self.size * 4 :]
                continue
            fitting = [i for i, (used, _) in enumerate(self.open) if used + length <= self.size]
            if fitting:
                best = max(fitting, key=lambda i: self.open[i][0])
                used, pieces = self.open[best]
                pieces.append((doc, start, ids, total))
                self.open[best] = (used + length, pieces)
                if used + length == self.size:
                    self._emit(self.open.pop(best)[1])
                return
            if len(self.open) < self.limit:
                self.open.append((length, [(doc, start, ids, total)]))
                return
            used, pieces = self.open.pop(max(range(len(self.open)), key=lambda i: self.open[i][0]))
            room = self.size - used
            pieces.append((doc, start, ids[: room * 4], total))
            self._emit(pieces)
            start, ids = start + room, ids[room * 4 :]

    def taken(self) -> pd.DataFrame:
        rows, self.rows = self.rows, []
        return _frame(rows)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    names = [c.split()[0] for c in PIECE_SCHEMA.split(", ")]
    out = pd.DataFrame(rows, columns=names)
    return out.astype({"doc_id": "Int64", "sequence_id": "Int64", "offset": "Int64", "ids_crc32": "Int64"})


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    closing_id: int = 2,
    size: int = 4096,
    open_windows: int = 16,
) -> DataFrame:
    """Packs the texts of ``docs`` (columns ``doc_id``, ``text``; others are ignored).

    One row per piece: doc_id, start (ids of its document before it), length,
    ids_crc32, doc_tokens (the document's ids), sequence_id and offset there.
    The tokenizer file must be one that drops white space and lower-cases.
    """

    def pack_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = word_ids(tokenizer_path)
        windows = Windows(size, open_windows, TaskContext.get().partitionId() << 32)
        closing = pack("<I", closing_id)
        for batch in batches:
            for doc, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = words.encode(text or "") + closing
                windows.add(None if pd.isna(doc) else int(doc), 0, ids, len(ids) // 4)
            yield windows.taken()
        yield _frame([
            (doc, start, len(ids) // 4, None, total, None, None, ids)
            for _, pieces in windows.open for doc, start, ids, total in pieces
        ])

    def merge_open(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        windows = Windows(size, 1, (1 << 62) + (TaskContext.get().partitionId() << 32))
        for batch in batches:
            for doc, start, total, ids in zip(batch["doc_id"], batch["start"], batch["doc_tokens"], batch["ids"], strict=True):
                windows.add(None if pd.isna(doc) else int(doc), start, ids, total)
            yield windows.taken()
        for _, pieces in windows.open:
            windows._emit(pieces)
        yield windows.taken()

    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    packed = stage(source.mapInPandas(pack_partition, PIECE_SCHEMA), "packed")
    closed, left = packed.filter("ids IS NULL"), packed.filter("ids IS NOT NULL")
    tasks = 1 + len(packed.inputFiles()) // MERGED_PER_TASK
    merged = left.coalesce(tasks).mapInPandas(merge_open, PIECE_SCHEMA)
    return closed.unionByName(merged).drop("ids")
