"""Removing passages that occurred before, byte by byte, as a suffix array would find them.

Two places start with the same 100 bytes exactly if they are in the same bucket
of a suffix array sorted that deep.  Bucket identifiers are refined by doubling:
the 8 bytes at a place name its first bucket, and the names at a place and at a
later offset together name the finer one, up to 100 bytes.  Names are 64-bit
hashes, so they agree between tasks without a global sort.

Sorting every place of a large corpus would shuffle many times its size.  So
places are first gathered in runs that share the smallest 32-byte bucket name
among their next places; equal passages have equal such names.  Only one row
per run is sorted.  A run whose whole text came earlier is repeated; a run that
is the first of its text may repeat in part if it shares its smallest name with
other texts, or if that name comes again within reach, as where a short pattern
repeats.  Only the places of such runs are sorted one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.staging import stage
from ledgerflow.llm.words import text_or_empty

WIDTH = 100
ANCHOR = 32
REACH = WIDTH - ANCHOR + 1
CHUNK_BYTES = 2_000_000


def refine(names: np.ndarray, offset: int) -> np.ndarray:
    """Names of the buckets that the names at each place and ``offset`` later make up."""
    out = names[:-offset] * np.uint64(0x9E3779B97F4A7C15)
    out ^= out >> np.uint64(31)
    out += names[offset:]
    out *= np.uint64(0xC2B2AE3D27D4EB4F)
    out ^= out >> np.uint64(29)
    return out


def bucket_names(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Names of the first 32 and of the first 100 bytes at every place."""
    names = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,)) * np.uint64(0xFF51AFD7ED558CCD)
    names ^= names >> np.uint64(32)  # else texts that differ in a few letters could get one name
    names = refine(refine(names, 8), 16)
    return names, refine(refine(names, 32), WIDTH - 64)


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, bytes, np.ndarray]]:
    """Rows with texts of at least 100 bytes, joined up to a bounded size, and where each begins."""
    for batch in batches:
        raw = [text.encode("utf-8", "replace") for text in batch["text"]]
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        rows, total = [], 0
        for i in np.flatnonzero(sizes >= WIDTH).tolist():
            rows.append(i)
            total += int(sizes[i])
            if total >= CHUNK_BYTES:
                yield batch.iloc[rows], b"".join(raw[j] for j in rows), np.concatenate(([0], np.cumsum(sizes[rows])))
                rows, total = [], 0
        if rows:
            yield batch.iloc[rows], b"".join(raw[j] for j in rows), np.concatenate(([0], np.cumsum(sizes[rows])))


def _runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per run; of equal runs in a chunk only the first, the others as repeated."""
    for rows, data, begins in _chunks(batches):
        short, full = bucket_names(data)
        low, width = short, 1
        while 2 * width <= REACH:
            low, width = np.minimum(low[:-width], low[width:]), 2 * width
        low = np.minimum(low[: len(full)], low[REACH - width : REACH - width + len(full)])
        doc = np.repeat(np.arange(len(rows)), np.diff(begins))[: len(full)]
        inside = np.arange(len(full)) + WIDTH <= begins[doc + 1]
        change = np.concatenate(([True], (low[1:] != low[:-1]) | (doc[1:] != doc[:-1]) | (inside[1:] != inside[:-1])))
        begin = np.flatnonzero(change)
        # Runs in texts that repeat themselves can be long; cut them where both ends still cover all between.
        step = np.arange(len(full)) - np.repeat(begin, np.diff(np.append(begin, len(full))))
        begin = np.flatnonzero(change | (step % REACH == 0))
        count = np.diff(np.append(begin, len(full)))
        # Where a string starts twice in a run, the run's smallest name is met there and again within reach.
        met_again = np.append((short[: len(full) - 1] == low[:-1]) & (low[1:] == low[:-1]), False)
        recurs = np.logical_or.reduceat(met_again, begin)[inside[begin]]
        begin, count = begin[inside[begin]], count[inside[begin]]
        pair = np.stack((full[begin] + count.astype(np.uint64), full[begin + count - 1]), axis=1)
        text = refine(pair.reshape(-1), 1)[::2]
        ids = rows["id"].to_numpy(np.int64)[doc[begin]]
        at = begin - begins[doc[begin]]
        order = np.lexsort((at, ids, text))
        text, ids, at, count, anchor, recurs = text[order], ids[order], at[order], count[order], low[begin][order], recurs[order]
        again = np.concatenate(([False], text[1:] == text[:-1]))
        first = np.maximum.accumulate(np.where(again, 0, np.arange(len(text))))
        again &= (ids != ids[first]) | (at != at[first])
        out = pd.DataFrame({"anchor": anchor.view(np.int64), "body": text.view(np.int64), "id": ids, "at": at, "n": count, "repeated": again, "recurs": recurs})
        known = out[again].sort_values(["id", "at"])
        joined = (known["id"].diff() != 0) | (known["at"] != known["at"].shift() + known["n"].shift())
        merged = known.groupby(joined.cumsum()).agg({"anchor": "first", "body": "first", "id": "first", "at": "first", "n": "sum", "repeated": "first", "recurs": "first"})
        yield pd.concat([out[~again], merged])


def _places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The 100-byte bucket name of each place in the runs to be checked."""
    for rows, data, begins in _chunks(batches):
        full = bucket_names(data)[1]
        runs = rows["at"].map(len).to_numpy()
        begin = np.repeat(begins[:-1], runs)
        at, count = np.concatenate(rows["at"].tolist()).astype(np.int64), np.concatenate(rows["n"].tolist()).astype(np.int64)
        within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        place = np.repeat(at, count) + within
        owner = np.repeat(np.repeat(rows["id"].to_numpy(np.int64), runs), count)
        yield pd.DataFrame({"body": full[np.repeat(begin, count) + place].view(np.int64), "id": owner, "at": place})


def _spans(at: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First bytes and ends of what the 100-byte strings starting in the runs cover, joined."""
    order = np.argsort(at)
    begin = at[order].astype(np.int64)
    end = np.maximum.accumulate(begin + n[order] - 1 + WIDTH)
    apart = np.flatnonzero(begin[1:] > end[:-1]) + 1
    return begin[np.concatenate(([0], apart))], end[np.concatenate((apart - 1, [len(end) - 1]))]


def _without(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for doc_id, text, at, n in zip(batch["doc_id"], batch["text"], batch["at"], batch["n"], strict=True):
            data = text.encode("utf-8", "replace")
            begin, end = _spans(at, n) if at is not None else ((), ())
            kept = b"".join(data[a:b] for a, b in zip([0, *end], [*begin, len(data)], strict=True))
            out.append((doc_id, len(data), len(data) - len(kept), len(begin), hashlib.sha256(kept).hexdigest(), kept))
        frame = pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])
        yield frame.astype({"doc_id": "Int64"})


def remove_repeated(docs: DataFrame) -> DataFrame:
    """Removes every byte covered by a 100-byte string that also starts earlier.

    Earlier means in a document with a smaller doc_id, or further to the front
    of the same one.  Strings are judged on the given texts and never reach
    across documents.  Columns: doc_id, n_bytes, n_removed, n_spans (runs of
    removed bytes), kept_sha256 and kept (the remaining bytes).

    ``docs`` needs doc_id and text.  Null texts count as empty, null ids as one
    id before all others.  Rows that repeat an id do not make each other's
    texts repeated, but share what is found for the id.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("id"),
        text_or_empty(F.col("text")).alias("text"),
    )
    runs = texts.select("id", "text").mapInPandas(_runs, "anchor long, body long, id long, at int, n int, repeated boolean, recurs boolean")
    order = Window.partitionBy("anchor").orderBy("body", "id", "at")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    firsts = runs.select(
        "*", F.lag(F.struct("body", "id", "at")).over(order).alias("last"),
        (F.col("recurs") | (F.first("body").over(whole) != F.last("body").over(whole))).alias("shared"),
    )
    same = (F.col("last.body") == F.col("body")) & ((F.col("last.id") != F.col("id")) | (F.col("last.at") != F.col("at")))
    judged = firsts.select("id", "at", "n", (F.col("repeated") | F.coalesce(same, F.lit(False))).alias("repeated"), "shared")
    judged = stage(judged.filter("repeated OR shared").drop("shared"), "repeated-runs")

    def by_document(rows: DataFrame) -> DataFrame:
        """Both lists are in the same order: no value is null."""
        return rows.groupBy("id").agg(F.collect_list("at").alias("at"), F.collect_list("n").alias("n"))

    checked = texts.select("id", "text").join(by_document(judged.filter("NOT repeated")), "id")
    places = checked.mapInPandas(_places, "body long, id long, at int")
    before = F.lag(F.struct("id", "at")).over(Window.partitionBy("body").orderBy("id", "at"))
    again = places.withColumn("last", before).filter("last.id <> id OR last.at <> at").select("id", "at", F.lit(1).alias("n"))
    found = by_document(judged.filter("repeated").select("id", "at", "n").unionByName(stage(again, "repeated-places")))
    return texts.join(found, "id", "left").select("doc_id", "text", "at", "n").mapInPandas(
        _without, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    )
