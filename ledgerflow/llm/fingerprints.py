"""SimHash fingerprints of documents, and a search for near ones in permuted tables.

A document's terms are its pairs of neighbouring words (its only word, if it
has one).  Each term's 64-bit hash votes for or against every bit, as often as
the term occurs; the signs of the sums are the fingerprint.  Everything is a
DataFrame expression and runs in the JVM.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.staging import stage
from ledgerflow.llm.words import text_or_empty, word_list

BITS = 64
# Two counters fit in one long: bit n is counted in the low half, bit n + 32 in the high half.
PAIR_OF_BITS = (1 << 32) + 1


def _terms(text: Column) -> Column:
    hashes = F.transform(word_list(text), lambda word: F.xxhash64(word))
    pairs = F.zip_with(F.slice(hashes, 1, F.size(hashes) - 1), F.slice(hashes, 2, F.size(hashes)), lambda a, b: F.xxhash64(a, b))
    return F.when(F.size(hashes) > 1, pairs).otherwise(hashes)


def _voted(terms: Column, counters: list[Column]) -> Column:
    """The fingerprint: bit n is set if over half of the terms have it."""
    bits = []
    for n, counter in enumerate(counters):
        low, high = counter.bitwiseAND(F.lit((1 << 32) - 1)), F.shiftrightunsigned(counter, 32)
        bits += [F.when(2 * low > terms, F.lit(1 << n)).otherwise(F.lit(0)).cast("long")]
        top = (1 << (n + 32)) if n < 31 else -(1 << 63)
        bits += [F.when(2 * high > terms, F.lit(top)).otherwise(F.lit(0)).cast("long")]
    return reduce(lambda a, b: a.bitwiseOR(b), bits)


def add_fingerprints(texts: DataFrame, text: str, keys: list[str]) -> DataFrame:
    """``keys`` and ``fingerprint`` (long) of each row; ``keys`` tell rows apart.
    Texts without words have fingerprint 0."""
    terms = texts.select(*keys, F.explode_outer(_terms(F.col(text))).alias("term"))
    counters = [
        F.sum(F.shiftrightunsigned("term", n).bitwiseAND(F.lit(PAIR_OF_BITS))).alias(f"c{n}") for n in range(BITS // 2)
    ]
    sums = terms.groupBy(*keys).agg(F.count("term").alias("terms"), *counters)
    filled = [F.coalesce(F.col(f"c{n}"), F.lit(0)) for n in range(BITS // 2)]
    return sums.select(*keys, _voted(F.col("terms"), filled).alias("fingerprint"))


def likeness(one: Column, other: Column) -> Column:
    """Share of equal bits, from 0 to 1."""
    return 1 - F.bit_count(one.bitwiseXOR(other)) / F.lit(float(BITS))


def with_next_document(docs: DataFrame, chunk_rows: int = 2000) -> DataFrame:
    """Rows in chunks of neighbouring doc_ids, each chunk with the row that follows it.

    Columns: chunk, seat (order in the chunk), guest (true for the row that
    follows, which belongs to the next chunk), doc_id, text.  After the last
    document comes the first.  A chunk's window thus sees every row's next
    document though texts are shuffled only once.  Null ids come first.

    Chunk borders are quantiles of the ids: two levels of at most the square
    root of their number each, so that finding a row's chunk stays cheap.
    """
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("id"), "doc_id", text_or_empty(F.col("text")).alias("text"))
    n = rows.count()
    wanted = max(1, n // chunk_rows)
    borders = sorted(set(rows.stat.approxQuantile("id", [i / wanted for i in range(1, wanted)], 0.2 / wanted))) if wanted > 1 else []
    borders = [int(b) for b in borders]
    width = max(1, int(len(borders) ** 0.5))
    blocks = [borders[i : i + width] for i in range(0, len(borders), width)]
    if blocks:
        heads = F.array(*[F.lit(b[0]).cast("long") for b in blocks])
        block = F.size(F.filter(heads, lambda b: b <= F.col("id")))
        table = F.array(*[F.array(*[F.lit(b).cast("long") for b in part]) for part in blocks])
        inside = F.size(F.filter(F.get(table, F.col("block") - 1), lambda b: b <= F.col("id")))
        chunked = rows.withColumn("block", block).withColumn(
            "chunk", F.when(F.col("block") == 0, F.lit(0)).otherwise((F.col("block") - 1) * width + inside)
        ).drop("block")
    else:
        chunked = rows.withColumn("chunk", F.lit(0))
    firsts = chunked.groupBy("chunk").agg(F.min("id").alias("first"))
    order = Window.partitionBy(F.lit(0)).orderBy("chunk")
    hosts = firsts.select(
        F.col("first").alias("id"),
        F.coalesce(F.lag("chunk").over(order), F.max("chunk").over(Window.partitionBy(F.lit(0)))).alias("host"),
    )
    guests = chunked.join(F.broadcast(stage(hosts, "chunk-borders")), "id", "left")
    seats = F.array_compact(F.array(
        F.struct(F.lit(False).alias("guest"), F.col("chunk").alias("chunk")),
        F.when(F.col("host").isNotNull(), F.struct(F.lit(True).alias("guest"), F.col("host").alias("chunk"))),
    ))
    seated = guests.select("doc_id", "id", "text", F.explode(seats).alias("place"))
    inside = Window.partitionBy("chunk").orderBy("guest", "id", "text")
    return seated.select("doc_id", "id", "text", "place.guest", "place.chunk").repartition("chunk").select(
        "chunk", F.row_number().over(inside).alias("seat"), "guest", "doc_id", "text",
        F.lead("text").over(inside).alias("next_text"),
    )


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints every text and an edited version of it.

    The edited text has its last quarter replaced by as many characters from
    the start of the next document.  Columns: doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint (16 hex digits), near_edited and near_next
    (likeness to the edited text's and to the next document's fingerprint).
    ``docs`` needs doc_id and text; null texts count as empty; every row of a
    repeated id is a document.
    """
    seated = with_next_document(docs)
    quarter = F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(F.expr("left(text, length(text) - int(floor(length(text) / 4)))"), F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), quarter))
    both = seated.select(
        "chunk", "seat", "guest", "doc_id", F.length("text").cast("long").alias("n_chars"),
        F.explode(F.array(
            F.struct(F.lit(False).alias("edited"), F.col("text").alias("text")),
            F.struct(F.lit(True).alias("edited"), edited.alias("text")),
        )).alias("version"),
    ).filter("NOT (guest AND version.edited)")
    keyed = both.select(
        "chunk", "seat", "guest", "doc_id", "n_chars", "version.edited", "version.text",
        F.when(F.col("version.edited"), F.unhex(F.sha2("version.text", 256))).alias("digest"),
    )
    keys = ["chunk", "seat", "guest", "doc_id", "n_chars", "edited", "digest"]
    prints = add_fingerprints(keyed, "text", keys)
    own = F.max(F.when(~F.col("edited"), F.col("fingerprint")))
    other = F.max(F.when(F.col("edited"), F.col("fingerprint")))
    rows = prints.groupBy("chunk", "seat", "guest", "doc_id", "n_chars").agg(
        F.max("digest").alias("digest"), own.alias("fp"), other.alias("edited_fp")
    )
    following = F.lead("fp").over(Window.partitionBy("chunk").orderBy("seat"))
    return rows.withColumn("next_fp", following).filter("NOT guest").select(
        "doc_id", "n_chars", F.lower(F.hex("digest")).alias("edited_sha256"),
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.lower(F.lpad(F.hex("edited_fp"), 16, "0")).alias("edited_fingerprint"),
        likeness(F.col("fp"), F.col("edited_fp")).alias("near_edited"),
        likeness(F.col("fp"), F.col("next_fp")).alias("near_next"),
    )


def near_fingerprints(queries: DataFrame, prints: DataFrame, radius: int = 3, blocks: int = 6) -> DataFrame:
    """Pairs (query, fingerprint, distance) of at most ``radius`` differing bits.

    Both inputs hold distinct ``fingerprint`` values.  Fingerprints are cut in
    ``blocks``; at most ``radius`` of them can differ, so each choice of the
    others, brought to the front, is a table in which near ones share a prefix.
    A pair is reported by the first table that finds it.
    """
    ends = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [((1 << (b - a)) - 1) << a for a, b in zip(ends, ends[1:])]
    tables = [sum(part) for part in combinations(masks, blocks - radius)]
    signed = [m - (1 << 64) if m >> 63 else m for m in tables]
    filed = F.explode(F.array(*[
        F.struct(F.lit(n).alias("table"), F.lit(m).cast("long").alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")).alias("prefix"))
        for n, m in enumerate(signed)
    ])).alias("key")
    asked = queries.select(F.col("fingerprint").alias("query"), filed).select("query", "key.*")
    stored = prints.select("fingerprint", filed).select("fingerprint", "key.table", "key.prefix")
    differing = F.col("query").bitwiseXOR(F.col("fingerprint"))
    first = F.array_position(F.transform(F.array(*[F.lit(m).cast("long") for m in signed]), lambda m: m.bitwiseAND(differing) == 0), True) - 1
    return asked.join(stored, ["table", "prefix"]).filter(
        (F.bit_count(differing) <= radius) & (first == F.col("table"))
    ).select("query", "fingerprint", F.bit_count(differing).alias("distance"))
