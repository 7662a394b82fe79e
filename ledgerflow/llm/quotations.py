"""Conversations from messages that quote each other.

A line's quote level is the number of ``>`` before it.  Lines of level 0 are a
message's own words; lines of level 1 were written by the author it answers,
deeper ones by those answered before.  Passages are runs of lines of one level,
pairs of neighbouring lines, whose levels may differ, and single lines.  Every
quoted passage is looked up, by hash, among the passages with own words of all
messages.  Of several messages that hold it the latest earlier one counts, and
the message that most of the quoted text comes from is the one answered.
Following the answers up gives each conversation's first message; the quotes
themselves are dropped.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.staging import stage
from ledgerflow.llm.words import text_or_empty

QUOTE = r"^(?:[ \t]*>)+[ \t]?"
# An equal run says more than all of its lines and pairs together.
RUN_WEIGHT = 4


def passages(text: str) -> dict[tuple[int, int], int]:
    """Weight of every passage by (level, hash); a pair has the lower level of its lines."""
    found: dict[tuple[int, int], int] = {}

    def add(level: int, kind: str, words: str, weight: int) -> None:
        mark = xxhash.xxh64_intdigest(f"{kind}\n{words}".encode("utf-8", "replace"))
        found[level, mark - (1 << 63)] = weight

    run: list[str] = []
    last, before = 0, ""
    for raw in [*re.split(r"\r?\n", text), None]:
        marks = re.match(QUOTE, raw) if raw is not None else None
        line = " ".join(raw[marks.end() if marks else 0 :].lower().split()) if raw is not None else ""
        if raw is not None and not line:
            continue
        level = marks[0].count(">") if marks else 0
        if run and (raw is None or level != last):
            add(last, "run", "\n".join(run), RUN_WEIGHT * sum(map(len, run)))
            run = []
        if raw is None:
            break
        add(level, "line", line, len(line))
        if before:
            low = min(last, level)
            add(low, f"pair {last - low} {level - low}", f"{before}\n{line}", len(before) + len(line))
        run.append(line)
        last, before = level, line
    return found


def _answered(messages: DataFrame) -> DataFrame:
    """message_id and parent_id of the messages that quote a known one."""
    ids = messages.schema["message_id"].dataType.simpleString()

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(i, *key, weight) for i, text in zip(batch["message_id"], batch["text"], strict=True) for key, weight in passages(text).items()]
            yield pd.DataFrame(rows, columns=["message_id", "level", "mark", "weight"])

    source = messages.filter("message_id IS NOT NULL").select("message_id", text_or_empty(F.col("text")).alias("text"))
    found = source.mapInPandas(listed, f"message_id {ids}, level int, mark long, weight long")
    # Range partitions share out a passage that very many messages have.
    dealt = stage(found.repartitionByRange("mark", "message_id").withColumn("part", F.spark_partition_id()), "passages")
    writer = F.when(F.col("level") == 0, F.col("message_id"))
    within = Window.partitionBy("part", "mark")
    earlier = within.orderBy("message_id", F.desc("level")).rowsBetween(Window.unboundedPreceding, -1)
    near = dealt.withColumn("near", F.last(writer, ignorenulls=True).over(earlier)).withColumn("writers", F.count(writer).over(within))
    # Only the passages at the partitions' borders lie in several of them.
    ends = dealt.groupBy("mark", "part").agg(F.max(writer).alias("end"), F.count(writer).alias("n")).groupBy("mark").agg(
        F.collect_list("end").alias("ends"), F.sum("n").alias("all_writers"), F.count("*").alias("parts")
    ).filter("parts > 1")
    quotes = near.filter("level > 0").join(F.broadcast(stage(ends, "passages-at-borders")), "mark", "left")
    before = F.array_max(F.filter("ends", lambda end: end < F.col("message_id")))
    known = quotes.withColumn("parent_id", F.coalesce("near", before)).filter("parent_id IS NOT NULL").groupBy(
        "message_id", "level", "parent_id"
    ).agg(F.sum(F.col("weight") / F.coalesce("all_writers", "writers", F.lit(1)).cast("double")).alias("share"))
    best = F.struct(-F.col("level"), F.round("share", 6), "parent_id")
    return known.groupBy("message_id").agg(F.max_by("parent_id", best).alias("parent_id"))


def link_conversations(messages: DataFrame) -> DataFrame:
    """message_id, conversation_id, parent_id, depth and text (without quotes).

    ``messages`` has message_id (rising with time) and text.  A passage counts
    the less the more messages wrote it; only earlier messages can be answered.
    Where nothing of level 1 is known, the next deeper level decides.  A message
    that quotes nothing known starts a conversation.  Rows are sorted so that every
    message comes after the one it answers.  Null texts count as empty; rows
    without an id have no conversation, and repeated rows stay.
    """
    parents = stage(_answered(messages), "answered")
    # Each round doubles how far up a message looks; it ends when all see a first message.
    up = stage(parents.select("message_id", F.col("parent_id").alias("top"), F.lit(1).alias("depth")), "answers")
    while True:
        above = up.select(F.col("message_id").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"))
        higher = stage(up.join(above, "top", "left").select(
            "message_id", F.coalesce("next", "top").alias("top"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.col("next").isNotNull().alias("moved"),
        ), "answers")
        up = higher.drop("moved")
        if higher.filter("moved").isEmpty():
            break
    own_lines = F.filter(F.split(text_or_empty(F.col("text")), r"\r?\n"), lambda line: ~line.rlike(QUOTE))
    own = messages.select("message_id", F.array_join(own_lines, "\n").alias("text"))
    return own.join(parents, "message_id", "left").join(up, "message_id", "left").select(
        "message_id", F.coalesce("top", "message_id").alias("conversation_id"), "parent_id",
        F.coalesce("depth", F.lit(0)).alias("depth"), F.trim("text").alias("text"),
    ).orderBy("conversation_id", "message_id")
