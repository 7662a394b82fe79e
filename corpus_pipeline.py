"""From raw documents to packed training sequences.

Each stage takes (spark, docs, location) and works on all that the stage before
it kept.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.mixing import training_order
from ledgerflow.llm.near_duplicates import near_duplicate_groups
from ledgerflow.llm.packing import pack_documents
from ledgerflow.llm.private_data import redact
from ledgerflow.llm.quality_rules import judge_quality
from ledgerflow.llm.queries import default_tokenizer, read_table
from ledgerflow.llm.staging import stage


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The rows with a number of their own, since ids may be missing or repeated, and its column.

    They are written, so that every later reader sees the same numbers.
    """
    taken = {c.lower() for c in docs.columns}
    row = "_row"
    while row in taken:
        row += "_"
    return stage(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents"), row


def keep_good_quality(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """The documents travel with their statistics, so that none needs to be found again by a join."""
    whole = docs.select("doc_id", "text", F.struct("*").alias("document"))
    judged = judge_quality(whole, read_table(spark, location, "labels"), ("doc_id", "document"))
    return judged.filter("kept").select("document.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """The document with the smallest id of each group stays, once; one without an id only if none has any."""
    rows, row = _numbered(docs)
    groups = near_duplicate_groups(rows.select(F.col(row).alias("doc_id"), "text")).select(F.col("doc_id").alias(row), "component_id")
    by_id = F.struct(F.col("doc_id").isNull(), "doc_id", row)
    first = groups.join(rows.select(row, "doc_id"), row).groupBy("component_id").agg(F.min_by(row, by_id).alias(row))
    return rows.join(first, row, "left_semi").drop(row)


def redact_private_data(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    return redact(docs)


def mix_to_targets(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents as often and in the order as the training takes them."""
    return training_order(docs)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("private data", redact_private_data),
    ("source mix", mix_to_targets),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """Applies all stages to the documents; each result is written before the next one reads it."""
    docs = read_table(spark, location, "documents")
    for name, apply in STAGES[:-1]:
        docs = stage(apply(spark, docs, location), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, location)
