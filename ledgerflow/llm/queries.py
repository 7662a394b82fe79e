"""Runnable jobs over the corpus tables, each a thin layer over one operator.

``location`` holds ``documents``, ``pages``, ``embeddings`` and ``labels`` as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.collocations import collocations
from ledgerflow.llm.fingerprints import compare_with_edits
from ledgerflow.llm.mixing import mix_sources
from ledgerflow.llm.near_duplicates import near_duplicate_groups
from ledgerflow.llm.nearest_vectors import nearest_vectors
from ledgerflow.llm.packing import pack_documents
from ledgerflow.llm.page_text import extract_main_text
from ledgerflow.llm.private_data import PATTERNS, find_private_data, joined_spans
from ledgerflow.llm.quality_rules import judge_quality
from ledgerflow.llm.repeated_passages import remove_repeated
from ledgerflow.llm.token_alignment import align_tokenizers
from ledgerflow.llm.url_filter import judge_urls

URL_RULES = (
    ("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"),
)


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def default_tokenizer() -> str:
    return tokenizer_file("word_bpe_49k.json")


def page_texts(spark: SparkSession, location: str) -> DataFrame:
    """The article of every page."""
    return extract_main_text(read_table(spark, location, "pages"))


def edited_fingerprints(spark: SparkSession, location: str) -> DataFrame:
    """How far fingerprints move when a quarter of a text is replaced."""
    return compare_with_edits(read_table(spark, location, "documents"))


def passages_removed(spark: SparkSession, location: str) -> DataFrame:
    """What removing repeated passages takes from every document."""
    return remove_repeated(read_table(spark, location, "documents")).drop("kept")


def source_mix(spark: SparkSession, location: str) -> DataFrame:
    """How many words of every document the training mix takes."""
    docs = read_table(spark, location, "documents")
    return mix_sources(docs, ["doc_id"]).select("document.doc_id", "size", "source_size", "target", "taken", "positions")


def quality_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Text statistics and the quality verdict of every document."""
    judged = judge_quality(read_table(spark, location, "documents"), read_table(spark, location, "labels"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule"
    )


def private_data_spans(spark: SparkSession, location: str) -> DataFrame:
    """Where every document has personal data."""
    found = find_private_data(read_table(spark, location, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "document.doc_id", *map(count, PATTERNS), F.sha2(joined_spans(F.col("base")), 256).alias("base_sha256"),
        joined_spans(F.concat("base", "added")).alias("spans"),
    )


def packed_sequences(spark: SparkSession, location: str) -> DataFrame:
    """Every document's pieces in training sequences of 4096 tokens."""
    return pack_documents(read_table(spark, location, "documents"), default_tokenizer())


def near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Every document's fingerprint and group of near duplicates."""
    groups = near_duplicate_groups(read_table(spark, location, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def url_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Whether every page's URL is allowed."""
    return judge_urls(read_table(spark, location, "pages"), URL_RULES)


def phrase_collocations(spark: SparkSession, location: str) -> DataFrame:
    """The firmest phrases of every language."""
    return collocations(read_table(spark, location, "documents"))


def vector_neighbours(spark: SparkSession, location: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest_vectors(read_table(spark, location, "embeddings"), F.col("vec_id") % 20 == 0)


def token_links(spark: SparkSession, location: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece vocabulary line up in every document."""
    return align_tokenizers(
        read_table(spark, location, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    )
