"""URL filter: rules by host and path first, a classifier for the rest.

The classifier is a set of gradient-boosted trees on the URL's spelling:
lengths, depth, digit share, entropy, parameter counts, and how often URLs with
the same host suffix were blocked.  It learns what sets the URLs that rules block
apart from all others, those without a rule included: else it would block
whatever looks unlike the allowed ones.  A URL without a rule is blocked only
above a score that was precise on hosts kept out of the training.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.staging import stage

FEATURES = (
    "url_length", "host_length", "labels", "depth", "digit_share", "hyphens",
    "entropy", "parameters", "has_fragment", "secure", "suffix_rate",
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null and without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule ``host/path`` that covers a URL, as (rule, verdict); null if none.

    A rule covers its host and all subdomains, for paths that start with its own.
    """
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, _, start = rule.partition("/")
        covers = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        out = F.when(covers, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def _spelling(urls: DataFrame) -> DataFrame:
    url = F.coalesce(F.col("url"), F.lit(""))
    count = lambda pattern: F.regexp_count(url, F.lit(pattern)).cast("double")
    letters = F.filter(F.split(url, ""), lambda c: c != "")
    size = F.greatest(F.length(url), F.lit(1))
    # Entropy from the runs of equal characters in the sorted URL.
    runs = F.transform(F.array_distinct(letters), lambda c: F.length(url) - F.length(F.replace(url, c, F.lit(""))))
    entropy = -F.aggregate(runs, F.lit(0.0), lambda total, n: total + n / size * F.log2(n / size))
    return urls.select(
        "*",
        F.length(url).cast("double").alias("url_length"),
        F.length("host").cast("double").alias("host_length"),
        F.size(F.split("host", r"\.")).cast("double").alias("labels"),
        F.regexp_count("path", F.lit("/[^/]")).cast("double").alias("depth"),
        (count("[0-9]") / size).alias("digit_share"),
        count("-").alias("hyphens"),
        entropy.alias("entropy"),
        count("[?&][^=&#]+=").alias("parameters"),
        count("#").alias("has_fragment"),
        F.lower(url).startswith("https").cast("double").alias("secure"),
        F.regexp_extract("host", r"[^.]*$", 0).alias("suffix"),
    )


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], labelled_rows: int = 20000, precision: float = 0.9) -> DataFrame:
    """page_id, host, path, rule and verdict (allow or block) of every row.

    ``rules`` are (verdict, rule) pairs; the classifier judges what no rule
    covers and leaves ``rule`` null.  It is fitted on at most ``labelled_rows``
    URLs, chosen by hash, and blocks above the lowest score at which at least
    ``precision`` of the blocked URLs on held-out hosts were blocked by a rule.
    Without such a score, or with URLs of one verdict only, it allows.  Null
    URLs have an empty host and path and are allowed.  ``pages`` needs page_id
    and url; rows may repeat.
    """
    urls = pages.select("page_id", F.col("url").cast("string").alias("url"))
    host, path = host_and_path(F.col("url"))
    parted = urls.select("page_id", "url", host.alias("host"), path.alias("path"))
    ruled = parted.withColumn("by_rule", longest_rule(F.col("host"), F.col("path"), rules))
    sample = ruled.filter("host <> ''").orderBy(F.xxhash64("url"), "page_id").limit(labelled_rows)
    blocked = F.coalesce(F.col("by_rule.verdict") == "block", F.lit(False)).cast("double")
    labelled = stage(_spelling(sample.drop("page_id")).withColumn("label", blocked), "labelled-urls")
    held_out = F.pmod(F.xxhash64("host"), F.lit(3)) == 0
    known = labelled.filter(~held_out)
    total = known.agg(F.count("*").alias("n"), F.sum("label").alias("blocked")).first()
    answer = ["page_id", "host", "path", "by_rule.rule"]
    allowed = ruled.select(*answer, F.coalesce("by_rule.verdict", F.lit("allow")).alias("verdict"))
    if not total.n or total.blocked in (0, total.n):
        return allowed
    mean = total.blocked / total.n
    # Share of blocked URLs by suffix, drawn to the mean where there are few.
    seen = known.groupBy("suffix").agg(((F.sum("label") + 10 * mean) / (F.count("*") + 10)).alias("suffix_rate"))
    suffixes = stage(seen, "suffix-rates")

    def rated(rows: DataFrame) -> DataFrame:
        """The table of rates has at most ``labelled_rows`` rows, so it is broadcast."""
        return rows.join(F.broadcast(suffixes), "suffix", "left").fillna(mean, ["suffix_rate"])

    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    model = GBTClassifier(maxIter=8, maxDepth=3, seed=1).fit(vectors.transform(rated(known)).select("features", "label"))
    score = F.round(vector_to_array("probability")[1], 2)
    tried = model.transform(vectors.transform(rated(labelled.filter(held_out)))).groupBy(score.alias("score"))
    hit = total = 0
    threshold = None
    for step in tried.agg(F.sum("label").alias("hit"), F.count("*").alias("n")).orderBy(F.desc("score")).collect():  # at most 101 scores
        hit, total = hit + step.hit, total + step.n
        if hit + 1 >= precision * (total + 2):  # one hit and one miss more: a few URLs do not decide
            threshold = step.score
    if threshold is None:
        return allowed
    scored = model.transform(vectors.transform(rated(_spelling(ruled))))
    judged = F.when((score >= threshold) & (F.col("host") != ""), "block").otherwise("allow")
    return scored.select(*answer, F.coalesce("by_rule.verdict", judged).alias("verdict"))
