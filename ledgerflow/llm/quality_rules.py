"""Quality rules learned as a decision list.

Sequential covering: conjunctions of threshold conditions on text statistics
are grown one condition at a time on two thirds of the labelled documents,
pruned on the other third, and added to the list while they stay precise
there.  What a rule covers is set aside before the next one is learned.  The
list is a plain Spark expression, so it can be read, stored and applied
without the learner.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.staging import stage
from ledgerflow.llm.words import WORD, text_or_empty, word_list

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5
FEATURES = (
    "n_words", "mean_word", "symbol_share", "dup_line_share", "repeat_share",
    "upper_share", "mark_share", "digit_share", "distinct_share",
)


def _count(text: Column, kind: str) -> Column:
    """Number of characters of a class such as ``0-9``."""
    return F.length(F.regexp_replace(text, f"[^{kind}]+", "")).cast("long")


def _joined(left: Column, right: Column, gap: int) -> Column:
    """Hashes of each item of ``left`` with the item ``gap`` places on in ``right``."""
    ahead = F.slice(right, gap + 1, F.greatest(F.size(right) - gap, F.lit(0)))
    return F.zip_with(F.slice(left, 1, F.size(ahead)), ahead, lambda a, b: F.xxhash64(a, b))


def _add_repeat_words(rows: DataFrame) -> DataFrame:
    """Replaces ``grams`` (the windows' hashes in text order) by n_repeat_words,
    the words inside windows that occur again.

    Sorting (hash, place) puts equal windows side by side.  In text order, each
    place found adds its distance to the next one, at most a window.  Texts
    without a repeated hash skip all this.  Each step is a projection of its
    own, so that no array is sorted twice.
    """
    kept = [c for c in rows.columns if c != "grams"]
    pairs = F.transform("grams", lambda gram, at: F.struct(gram.alias("gram"), at.alias("at")))
    repeated = F.size(F.array_distinct("grams")) < F.size("grams")
    placed = rows.select(*kept, F.when(repeated, F.sort_array(pairs)).alias("placed"))
    equal_next = F.zip_with(
        "placed", F.slice("placed", 2, F.size("placed")), lambda own, later: own["gram"].eqNullSafe(later["gram"])
    )
    flagged = placed.select(*kept, "placed", equal_next.alias("same"))
    found = F.zip_with(
        F.zip_with("same", F.concat(F.array(F.lit(False)), F.slice("same", 1, F.size("same") - 1)), lambda after, before: after | before),
        "placed", lambda marked, own: F.when(marked, own["at"]),
    )
    places = flagged.select(*kept, F.sort_array(F.array_compact(found)).alias("places"))
    steps = F.zip_with(
        "places", F.slice("places", 2, F.size("places")),
        lambda own, later: F.least(F.coalesce(later - own, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS)),
    )
    total = F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)
    return places.select(*kept, F.coalesce(total, F.lit(0)).cast("long").alias("n_repeat_words"))


def text_statistics(docs: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The keys, the five counts and the learner's features of every row.

    n_words; word_chars (code points in words); n_symbols; n_dup_lines (lines
    with a word that equal an earlier line); n_repeat_words (words in five-word
    windows found twice or more).  Null texts count as empty: all zero.
    """
    text = F.col("text")
    base = docs.select(*keys, text_or_empty(text).alias("text"))
    # What is neither a small letter nor white space; most counts only need this.
    marked = base.select(
        *keys,
        word_list(text).alias("words"),
        F.regexp_replace(text, r"[a-z\x20\x09-\x0D]+", "").alias("rest"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
    )
    counted = marked.select(
        *keys,
        F.transform("words", lambda word: F.xxhash64(word)).alias("words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        _count(F.col("rest"), SYMBOLS).alias("n_symbols"),
        _count(F.col("rest"), "0-9").alias("n_digits"),
        _count(F.col("rest"), ".,;:!?\"'()").alias("n_marks"),
        _count(F.col("rest"), r"\p{Lu}").alias("n_upper"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
    )
    kept = [c for c in counted.columns if c != "words"]
    paired = counted.select(*kept, "words", _joined(F.col("words"), F.col("words"), 1).alias("pairs"))
    fours = paired.select(*kept, "words", _joined(F.col("pairs"), F.col("pairs"), 2).alias("fours"))
    gramed = fours.select(
        *kept,
        F.size("words").cast("long").alias("n_words"),
        F.size(F.array_distinct("words")).alias("n_distinct"),
        _joined(F.col("fours"), F.col("words"), 4).alias("grams"),
    )
    done = _add_repeat_words(gramed)
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return done.select(
        *keys, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        share("word_chars", "n_words").alias("mean_word"),
        share("n_symbols", "word_chars").alias("symbol_share"),
        share("n_dup_lines", "n_lines").alias("dup_line_share"),
        share("n_repeat_words", "n_words").alias("repeat_share"),
        share("n_upper", "word_chars").alias("upper_share"),
        share("n_marks", "n_words").alias("mark_share"),
        share("n_digits", "word_chars").alias("digit_share"),
        share("n_distinct", "n_words").alias("distinct_share"),
    )


def base_failed() -> Column:
    """The fixed rule: under ten words, or over a fifth of them in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def learn_rules(
    labelled: DataFrame,
    max_rules: int = 8,
    max_conditions: int = 3,
    thresholds: int = 12,
    precision: float = 0.95,
    least_covered: int = 5,
) -> list[str]:
    """Ordered conditions (SQL text) under which a document is of low quality.

    ``labelled``: the features and ``bad`` (boolean), with ``part`` 0 for rows
    to prune on and others to grow on.  Thresholds are quantiles of the bad and
    of the good rows.  A feature's bin is the number of its thresholds below
    the value, so one count by feature and bin, over all labelled rows, rates
    every condition that could be added.
    """
    marks = [n / (thresholds + 1) for n in range(1, thresholds + 1)]
    found = labelled.groupBy("bad").agg(*[F.percentile_approx(f, marks, 1000).alias(f) for f in FEATURES]).collect()
    cuts = {f: sorted({float(value) for row in found for value in row[f] or ()}) for f in FEATURES}
    if len(found) < 2:
        return []
    bins = stage(labelled.select(
        "bad", "part",
        *[sum(((F.col(f) > cut).cast("int") for cut in cuts[f]), F.lit(0)).alias(f) for f in FEATURES],
    ), "labelled-bins")

    def covers(conditions: list[tuple]) -> Column:
        tests = [F.col(f) >= n if above else F.col(f) < n for f, above, n in conditions]
        return reduce(lambda one, other: one & other, tests, F.lit(True))

    def rated(rows: DataFrame) -> dict[tuple, tuple[int, int]]:
        """Bad and good rows that each further condition would leave."""
        pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("f"), F.col(f).alias("n")) for f in FEATURES]))
        cells = rows.select("bad", pairs.alias("cell")).groupBy("cell.f", "cell.n", "bad").count().collect()
        out = {}
        for f in FEATURES:
            for n in range(1, len(cuts[f]) + 1):
                for above in (True, False):
                    own = [c for c in cells if c.f == f and (c.n >= n) == above]
                    out[f, above, n] = tuple(sum(c["count"] for c in own if c.bad == bad) for bad in (True, False))
        return out

    def worth(counts: tuple[int, int]) -> tuple[float, int]:
        return round((counts[0] + 1) / (counts[0] + counts[1] + 2), 3), counts[0]

    rules: list[list[tuple]] = []
    while len(rules) < max_rules:
        rest = reduce(lambda rows, rule: rows.filter(~covers(rule)), rules, bins)
        grown: list[tuple] = []
        best = (0.0, 0)
        while len(grown) < max_conditions:
            options = rated(rest.filter("part <> 0").filter(covers(grown)))
            options = {c: n for c, n in options.items() if n[0] >= least_covered}
            choice = max(options, key=lambda c: (worth(options[c]), c), default=None)
            if choice is None or worth(options[choice]) <= best:
                break
            best = worth(options[choice])
            grown.append(choice)
            if options[choice][1] == 0:
                break
        if not grown:
            break
        held = rest.filter("part = 0").agg(*[
            F.count_if(covers(grown[:n]) & kind) for n in range(1, len(grown) + 1) for kind in (F.col("bad"), ~F.col("bad"))
        ]).first()
        length = max(range(1, len(grown) + 1), key=lambda n: (worth(held[2 * n - 2 : 2 * n])[0], -n))
        hit, wrong = held[2 * length - 2 : 2 * length]
        if hit == 0 or hit / (hit + wrong) < precision:
            break
        rules.append(grown[:length])
    return [
        " AND ".join(f"{f} {'>' if above else '<='} {cuts[f][n - 1]!r}D" for f, above, n in rule) for rule in rules
    ]


def judged_by(rules: list[str]) -> Column:
    """Number of the first rule that rejects a row, from 1; null if none does."""
    chosen = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        chosen = F.when(F.expr(rule), F.lit(number)).otherwise(chosen)
    return chosen


def judge_quality(docs: DataFrame, labels: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The statistics of every row, with base_failed, rule and kept.

    Rules are learned from the ``labels`` (doc_id, quality 0 or 1) of the given
    documents; null and contradicting labels are left out.  Without labels only
    the fixed rule rejects.  Ids and rows may repeat; nothing is removed here.
    ``keys`` are the columns that the result keeps, doc_id among them.
    """
    stats = stage(text_statistics(docs, keys), "text-statistics")
    sure = labels.groupBy("doc_id").agg(F.min("quality").alias("low"), F.max("quality").alias("high")).filter("low = high")
    labelled = stats.join(sure.select("doc_id", (F.col("low") == 0).alias("bad")), "doc_id").select(
        "bad", *FEATURES, base_failed().alias("caught"), F.pmod(F.xxhash64("doc_id"), F.lit(3)).alias("part")
    )
    rules = learn_rules(stage(labelled.filter("NOT caught"), "labelled-statistics"))
    judged = stats.withColumn("base_failed", base_failed()).withColumn("rule", judged_by(rules))
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
