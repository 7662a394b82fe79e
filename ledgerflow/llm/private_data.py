"""Finding and redacting personal data.

Fixed patterns with validity checks find e-mail addresses, IP addresses, card
and phone numbers.  Whatever a name such as ``password`` or ``token`` assigns is
private too, in any length and spelling.  Generous generators then propose
further spans: tokens that mix letters and digits, and grouped digits.

A proposal is private if it has a sign of it: a word such as ``call`` or
``passport`` or an assigning name before it, or the format of a phone number,
a national id or an issued access key.  Others have a sign of being ordinary: a
word such as ``order`` or ``total`` or a currency before them, the format of a
date, or the length of a card number with a wrong check digit.  Gradient-boosted
trees learn from these two kinds, and judge the proposals without any sign, from
their format and from what follows them; checked phone numbers without their
country code are further examples.  The trees see nothing that stands before a
value, as most signs do.  A threshold calibrated on held-out proposals decides.
The trees are written out as a column expression, so texts are judged where they
are read, without a shuffle and without Python.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.staging import stage
from ledgerflow.llm.words import text_or_empty

# A match starts where the run of its characters starts or the last match ended;
# runs are taken whole.  This finds what the plain pattern finds, in linear time.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Phone numbers with an area code, and national ids of the form 3-2-4.
GROUPED = (
    r"(?:\([0-9]{2,5}\)[\x20.-]?[0-9]{3,4}[\x20.-]?[0-9]{3,4}|[0-9]{3}[\x20.-][0-9]{3}[\x20.-][0-9]{4}|[0-9]{3}-[0-9]{2}-[0-9]{4})"
    r"(?![0-9]|[.-][0-9])"
)
PROPOSALS = {
    "secret": r"(?<![A-Za-z0-9_/+-])(?=[A-Za-z_/+-]*+[0-9])(?=[0-9_/+-]*+[A-Za-z])[A-Za-z0-9_/+-]{12,}+",
    "number": rf"(?<![0-9A-Za-z])(?:{GROUPED}|\(?[0-9](?:[\x20().-]{{0,2}}[0-9]){{6,}}+)",
}
ASSIGNED = r"(?i)(?:password|passwd|pwd|token|secret|key)\s*[=:]\s*[\"']?$"
ISSUED = (
    r"^(?:A[KS]IA[0-9A-Z]{16}|gh[opsur]_[0-9A-Za-z]{20,}|github_pat_[0-9A-Za-z_]{20,}|glpat-[0-9A-Za-z_-]{16,}"
    r"|xox[abprs]-[0-9A-Za-z-]{10,}|[rs]k[-_][0-9A-Za-z_-]{16,}|AIza[0-9A-Za-z_-]{30,})$"
)
PERSONAL = (
    r"(?i)\b(?:call|tel|telephone|telefon|phone|mobile|cell|fax|whatsapp|ssn|social security|passport|national id|identity)\b"
    r"[^\p{L}\p{N}]{0,4}(?:(?:card|number|no|nr|us|me|is|at|on)\b[^\p{L}\p{N}]{0,4}){0,3}$"
)
NAME = (
    r"(?i:passw(?:or[dt]|d)|passphrase|passcode|pwd|kennwort|contrase\x{f1}a|mot de passe|secret|token|(?:api|access|private|secret)[\x20_-]?key)"
    r"[\"']?[\x20\t]{0,9}[=:]{1,2}[\x20\t]{0,9}"
)
NAMED_VALUE = NAME + r"""(?:"[^"\r\n]++"|'[^'\r\n]++'|["']?[^\s"']*[^\s"'.,;:)\]}>])"""
ORDINARY = (
    r"(?i)(?:[$\x{20ac}\x{a3}\x{a5}#]|\b(?:order|part|item|model|version|build|release|isbn|page|line|row|total|sum|price|cost|amount|sold|paid|"
    r"population|about|usd|eur|gbp)\b[^\p{L}\p{N}]{0,4}(?:(?:number|no|nr|id|of|is)\b[^\p{L}\p{N}]{0,4}){0,2})$"
)
DATE = r"^(?:[0-9]{4}[./-][0-9]{1,2}[./-][0-9]{1,2}|[0-9]{1,2}[./-][0-9]{1,2}[./-][0-9]{4})$"
COUNTRY_CODE = r"^\+(?:[0-9]{1,3}[^0-9]+|[0-9]{2})"
FEATURES = ("length", "digits", "capitals", "separators", "distinct", "switches", "words", "groups", "digits_after", "capitals_after", "symbols_after")
CONTEXT = 48
CHUNK = 64


def _bound(value: Column, body) -> Column:
    """``body(value)``, with ``value`` evaluated once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _matches(text: Column, values: Column, pattern: str) -> Column:
    """(start, end, value, before, after) of each match; ``values`` are the matches in order.

    ``before`` and ``after`` reach to the next match, at most CONTEXT characters.

    The positions are summed up in chunks of matches, as each step copies what
    has been found so far: the time stays close to linear in long texts.
    """
    gaps = F.split(text, pattern, -1)
    match = "struct<start:int,end:int,value:string,before:string,after:string>"
    empty = F.array().cast(f"array<{match}>")

    def add(state: Column, pair: Column) -> Column:
        start = state["end"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        return F.struct(end.alias("end"), F.concat(
            state["found"], F.array(F.struct(
                start.alias("start"), end.alias("end"), pair["value"].alias("value"),
                F.right(pair["gap"], F.lit(CONTEXT)).alias("before"), F.substring(pair["next"], 1, CONTEXT).alias("after"),
            ))
        ).alias("found"))

    def add_chunk(state: Column, chunk: Column) -> Column:
        walked = F.aggregate(chunk, F.struct(state["end"].alias("end"), empty.alias("found")), add)
        return _bound(walked, lambda w: F.struct(w["end"].alias("end"), F.concat(state["found"], F.array(w["found"])).alias("found")))

    def walk(pairs: Column) -> Column:
        chunks = F.transform(F.sequence(F.lit(0), F.size(pairs), F.lit(CHUNK)), lambda at: F.slice(pairs, at + 1, CHUNK))
        none = F.array().cast(f"array<array<{match}>>")
        return F.aggregate(chunks, F.struct(F.lit(0).alias("end"), none.alias("found")), add_chunk, lambda state: F.flatten(state["found"]))

    def pairs(gap: Column) -> Column:
        zipped = F.arrays_zip(gap.alias("gap"), F.slice(gap, 2, F.size(gap)).alias("next"), values.alias("value"))
        return F.filter(zipped, lambda p: p["value"].isNotNull())

    return F.when(F.size(values) > 0, _bound(gaps, lambda gap: _bound(pairs(gap), walk))).otherwise(empty)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _luhn(value: Column) -> Column:
    doubled = F.transform(F.split(F.reverse(_digits(value)), ""), lambda d, i: F.coalesce(
        F.when(i % 2 == 1, F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), d.try_cast("int") + 1))
        .otherwise(d.try_cast("int")), F.lit(0)))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.length(F.regexp_replace(part, "^0+", "")).between(0, 3)
                        & (F.coalesce(part.try_cast("decimal(38,0)"), F.lit(0)) <= 255))
    if kind == "card":
        return F.length(_digits(value)).between(13, 19) & _luhn(value)
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def _with_spans(docs: DataFrame) -> DataFrame:
    """Adds ``base`` (checked spans), ``named`` (assigned values outside these),
    ``proposed`` (rated features of the rest) and ``examples`` (the same of
    phone numbers without their country code).

    Columns of ``docs`` are kept inside the struct ``document``.
    """
    rows = docs.select(F.struct("*").alias("document"), text_or_empty(F.col("text")).alias("text"))
    patterns = PATTERNS | PROPOSALS | {"named": NAMED_VALUE}
    clue = {"email": "@", "phone": "+"}
    found = rows.select("*", *[
        (F.when(F.contains(F.col("text"), F.lit(clue[k])), F.regexp_extract_all("text", F.lit(p), F.lit(0)))
         if k in clue else F.regexp_extract_all("text", F.lit(p), F.lit(0))).alias(k)
        for k, p in patterns.items()
    ])
    placed = found.select("document", "text", *[_matches(F.col("text"), F.col(k), p).alias(k) for k, p in patterns.items()])

    def labelled(kind: str) -> Column:
        return F.transform(F.filter(kind, lambda m: _valid(kind, m["value"])), lambda m: F.struct(F.lit(kind).alias("kind"), m["start"], m["end"]))

    local = F.transform(F.filter("phone", lambda m: _valid("phone", m["value"])), lambda m: F.struct(
        (m["start"] + F.length(F.regexp_extract(m["value"], COUNTRY_CODE, 0))).alias("start"), m["end"].alias("end"),
        F.regexp_replace(m["value"], COUNTRY_CODE, "").alias("value"), m["before"].alias("before"), m["after"].alias("after"),
    ))
    values = F.transform("named", lambda m: F.struct(
        (m["start"] + F.length(F.regexp_extract(m["value"], f"^{NAME}[\"']?", 0))).alias("start"),
        (m["end"] - m["value"].rlike("[\"']$").cast("int")).alias("end")))
    based = placed.select(
        "document", "text", *PROPOSALS, local.alias("local"), values.alias("values"), F.concat(*map(labelled, PATTERNS)).alias("base")
    )

    def overlaps(spans: str, m: Column) -> Column:
        return F.exists(spans, lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"]))

    def outside_base(m: Column) -> Column:
        """What lies before the first and after the last checked span in an assigned value."""
        inner = F.filter("base", lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"]))
        first = F.coalesce(F.array_min(F.transform(inner, lambda b: b["start"])), m["end"])
        last = F.coalesce(F.array_max(F.transform(inner, lambda b: b["end"])), m["end"])
        piece = lambda start, end: F.struct(F.lit("secret").alias("kind"), start.alias("start"), end.alias("end"))
        return F.filter(F.array(piece(m["start"], first), piece(last, m["end"])), lambda s: s["start"] < s["end"])

    def rated(kind: str, places: str) -> Column:
        def features(m: Column) -> Column:
            value, before, after = m["value"], m["before"], m["after"]
            signed = before.rlike(ASSIGNED) | value.rlike(ISSUED) if kind == "secret" else before.rlike(PERSONAL) | value.rlike(f"^{GROUPED}$")
            ordinary = before.rlike(ORDINARY) | value.rlike(DATE) | (F.length(_digits(value)).between(13, 19) & (F.lit(kind) == "number"))
            part = lambda of, drop: 1 - F.length(F.regexp_replace(of, drop, "")) / F.greatest(F.length(of), F.lit(1))
            share = lambda drop: part(value, drop)
            return F.struct(
                F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"),
                overlaps("base", m).alias("known"), overlaps("values", m).alias("named"),
                (F.lit(True) if places == "local" else signed).alias("private"),
                (F.lit(False) if places == "local" else ordinary).alias("ordinary"),
                F.least(F.length(value), F.lit(99)).cast("double").alias("length"),
                share("[0-9]+").alias("digits"), share("[A-Z]+").alias("capitals"), share("[^A-Za-z0-9]+").alias("separators"),
                (F.size(F.array_distinct(F.split(value, ""))) / F.length(value)).alias("distinct"),
                (F.size(F.split(value, "(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])")) / F.length(value)).alias("switches"),
                share("[A-Za-z][a-z]{3,}").alias("words"),
                F.size(F.split(value, r"[^0-9A-Za-z]+")).cast("double").alias("groups"),
                part(after, "[0-9]+").alias("digits_after"), part(after, r"\p{Lu}+").alias("capitals_after"),
                part(after, r"[^\p{L}\p{N}\s]+").alias("symbols_after"),
            )
        return F.transform(places, features)

    return based.select(
        "document", "text", "base", F.flatten(F.transform("values", outside_base)).alias("named"),
        F.concat(*[rated(kind, kind) for kind in PROPOSALS]).alias("proposed"), rated("number", "local").alias("examples"),
    )


def _tree(node, row) -> Column:
    """One fitted regression tree as nested conditions."""
    if node.subtreeDepth() == 0:
        return F.lit(float(node.prediction()))
    split = node.split()
    return F.when(row[FEATURES[split.featureIndex()]] <= float(split.threshold()), _tree(node.leftChild(), row)).otherwise(_tree(node.rightChild(), row))


def learn_judge(docs: DataFrame, rows: int = 20000, texts: int = 100000, precision: float = 0.95):
    """A function from a proposal without a sign to whether it is private.

    It is fitted on at most ``rows`` proposals with one sign and examples, from
    about ``texts`` of the given texts, both chosen by hash.  The threshold is
    the lowest score at and above which held-out proposals reach ``precision``,
    counted with one hit and one miss more, so that a few do not decide; without
    one, nothing is added.
    """
    share = min(1.0, texts / max(docs.count(), 1))
    chosen = docs.select("text").filter(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(share * (1 << 20)))
    taught = F.concat(F.filter("proposed", lambda p: ~p["known"] & (p["private"] != p["ordinary"])), "examples")
    pool = _with_spans(chosen).select(F.explode(taught).alias("p")).select("p.*")
    pool = pool.select("private", "kind", *FEATURES, F.xxhash64("start", "end", *FEATURES).alias("turn")).orderBy("turn").limit(rows)
    sample = stage(pool.withColumn("label", F.col("private").cast("double")), "proposed-spans")
    grown, held = sample.filter("turn % 3 <> 0"), sample.filter("turn % 3 = 0")
    if grown.select("label").distinct().count() < 2:
        return lambda proposal: F.lit(False)
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    model = GBTClassifier(maxIter=8, maxDepth=3, seed=1).fit(vectors.transform(grown).select("features", "label"))
    roots = [(float(weight), tree._java_obj.rootNode() if hasattr(tree, "_java_obj") else tree._call_java("rootNode")) for weight, tree in zip(model.treeWeights, model.trees, strict=True)]
    score = lambda row: reduce(lambda a, b: a + b, [F.lit(weight) * _tree(root, row) for weight, root in roots])
    scores = held.select(F.round(score({f: F.col(f) for f in FEATURES}), 2).alias("score"), "label")
    steps = scores.groupBy("score").agg(F.sum("label").alias("hit"), F.count("*").alias("n")).orderBy(F.desc("score")).collect()
    hit = total = 0
    threshold = None
    for step in steps:  # at most a few hundred rounded scores
        hit, total = hit + step.hit, total + step.n
        if hit + 1 >= precision * (total + 2):
            threshold = step.score
    return (lambda proposal: F.lit(False)) if threshold is None else (lambda proposal: F.round(score(proposal), 2) >= threshold)


def find_private_data(docs: DataFrame) -> DataFrame:
    """``document`` (a struct of the given columns), ``text``, ``base`` and ``added``.

    ``base`` and ``added`` are arrays of (kind, start, end) in code points, the
    end exclusive; base spans by kind in the order of PATTERNS, then by start,
    added ones by kind (number, secret), then by start.  Added spans never
    overlap base ones.  Null texts count as empty; repeated
    rows stay.
    """
    judge = learn_judge(docs)
    chosen = F.filter("proposed", lambda p: ~p["known"] & ~p["named"] & (p["private"] | ~p["ordinary"] & judge(p)))
    added = F.array_sort(F.concat("named", F.transform(chosen, lambda p: F.struct(p["kind"], p["start"], p["end"]))))
    return _with_spans(docs).select("document", "text", "base", added.alias("added"))


def joined_spans(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(docs: DataFrame) -> DataFrame:
    """The given rows with every span found replaced by its kind in brackets."""
    found = find_private_data(docs)
    by_start = F.array_sort(F.transform(F.concat("base", "added"), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def add(state: Column, span: Column) -> Column:
        gap = F.substring(F.col("text"), state["end"] + 1, F.greatest(span["start"] - state["end"], F.lit(0)))
        mark = F.when(span["start"] >= state["end"], F.concat(F.lit("["), span["kind"], F.lit("]"))).otherwise("")
        return F.struct(F.greatest(state["end"], span["end"]).alias("end"), F.concat(state["done"], gap, mark).alias("done"))

    start = F.struct(F.lit(0).alias("end"), F.lit("").alias("done"))
    clean = F.aggregate("spans", start, add, lambda state: F.concat(state["done"], F.substring(F.col("text"), state["end"] + 1, F.length("text"))))
    marked = found.select("document", "text", by_start.alias("spans"))
    new = F.when(F.size("spans") > 0, clean).otherwise(F.col("document.text"))
    return marked.select(*[(new if c == "text" else F.col(f"document.`{c}`")).alias(c) for c in docs.columns])
