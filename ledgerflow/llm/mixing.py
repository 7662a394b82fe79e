"""Mixing sources to target weights along a time-varying curriculum.

Every source gets a target of words.  Its documents are laid end to end in a
random but repeatable order, as often as the target asks for, and the stretch
up to the target is taken; the document at its end gives only the words that
are still missing.  A source's weight changes over the training: its schedule
is integrated to a curve of cumulative demand, and inverting that curve at a
document's place in the stretch gives the document's position in the training,
between 0 and 1.  The result is range-sorted by position.

Documents without words are never taken.  Null sources are one source, sorted
last.  Repeated rows are documents of their own.  An empty table gives an empty
result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.staging import stage
from ledgerflow.llm.words import word_count

# Each source's documents are ordered in so many slices, so that running sums
# over a large source are shared out.
SLICES = 1024


def source_targets(sizes: DataFrame, weights: Sequence[int] = (1, 2, 3), most_repeats: int = 3) -> DataFrame:
    """Adds ``weight`` and ``target`` to a table of (source, source_size).

    Sources, by code point and null last, weigh ``weights`` in turn and share
    the sum of all sizes.  No target exceeds ``most_repeats`` times its source;
    what is above is shared again by weight among the others.  In order of
    size per weight the sources at their limit come first, and the first one
    that keeps below the share of the rest ends them.

    The table has one row per source; its order is one narrow task's work.
    """
    turn = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")))
    limit = F.col("source_size") * F.lit(most_repeats)
    by_need = Window.partitionBy(F.lit(0)).orderBy((limit / F.col("weight")).asc(), F.col("source").asc_nulls_last())
    onwards = by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = Window.partitionBy(F.lit(0))
    left = F.sum("source_size").over(all_rows) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    share = weighed.withColumn("share", left / F.sum("weight").over(onwards))
    free = share.withColumn("full", limit <= F.col("share") * F.col("weight"))
    rest = F.min(F.when(~F.col("full"), F.struct(limit / F.col("weight"), "share"))).over(all_rows)["share"]
    target = F.when(F.col("full"), limit.cast("double")).otherwise(rest * F.col("weight"))
    return free.select("source", "source_size", "weight", target.alias("target"))


def position(done: Column, weight: Column, heaviest: int) -> Column:
    """Training time at which the share ``done`` of a source's demand is reached.

    The schedule is linear and has mean 1: heavy sources rise from 1/2 to 3/2,
    light ones fall from 3/2 to 1/2, those between keep level.  Its integral
    a t + (1 - a) t^2 is inverted in closed form.
    """
    lightness = F.lit(1.0) if heaviest <= 1 else 1.5 - (weight - 1) / F.lit(float(heaviest - 1))
    return 2 * done / (lightness + F.sqrt(lightness * lightness + 4 * (1 - lightness) * done))


def mix_sources(
    docs: DataFrame,
    payload: Sequence[str] | None = None,
    weights: Sequence[int] = (1, 2, 3),
    most_repeats: int = 3,
) -> DataFrame:
    """One row per document, sorted by its first position in the training.

    Columns: ``document`` (a struct of the ``payload`` columns, all by
    default), ``size`` (words), ``source_size``, ``target`` (of its source),
    ``taken`` (words, repeats counted) and ``positions`` (array, one entry for
    each time that any of it is taken; empty if never).
    ``docs`` needs ``doc_id``, ``source`` and ``text``.
    """
    # Documents that are never taken have no position; their turn spreads them over tasks.
    return _places(docs, payload, weights, most_repeats).orderBy(
        F.try_element_at("positions", F.lit(1)).asc_nulls_last(), "turn"
    ).drop("turn")


def _places(docs: DataFrame, payload: Sequence[str] | None, weights: Sequence[int], most_repeats: int) -> DataFrame:
    """The rows of :func:`mix_sources` in no order, and each one's ``turn`` in its source."""
    sized = docs.select(
        F.struct(*(payload or docs.columns)).alias("document"),
        F.col("source").cast("string").alias("source"),
        word_count(F.col("text")).alias("size"),
        F.xxhash64(F.col("doc_id").cast("string")).alias("turn"),
        F.col("doc_id").alias("id"),
    ).withColumn("slice", F.pmod("turn", F.lit(SLICES)))
    slices = sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("slice_start", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)))
    targets = source_targets(slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")), weights, most_repeats)
    plan = slices.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source"))).select(
        F.col("s.source").alias("plan_source"), F.col("slice").alias("plan_slice"), "slice_start", "source_size", "weight", "target",
    )
    within = Window.partitionBy("source", "slice").orderBy("turn", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0)))
    placed = placed.join(
        plan, F.col("source").eqNullSafe(F.col("plan_source")) & (F.col("slice") == F.col("plan_slice"))
    ).withColumn("begin", F.col("before") + F.col("slice_start"))
    goal = F.floor("target")
    begins = [F.col("begin") + F.col("source_size") * n for n in range(most_repeats)]
    taken = sum((F.greatest(F.lit(0), F.least("size", goal - begin)) for begin in begins), F.lit(0))
    times = F.array(*[
        F.when((F.col("size") > 0) & (begin < goal), position(begin / F.col("target"), F.col("weight"), max(weights)))
        for begin in begins
    ])
    return placed.select(
        "document", "size", "source_size", "target", taken.cast("long").alias("taken"), F.array_compact(times).alias("positions"), "turn"
    )


def training_order(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), most_repeats: int = 3) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, in training order.

    Positions are found on numbered rows without their texts; the texts join
    them once and are sorted once.  The joined rows are written in between, so
    that both shuffles never take disk together and the join runs once.
    """
    row = next(name for name in map("_row{}".format, range(len(docs.columns) + 1)) if name not in docs.columns)
    rows = stage(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    places = _places(rows, [row], weights, most_repeats)
    times = stage(places.select(f"document.{row}", F.explode("positions").alias(f"{row}_at")), "positions")
    taken = stage(rows.join(times, row), "taken-documents")
    return taken.orderBy(f"{row}_at", row).select(*docs.columns)
