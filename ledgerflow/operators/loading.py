"""Loading records into a ledger under its constraints.

Tables are decided in stages: partners, then their invoices, then the payments.
A row is refused for the first rule it breaks.  A refused parent refuses its
children, and a refused row reserves no code or number.  Accepted rows get new
ids in the order of their old ones, and references follow their parents' new
ids.  Only ids, keys and references move between the stages; whole rows are
shuffled once, to meet their new ids, and those whose id is repeated before that.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.model import SCHEMAS, TABLES, Ledger
from ledgerflow.operators.lineage import cut, lookup_side
from ledgerflow.operators.maintenance import apply_defaults, assign_ids
from ledgerflow.operators.quality import FOREIGN_KEYS, UNIQUE, key_of, row_rules


@dataclass(frozen=True)
class Load:
    """What became of the given tables' rows.

    ``accepted`` holds rows to append to each table, ``refused`` the others as
    given, with their ``reason``, and ``decisions`` one row per given row:
    table_name, source_id, new_id, parent_id, reason.
    """

    accepted: dict[str, DataFrame]
    refused: dict[str, DataFrame]
    decisions: DataFrame


def load_records(ledger: Ledger, records: dict[str, DataFrame], now: dt.datetime) -> Load:
    """Decides which rows of ``records`` may join ``ledger``.

    Any of the six tables may be given; columns left out take their defaults,
    but every table needs its id column.  References mean rows of ``records``
    where it has the parents' table, and rows of the ledger otherwise.  Exact
    repeated rows count once; of different rows with one id only the first, by
    their values, can be accepted.
    """
    accepted, refused, decided = {}, {}, {}
    for table in (name for name in TABLES if name in records):
        rows = _numbered_copies(apply_defaults(records[table], table, now), table)
        parents = None
        if table in FOREIGN_KEYS:
            _, parent, parent_id = FOREIGN_KEYS[table]
            parents = (
                decided[parent].filter("new_id IS NOT NULL").select(F.col("source_id").alias("_parent"), F.col("new_id").alias("parent_id"))
                if parent in decided else ledger.table(parent).select(F.col(parent_id).alias("_parent"), F.col(parent_id).alias("parent_id"))
            )
        decisions = decided[table] = _decide(table, rows, parents, ledger.table(table))
        judged = decisions.withColumnsRenamed({"source_id": "_id", "parent_id": "_parent"})
        accepted[table] = _as_stored(rows.join(judged.filter("reason IS NULL"), "_row"), table)
        reasons = lookup_side(judged.filter("reason IS NOT NULL").select("_row", "reason"), materialize=False)
        refused[table] = rows.join(reasons, "_row").select(*SCHEMAS[table].fieldNames(), "reason")
    columns = ["source_id", "new_id", "parent_id", "reason"]
    named = [rows.select(F.lit(table).alias("table_name"), *columns) for table, rows in decided.items()]
    return Load(accepted, refused, reduce(DataFrame.unionByName, named))


def _numbered_copies(rows: DataFrame, table: str) -> DataFrame:
    """The distinct rows, each with a number (``_row``) and its turn among those of its id."""
    columns = rows.columns
    # Rows without an id are spread by their values.
    place = F.coalesce(F.col(columns[0]), F.xxhash64(*columns))
    placed = rows.withColumn("_place", place)
    # Few ids come more than once; the other rows stay where they are.
    again = lookup_side(placed.select("_place").repartition("_place").groupBy("_place").count().filter("count > 1").select("_place"))
    once = placed.join(again, "_place", "left_semi").repartition("_place").dropDuplicates(["_place", *columns])
    turn = F.row_number().over(Window.partitionBy("_place").orderBy(*columns))
    turns = placed.join(again, "_place", "left_anti").withColumn("_turn", F.lit(1)).unionByName(once.withColumn("_turn", turn))
    return cut(turns.drop("_place").withColumn("_row", F.monotonically_increasing_id()), f"given-{table}")


def _decide(table: str, rows: DataFrame, parents: DataFrame | None, stored: DataFrame) -> DataFrame:
    """``_row``, ``source_id``, ``new_id``, ``parent_id`` and ``reason`` of every row."""
    id_column, number = UNIQUE[table]
    broken = F.coalesce(*[F.when(cond, F.lit(rule)) for rule, _, cond in row_rules(table)])
    facts = rows.select(
        "_row", F.col(id_column).alias("source_id"), key_of(table, number).alias("_key"), "_turn", broken.alias("_broken"),
        F.col(FOREIGN_KEYS[table][0] if parents is not None else id_column).alias("_parent"),
    )
    if parents is None:
        facts = facts.withColumn("parent_id", F.lit(None).cast("long")).withColumn("_reason", F.col("_broken"))
    else:
        orphan = F.when(F.col("parent_id").isNull(), F.lit("FOREIGN_KEY"))
        facts = facts.join(parents, "_parent", "left").withColumn("_reason", F.coalesce("_broken", orphan))
    facts = cut(facts.drop("_parent", "_broken"), f"facts-{table}")
    # The smallest id wins a number that no stored row holds; ids tell the winners apart.
    free = facts.filter("_reason IS NULL AND _turn = 1").join(
        stored.select(key_of(table, number).alias("_key")), "_key", "left_anti"
    )
    winners = free.groupBy("_key").agg(F.min_by("_row", "source_id").alias("_row"), F.min("source_id").alias("_old"))
    floor = stored.agg(F.coalesce(F.max(id_column), F.lit(0)).alias("max_id")).withColumn("side", F.lit(table))
    numbered = assign_ids(winners.select("_row", "_old", F.lit(table).alias("side")), "new_id", floor, ["_old"])
    refused = F.col("new_id").isNull()
    return cut(
        facts.join(numbered.select("_row", "new_id"), "_row", "left").select(
            "_row", "source_id", "new_id", F.when(~refused, F.col("parent_id")).alias("parent_id"),
            F.when(refused, F.coalesce("_reason", F.lit("UNIQUE"))).alias("reason"),
        ),
        f"decided-{table}",
    )


def _as_stored(rows: DataFrame, table: str) -> DataFrame:
    """Accepted rows with their new id and their parent's."""
    renewed = {UNIQUE[table][0]: F.col("new_id")}
    if table in FOREIGN_KEYS:
        renewed[FOREIGN_KEYS[table][0]] = F.col("_parent")
    return rows.select(*[renewed.get(name, F.col(name)).alias(name) for name in SCHEMAS[table].fieldNames()])
