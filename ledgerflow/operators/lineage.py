"""Materialising intermediate results so that later plans read them once.

A DataFrame that several later steps use would otherwise be recomputed, whole
subplan and all, by each of them.  ``cut`` writes it as Parquet to the
cluster's shared folder (it survives the loss of executors) and returns a
DataFrame that reads it back.  The files are compressed, steps that need some
columns read only those, and a small result has few parts: a checkpoint would
keep as many as shuffles have, each of them a task in every later step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.plans.workspace import new_run_dir


def cut(df: DataFrame, name: str = "steps") -> DataFrame:
    """Writes a table to the shared folder and reads it back."""
    folder = new_run_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


# Largest lookup side, in bytes, that is sent whole to every executor.
BROADCAST_MAX_BYTES = 32 << 20
# What a value takes in memory besides its text.
VALUE_BYTES = 16


def lookup_side(
    df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES, materialize: bool = True
) -> DataFrame:
    """Materialises the small side of a lookup join and broadcasts it only when
    its measured size is within ``max_bytes``; beyond that it is returned as is
    and the join shuffles both sides (with adaptive skew splitting).

    Used where one side is derived from the input batch (requests, submissions,
    touched invoices) and the other is a full ledger table, so that the ledger
    table is filtered in place instead of being shuffled.  With ``materialize``
    the side is written first (for sides that are costly to compute);
    without it, it is only measured and computed again for the join (for sides
    read straight from small or already materialised inputs).
    """
    pinned = cut(df) if materialize else df
    texts = [F.coalesce(F.octet_length(F.col(f.name)), F.lit(0)) for f in df.schema if f.dataType == T.StringType()]
    row_bytes = sum(texts, F.lit(VALUE_BYTES * len(df.columns)))
    measured = pinned.agg(F.sum(row_bytes.cast("long"))).first()[0] or 0
    return F.broadcast(pinned) if measured <= max_bytes else pinned
